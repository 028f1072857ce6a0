"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few duplicates of one large basket make it enumerate every
subset. Here itemsets grow one item at a time, and only from frequent itemsets with the same prefix.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array

from fitrank.operators.balanced_join import balanced_join
from fitrank.workspace import materialize


def frequent_itemsets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return each sorted `itemset` that occurs in at least `min_count` baskets, with its `support`.

    `baskets` must have a unique `basket_id`, distinct `items`, and an occurrence count in `copies`.
    """
    projected = baskets.selectExpr(
        "basket_id", "copies", "slice(items, 1, 0) AS prefix", "items"
    )
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        candidates = projected.selectExpr(
            "basket_id", "copies", "prefix", "explode(items) AS item"
        )
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum("copies").alias("support")
        )
        frequent = materialize(support_counts.filter(col("support") >= min_count))
        itemsets_by_size.append(
            frequent.selectExpr("array_append(prefix, item) AS itemset", "support")
        )
        if size < max_size:
            basket_itemsets = balanced_join(
                candidates, frequent.drop("support"), ["prefix", "item"]
            )
            projected = _with_extension_candidates(basket_itemsets)
    return reduce(DataFrame.unionByName, itemsets_by_size)


def _with_extension_candidates(basket_itemsets: DataFrame) -> DataFrame:
    """Pair each frequent itemset in a basket with the subsequent items that could extend it."""
    grouped = basket_itemsets.groupBy("basket_id", "copies", "prefix").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return (
        materialize(grouped.filter("size(items) > 1"))
        .select("*", posexplode("items").alias("place", "item"))
        .selectExpr(
            "basket_id",
            "copies",
            "array_append(prefix, item) AS prefix",
            "slice(items, place + 2, size(items)) AS items",
        )
    )
