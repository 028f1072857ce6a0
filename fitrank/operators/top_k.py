"""Top-k rows per group, without shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fitrank.functions.text import ColumnOrName

MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
NUM_SALTS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per key in the given order, numbered from 1 in `rank_column`.

    For a small `k`, Spark applies the limit map-side, before the shuffle. Above its threshold for
    that optimization, each group is salted and first reduced to `k` rows per salt.
    """

    def limit_per_group(
        input_df: DataFrame, partition_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= k
        )

    if k > int(df.sparkSession.conf.get(MAP_SIDE_LIMIT_SETTING)):
        salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), NUM_SALTS))
        df = limit_per_group(salted, [*keys, "_salt"]).drop("_salt", rank_column)
    return limit_per_group(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def collect_by_rank(rank_column: str, value: ColumnOrName) -> Column:
    """Aggregate the values of a group limited by `top_k` into an array in rank order."""
    value = col(value) if isinstance(value, str) else value
    entry = when(
        col(rank_column).isNotNull(), struct(rank_column, value.alias("value"))
    )
    return sort_array(collect_list(entry)).getField("value")
