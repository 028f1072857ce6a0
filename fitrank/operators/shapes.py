"""Normalize near-duplicate token sets into exact duplicates.

A token missing from the other side of a join counts toward its set's size but never toward an
overlap. Sets that differ only in such tokens have the same *shape*: they are equally similar to any
other set. Replacing those tokens with numbered placeholders makes such sets identical.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    transform,
    xxhash64,
)

from fitrank.functions.text import coalesce_array
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.columns import with_column_once
from fitrank.workspace import materialize


def pad_tokens(tokens: Column, size: Column, side: str) -> Column:
    """Pad `tokens` to `size` with placeholders unique to this side of the join."""
    padding = array_repeat(lit(side), size - F.size(tokens))
    return concat(tokens, transform(padding, lambda name, index: xxhash64(name, index)))


def intersect_tokens(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct `token` that occurs in the `tokens` of both DataFrames."""
    combined = left.selectExpr("tokens", "1 AS side").union(
        right.selectExpr("tokens", "2")
    )
    by_token = combined.withColumn("token", explode("tokens")).groupBy("token")
    return materialize(
        by_token.agg(bit_or("side").alias("sides")).filter("sides = 3").drop("sides")
    )


def mask_unshared_tokens(
    df: DataFrame, key: str, shared_tokens: DataFrame, side: str
) -> DataFrame:
    """Replace `tokens` not in `shared_tokens` with placeholders. Rows must be unique by `key`."""
    exploded = df.selectExpr(key, "explode(tokens) AS token")
    flagged = balanced_join(
        exploded, shared_tokens.withColumn("_shareable", lit(True)), ["token"], "left"
    )
    # Most tokens are shared, so it is cheaper to aggregate the unshared ones.
    unshared_by_key = flagged.filter("_shareable IS NULL").groupBy(key)
    retained_tokens = sort_array(array_except("tokens", coalesce_array("_lost")))
    return (
        df.join(unshared_by_key.agg(collect_list("token").alias("_lost")), key, "left")
        .withColumn("_kept", retained_tokens)
        .withColumn("tokens", pad_tokens(col("_kept"), F.size("tokens"), side))
        .drop("_lost", "_kept")
    )


def mask_listed_tokens(shapes: DataFrame, list_column: str) -> DataFrame:
    """Apply a shape's placeholders to `list_column`: all its original tokens, possibly repeated."""
    placeholder_map = map_from_arrays(
        array_except(list_column, "tokens"), array_except("tokens", list_column)
    )
    masked = transform(
        list_column, lambda token: coalesce(col("_fillers")[token], token)
    )
    return (
        with_column_once(shapes, "_fillers", placeholder_map)
        .withColumn(list_column, masked)
        .drop("_fillers")
    )
