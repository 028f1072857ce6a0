"""Deterministic, size-bounded sampling of training data."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    floor,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Rows are hashed into buckets whose expected sizes grow by 2% each. There are at most 2,200
# buckets regardless of row count, and a sample is a contiguous range of whole buckets.
BUCKET_GROWTH_FACTOR = 1.02


def held_out(key: str = "doc_id") -> Column:
    """Return whether the row is in the 25% holdout set reserved for measuring accuracy."""
    return crc32(col(key).cast("string")) % 4 == 2


def bounded_sample(
    df: DataFrame,
    key: str,
    max_rows: int,
    stratify_by: str | None = None,
    max_classes: int = 256,
) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, overall or per `stratify_by` value.

    One aggregation over these two columns determines how many buckets fit. The sample is then a
    plain filter, so wide rows are never shuffled or collected.
    """
    key_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 2) + 1
    bucket = floor(log(BUCKET_GROWTH_FACTOR, key_hash))
    group = col(stratify_by) if stratify_by else lit("all")
    bucket_counts = (
        df.filter(group.isNotNull())
        .groupBy(group.alias("group"), bucket.alias("lot"))
        .count()
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("lot"))
    cutoffs = (
        bucket_counts.select(
            "group",
            when(running_count <= max_rows, col("lot")).otherwise(-1).alias("lot"),
        )
        .groupBy("group")
        .agg(F.max("lot"))
        .orderBy("group")
        .take(max_classes + 1)
    )
    if len(cutoffs) > max_classes:
        raise ValueError(f"{stratify_by} has more than {max_classes} different values")
    if not cutoffs:
        return df.filter(lit(False))
    return df.filter(bucket <= create_map(*map(lit, chain(*cutoffs)))[group])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for up to `max_rows` ids with `label_col` set.

    If an id has conflicting labels, true takes precedence.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = bounded_sample(valid_labels, "doc_id", max_rows)
    sampled_labels = sampled_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
