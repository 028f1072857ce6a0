"""Partition rows by key, separating out hot keys that are too large for a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from fitrank.workspace import materialize_with_metrics

# A key with more rows than this is treated as a hot key.
BUSY_ROWS = 10_000

ROWS_PER_TASK = 50_000


class SkewSplit(NamedTuple):
    """Non-skewed rows partitioned by key (`calm`) and hot-key rows (`busy`, None if absent)."""

    calm: DataFrame
    busy: DataFrame | None


def gathered(rows: DataFrame, key: str, row_count: int) -> SkewSplit:
    """Split `row_count` materialized rows into non-skewed rows and hot-key rows.

    Grouping the non-skewed rows by `key` needs no further shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, row_count // ROWS_PER_TASK)
    key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(col("count") > BUSY_ROWS).select(key), keys=count("*")
    )
    if not metrics["keys"]:
        return SkewSplit(rows.repartition(num_partitions, key), None)
    non_skewed, skewed = (
        rows.join(broadcast(hot_keys), key, how) for how in ("anti", "semi")
    )
    return SkewSplit(non_skewed.repartition(num_partitions, key), skewed)
