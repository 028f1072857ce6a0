"""Row numbers and running aggregates over groups of any size.

A window function sorts each group in a single task. This module instead range-partitions the rows
into roughly equal parts, so a large group spans several partitions. Each partition is processed
independently and then adjusted by the totals of the preceding ones, at most one row per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from fitrank.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, int]:
    """Return the DataFrame with 1-based row numbers in `output_column`, and its row count.

    Range partitioning reads the input twice, so pass any expensive projection as `transform`. It
    then runs once, just before the numbered rows are materialized.
    """
    partitioned = transform(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    return add_row_numbers_by_part(
        partitioned.withColumn("_range", spark_partition_id()), "_range", output_column
    )


def add_row_numbers_by_part(
    df: DataFrame, part_column: str, output_column: str
) -> tuple[DataFrame, int]:
    """Like `add_row_numbers` without a shuffle, ordering by `part_column`, then existing row order.

    Each part's rows must be contiguous within one partition, as for a range or a whole file.
    One row per part is collected and broadcast.
    """
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    part_stats = (
        indexed.groupBy(part_column).agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, count = {}, 0
    for key, first, size in sorted(part_stats):
        offsets[key] = count + 1 - first
        count += size
    if count == 0:
        return indexed.withColumnRenamed("_place", output_column).drop(part_column), 0
    offset_table = pa.table(
        {part_column: list(offsets), "_shift": list(offsets.values())}
    )
    joined = indexed.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)), part_column
    )
    row_number = col("_place") + col("_shift")
    return (
        joined.withColumn(output_column, row_number).drop(
            part_column, "_place", "_shift"
        ),
        count,
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding or following rows, excluding the current row."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    after: bool = False


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def count_before() -> RunningAggregate:
    return RunningAggregate(F.sum, _null_safe_add, lit(1))


def count_after() -> RunningAggregate:
    return RunningAggregate(F.sum, _null_safe_add, lit(1), after=True)


def max_before(value: Column) -> RunningAggregate:
    """Maximum over preceding rows. Acts as `lag` on a struct that starts with the sort column."""
    return RunningAggregate(F.max, greatest, value)


def min_after(value: Column) -> RunningAggregate:
    """Minimum over following rows. Acts as `lead` on a struct that starts with the sort column."""
    return RunningAggregate(F.min, least, value, after=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key. Keys must not be null, and the order must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    def build_window(
        partition_by: Sequence[str], sort_columns: Sequence[str], spec: RunningAggregate
    ):
        direction = desc if spec.after else asc
        window = Window.partitionBy(*partition_by).orderBy(
            *map(direction, sort_columns)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    totals = partitioned.groupBy(*keys, "_range").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carryover = totals.select(
        *keys,
        "_range",
        *[
            spec.aggregate(col(name))
            .over(build_window(keys, ["_range"], spec))
            .alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ],
    )
    # Only a range's first and last keys can span ranges, so at most two rows per range remain.
    carryover = carryover.dropna(
        how="all", subset=[f"_carried_{name}" for name in aggregates]
    )
    joined = partitioned.join(broadcast(carryover), [*keys, "_range"], "left")
    return joined.select(
        *df.columns,
        *[
            spec.merge(
                spec.aggregate(spec.value).over(
                    build_window([*keys, "_range"], order_by, spec)
                ),
                col(f"_carried_{name}"),
            ).alias(name)
            for name, spec in aggregates.items()
        ],
    )
