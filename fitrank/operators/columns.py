"""Small DataFrame transformations shared by several query plans."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline

# Maximum number of tasks that one input split is distributed across.
TASKS_PER_SPLIT = 16


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, so a message
    would be parsed again for each predicate on it. Expressions in a generator are never inlined.
    """
    return df.withColumn(name, explode(array(expression)))


def repartition_scan(df: DataFrame, *unique_cols: str) -> DataFrame:
    """Repartition a scan whose input splits would leave at least a quarter of the cores idle.

    Passing a unique column avoids the sort that Spark needs for round-robin partitioning.
    """
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, num_splits * TASKS_PER_SPLIT
    )
    return (
        df.repartition(num_tasks, *unique_cols)
        if 0 < num_splits <= 0.75 * num_tasks
        else df
    )


def repartition_across_cores(materialized: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame if it has too few partitions."""
    num_cores = materialized.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * materialized.rdd.getNumPartitions() <= num_cores
    return materialized.repartition(num_cores) if is_underpartitioned else materialized


def aggregate_rows(df: DataFrame, row_specs: Sequence[Mapping[str, str]]) -> DataFrame:
    """Build a report in one pass, where each cell is a SQL aggregate over the whole DataFrame.

    Unlike `groupBy`, this returns every report row even when the input is empty.
    """
    row_fields = [
        ", ".join(f"{expr} AS {name}" for name, expr in spec.items())
        for spec in row_specs
    ]
    structs_sql = ", ".join(f"struct({fields})" for fields in row_fields)
    return df.selectExpr(f"array({structs_sql}) AS report").select(inline("report"))
