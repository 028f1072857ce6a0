"""Greedy one-to-one matching that selects pairs in a given order."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fitrank.functions.text import ColumnOrName
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.components import connected_components
from fitrank.operators.top_k import first_per_key, top_k
from fitrank.workspace import materialize_as_parquet, temporary_tables

# Maximum number of pairs per connected component that a task processes in one step.
STEP_PAIRS = 50_000

# Mutual-best matching repeats as long as each step leaves at most this fraction of the pairs.
PROGRESS_RATIO_THRESHOLD = 0.8


def greedy_matching(
    pairs: DataFrame, left: str, right: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Select pairs in `order`, skipping any that share an id with an already selected pair.

    The order must have no ties. Each `left` id must have few pairs; a `right` id may have any
    number. A pair that ranks first for both its ids is always a match, so all such pairs are
    selected at once, regardless of component size. Once that stalls or few pairs remain, the
    connected components are computed and each is matched sequentially within a single task.
    """
    with temporary_tables(pairs.sparkSession) as matches:

        def run_step(step: Callable, remaining: DataFrame) -> tuple[DataFrame, int]:
            selected = step(remaining, left, right, order).select(*pairs.columns)
            matches.append(materialize_as_parquet(selected))
            for id_col in (left, right):
                remaining = remaining.join(
                    matches[-1].select(id_col), id_col, "left_anti"
                )
            remaining = materialize_as_parquet(remaining)
            return remaining, remaining.count()

        remaining = materialize_as_parquet(pairs)
        previous_count, count = math.inf, remaining.count()
        while STEP_PAIRS < count <= PROGRESS_RATIO_THRESHOLD * previous_count:
            previous_count, (remaining, count) = count, run_step(
                _mutual_best_pairs, remaining
            )
        remaining = materialize_as_parquet(_with_components(remaining, left, right))
        for step in cycle((_select_greedy_pairs, _mutual_best_pairs)):
            remaining, count = run_step(step, remaining)
            if count == 0:
                return reduce(DataFrame.unionByName, matches)


def _with_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    edges = pairs.withColumn("node", F.min(right).over(Window.partitionBy(left)))
    components = connected_components(edges, right, "node")
    return balanced_join(edges, components, ["node"], "left", costly_left=True).select(
        *pairs.columns, coalesce("component", "node").alias("component")
    )


def _select_greedy_pairs(
    grouped: DataFrame, left: str, right: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    top_pairs = top_k(grouped, ["component"], order, STEP_PAIRS, "_place")
    ordered = top_pairs.repartition("component").sortWithinPartitions(
        "component", "_place"
    )
    return ordered.mapInArrow(
        partial(_match_greedily, left=left, right=right), ordered.schema
    )


def _mutual_best_pairs(
    pairs: DataFrame, left: str, right: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    best_for_right = first_per_key(pairs, [right], order).select(left, right)
    return first_per_key(pairs, [left], order).join(
        best_for_right, [left, right], "left_semi"
    )


def _match_greedily(
    batches: Iterator[pa.RecordBatch], left: str, right: str
) -> Iterator[pa.RecordBatch]:
    current_component = None
    matched_left = set()
    matched_right = set()
    for batch in batches:
        is_selected = []
        for component, left_id, right_id in zip(
            *(batch[name].to_pylist() for name in ("component", left, right))
        ):
            if component != current_component:
                current_component = component
                matched_left = set()
                matched_right = set()
            is_selected.append(
                left_id not in matched_left and right_id not in matched_right
            )
            if is_selected[-1]:
                matched_left.add(left_id)
                matched_right.add(right_id)
        yield batch.filter(pa.array(is_selected, pa.bool_()))
