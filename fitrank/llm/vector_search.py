"""Exact top-k search by integer inner product, with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors are
distributed evenly and neither side has to fit on one machine. Shards are searched in rounds of
increasing size. Each query uses its k-th best score from earlier rounds as a lower bound, which
prunes the trees so that most shards return no candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from fitrank.llm import arrays
from fitrank.llm.kd_tree import NO_SCORE, KDTree
from fitrank.operators.top_k import top_k
from fitrank.workspace import materialize_as_parquet

# Target number of vector components per shard or block (16 MiB).
COMPONENTS_PER_PARTITION = 1 << 21

# Minimum shard size when creating extra shards to use all cores.
MIN_SHARD_COMPONENTS = 1 << 16

ROUND_GROWTH_FACTOR = 8

# Below these squared norms, scores and bounds fit in int64 and float64, respectively.
MAX_SQUARED_NORM = 2.0**60
MAX_FLOAT64_SQUARED_NORM = 2**50

HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component to floor(scale * x), or null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < MAX_SQUARED_NORM, floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    components_per_partition: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` best vectors per query.

    Both inputs have a `vec_id` and an integer `vector`. A query never matches its own id, and ties
    go to the smaller id. Shorter vectors are zero-padded. A row is excluded if its id, its vector
    or any component is null, or if its norm is 2^30 or more, since scores could then overflow.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored; empty input returns no rows.
    """
    vectors, vector_components = _filter_valid_vectors(vectors)
    queries, query_components = _filter_valid_vectors(queries)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        vector_components // components_per_partition + 1,
        min(num_cores, vector_components // MIN_SHARD_COMPONENTS),
    )
    num_blocks = query_components // components_per_partition + 1
    vectors = vectors.withColumns(
        {"shard": _partition_id(num_shards), "block": _explode_range(0, num_blocks)}
    )
    queries = queries.withColumn("block", _partition_id(num_blocks)).withColumnRenamed(
        "vec_id", "query_id"
    )

    top_hits = None
    for start, end in _plan_search_rounds(num_shards):
        round_vectors = vectors.filter(col("shard").between(start, end - 1))
        round_queries = _with_min_scores(queries, top_hits, k).withColumn(
            "shard", _explode_range(start, end)
        )
        cogrouped = round_vectors.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), HIT_SCHEMA
        )
        if top_hits is not None:
            hits = hits.unionByName(top_hits.drop("rank"))
        top_hits = materialize_as_parquet(
            top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid rows, deduplicated by id, and the element count of their padded matrix."""
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    df = materialize_as_parquet(
        df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_rows, max_dim = df.agg(count("*"), F.max(size("vector"))).first()
    return df, num_rows * (max_dim or 1)


def _partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _plan_search_rounds(num_shards: int) -> list[tuple[int, int]]:
    """Return the [start, end) shard range for each round, beginning with a single shard."""
    if num_shards == 1:
        return [(0, 1)]
    last_round_start = -(-num_shards // ROUND_GROWTH_FACTOR)
    return [*_plan_search_rounds(last_round_start), (last_round_start, num_shards)]


def _with_min_scores(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add `floor`, the minimum score a vector needs to enter the query's top k."""
    if top_hits is None:
        return queries.withColumn("floor", lit(NO_SCORE))
    min_scores = top_hits.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    return queries.join(min_scores, "query_id", "left").fillna({"floor": NO_SCORE})


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if shard.num_rows == 0 or block.num_rows == 0:
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    matrix = _to_padded_matrix(
        pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
    )
    points = matrix[: shard.num_rows]
    queries = matrix[shard.num_rows :]
    query_ids = block["query_id"].to_numpy()
    min_scores = block["floor"].to_numpy().astype(matrix.dtype)
    top_hits = KDTree(shard["vec_id"].to_numpy(), points).search(
        query_ids, queries, min_scores, k
    )
    return pa.table(
        {
            "query_id": np.repeat(query_ids, top_hits.found.sum(axis=1)),
            "vec_id": top_hits.ids[top_hits.found],
            "score": top_hits.scores[top_hits.found].astype(np.int64),
        }
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix, using float64 for faster multiplication when it is exact."""
    lengths = np.diff(arrays.get_offsets(vectors))
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    fits_float64 = (
        np.einsum("ij,ij->i", matrix, matrix).max() < MAX_FLOAT64_SQUARED_NORM
    )
    return matrix.astype(np.float64) if fits_float64 else matrix
