"""Connected components of a graph with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from fitrank.operators.balanced_join import balanced_join
from fitrank.workspace import materialize_as_parquet, temporary_tables

# Maximum number of edges that a task contracts at once.
CHUNK_EDGES = 2_000_000


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """Return each non-root `node` with its `component`, identified by its root (minimum node id).

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the iteration count
    is logarithmic in the path length. Before each iteration, tasks contract their edges locally.
    Partitions are made as large as a task can handle, since scattered edges share few nodes.
    """
    edges = edges.select(
        greatest(first, second).alias("node"), least(first, second).alias("parent")
    ).filter("node > parent")
    with temporary_tables(edges.sparkSession) as retained_tables:
        edges = materialized = materialize_as_parquet(edges)
        while True:
            chunks = edges.distinct().coalesce(materialized.count() // CHUNK_EDGES + 1)
            materialized = materialize_as_parquet(
                chunks.mapInArrow(_contract, "node long, parent long")
            )
            if _is_star_forest(materialized):
                retained_tables.append(materialized)
                return materialized.withColumnRenamed("parent", "component")
            edges = _small_star(materialize_as_parquet(_large_star(materialized)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one parent and that every parent is a root."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1), struct(parent AS node, 0)))"
    )
    degrees = (
        endpoints.toDF("node", "up")
        .groupBy("node")
        .agg(F.sum("up").alias("up"), count("*"))
    )
    return degrees.toDF("node", "up", "edges").filter("up > 0 AND edges > 1").isEmpty()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that node's minimum parent, if it has one."""
    min_parents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = balanced_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    joined = balanced_join(edges, _find_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= CHUNK_EDGES:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each non-root node to the minimum node of its component in `edges`, using union-find."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while not np.array_equal(root[src], root[dst]):
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})
