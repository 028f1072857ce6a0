"""Build a similarity graph of token sets without enumerating all pairs of near duplicates.

A token unique to one set counts toward that set's size but never toward an overlap. Sets that
differ only in such tokens have the same *shape*: they are equally similar to every other set. Only
shapes are compared, so near duplicates that each have their own unique token are compared as one.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
)

from fitrank.functions.text import coalesce_array
from fitrank.functions.tokens import digest
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.set_join import similar_pairs
from fitrank.operators.shapes import pad_tokens
from fitrank.workspace import materialize


class SimilarityGraph(NamedTuple):
    """A compact form of the graph, sufficient for grouping and counting.

    edges: (`one_id`, `other_id`) pairs with the same connected components as the full graph.
    degrees: each connected set's `id`, with the total copies of its neighbors in `linked`.
    """

    edges: DataFrame
    degrees: DataFrame


def similarity_graph(
    sets: DataFrame, min_similarity: float, on: Sequence[str] = ()
) -> SimilarityGraph:
    """Build the graph connecting sets that match on the `on` columns and meet `min_similarity`.

    `sets` must be materialized, with a unique `id`, non-empty `tokens` and a `copies` count.
    """
    members = materialize(_assign_shapes(sets, min_similarity, on))
    shapes = materialize(
        members.groupBy("shape", *on, "shareable", "size").agg(
            F.min("id").alias("id"),
            F.sum("copies").alias("copies"),
            count("*").alias("sets"),
        )
    )
    sides = _build_join_side(shapes, "one", on), _build_join_side(shapes, "other", on)
    is_canonical_pair = expr(
        "one_id < other_id OR (one_id = other_id AND one_sets > 1)"
    )
    shape_edges = materialize(
        similar_pairs(*sides, min_similarity, on=on, where=is_canonical_pair)
    )
    cross_edges = shape_edges.filter("one_id != other_id")
    shape_degrees = (
        shape_edges.select("one_shape", "one_id", "other_id", "other_copies")
        .union(cross_edges.select("other_shape", "other_id", "one_id", "one_copies"))
        .groupBy(col("one_shape").alias("shape"), col("one_id").alias("lowest_id"))
        .agg(
            F.sum("other_copies").alias("linked"),
            expr("any(one_id = other_id) AS to_itself"),
        )
    )
    connected = balanced_join(members, shape_degrees, ["shape"])
    return SimilarityGraph(
        edges=cross_edges.select("one_id", "other_id").union(
            connected.select("id", "lowest_id")
        ),
        degrees=connected.selectExpr(
            "id", "linked - if(to_itself, copies, 0) AS linked"
        ),
    )


def _assign_shapes(
    sets: DataFrame, min_similarity: float, on: Sequence[str]
) -> DataFrame:
    """Add each set's `shape`, dropping sets with too few `shareable` tokens to have an edge."""
    unshared = (
        sets.select(*on, "id", explode("tokens").alias("token"))
        .groupBy(*on, "token")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(collect_list("token").alias("unshared"))
    )
    shared_tokens = array_except("tokens", coalesce_array("unshared")).alias(
        "shareable"
    )
    return (
        sets.join(unshared, "id", "left")
        .select("id", "copies", *on, shared_tokens, size("tokens").alias("size"))
        .filter(size("shareable") / col("size") >= min_similarity)
        .withColumn("shape", digest(*on, "shareable", "size"))
    )


def _build_join_side(shapes: DataFrame, side: str, on: Sequence[str]) -> DataFrame:
    """Convert shapes back to token sets, padded with placeholders the other join side lacks."""
    tokens = pad_tokens(col("shareable"), col("size"), side)
    prefixed = [
        col(name).alias(f"{side}_{name}") for name in ("shape", "id", "copies", "sets")
    ]
    return shapes.select(*on, *prefixed, tokens.alias("tokens"))
