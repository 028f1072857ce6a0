"""Test the sharded KD-tree search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitrank.llm import kd_tree
from fitrank.llm.vector_search import quantize, top_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_colliding_columns


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        )


def create_vectors_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize(("spread", "part_components"), [(3, 150), (2**27, 2000)])
def test_handles_ties_duplicates_and_large_scores_across_shards_and_batches(
    spark, spread, part_components
):
    points = np.random.default_rng(1).integers(-spread, spread, (1200, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    vectors_df = create_vectors_df(spark, list(vectors.items()))
    top_k_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), 5, part_components
    )
    assert_same_rows(
        top_k_df,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 25 == 0], 5
        ),
    )


def test_skips_invalid_and_duplicate_rows_and_returns_all_when_fewer_than_k(spark):
    valid_vectors = {1: [1, 2], 2: [-3], 3: [], 2**63 - 1: [0, 5, 7]}
    skipped_rows = [
        (None, [9]),
        (4, None),
        (5, [1, None]),
        (6, [2**40]),
        (1, [1, 2]),
        (2, [8]),
    ]
    vectors_df = create_vectors_df(spark, [*valid_vectors.items(), *skipped_rows])
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_vectors, valid_vectors, 5),
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    values = [0.5, -0.001, math.nan, math.inf, 1e30, None]
    embeddings_df = spark.createDataFrame(
        [(values,), (None,)], "embedding array<float>"
    )
    quantized_df = embeddings_df.select(quantize(col("embedding")))
    assert_same_rows(quantized_df, [([128, -1, *[None] * 4],), (None,)])


def test_bounds_prune_most_leaves_for_clustered_points(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(32, 16))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = np.floor(
        centres.repeat(256, axis=0) + rng.normal(scale=5, size=(8192, 16))
    )
    offer_calls = []
    original_offer = kd_tree.TopK.offer
    monkeypatch.setattr(
        kd_tree.TopK, "offer", lambda *args: offer_calls.append(original_offer(*args))
    )
    tree = kd_tree.KDTree(np.arange(8192), points)
    top_k = tree.search(
        np.array([0]), points[:1], np.array([float(kd_tree.NO_SCORE)]), 5
    )
    assert top_k.scores[0].tolist() == sorted(points[1:] @ points[0], reverse=True)[:5]
    assert len(offer_calls) <= 8192 / kd_tree.LEAF_ROWS / 4
