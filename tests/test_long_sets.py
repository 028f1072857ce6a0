"""Tests for length filtering: long token sets are not shuffled to join sets too short to match."""

import pytest

from fitrank.operators import balanced_join
from fitrank.operators.set_join import similar_pairs
from fitrank.workspace import materialize
from tests import costs
from tests.comparing import assert_same_rows


def _create_token_sets(spark, id_col, token_ranges):
    ranges_df = spark.createDataFrame(
        token_ranges, f"{id_col} bigint, low int, high int"
    )
    tokens_expr = "transform(sequence(low, high), n -> xxhash64(n)) AS tokens"
    return materialize(ranges_df.selectExpr(id_col, tokens_expr))


def test_length_filter_prunes_pairs_before_shuffle(spark, setting):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "0")
    probes = _create_token_sets(
        spark, "probe", [(0, 1001, 1300), *[(n, n, n) for n in range(1, 301)]]
    )
    short_ranges = [(n, n, n) for n in (1, *range(1001, 1301))]
    targets = _create_token_sets(spark, "target", [(0, 1, 300), *short_ranges])
    pairs = similar_pairs(probes.selectExpr("*", "0.7D AS min_similarity"), targets)
    assert costs.shuffled_rows(pairs) < 10
    assert_same_rows(pairs.select("probe", "target"), [(1, 1)])


@pytest.mark.parametrize("least", [0.0, 1 / 49, 0.5, 48 / 49, 1.0])
def test_length_filter_preserves_all_matching_pairs(spark, least):
    sizes = [1, 2, 24, 25, 47, 48, 49, 50, 96, 97, 98]
    input_dfs = (
        _create_token_sets(spark, name, [(n, 1, n) for n in sizes])
        for name in ("probe", "target")
    )
    expected = [(a, b) for a in sizes for b in sizes if min(a, b) / max(a, b) >= least]
    assert_same_rows(
        similar_pairs(*input_dfs, least).select("probe", "target"), expected
    )
