"""Tests for joins and searches whose smaller side is too large to broadcast in full."""

import pytest

from fitrank.operators import balanced_join
from tests import costs
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("layout_keys", [1000, 2])
def test_rows_with_skewed_keys_are_not_shuffled(
    spark, setting, monkeypatch, how, layout_keys
):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "1000")
    monkeypatch.setattr(balanced_join, "LAYOUT_KEYS", layout_keys)
    left = spark.range(3000).selectExpr(
        "if(id < 120, id, nullif(id % 4, 3)) AS key", "id AS a"
    )
    right = spark.range(200).selectExpr("nullif(id % 100, 2) AS key", "id AS b")
    joined = balanced_join.balanced_join(left, right, ["key"], how)
    assert costs.shuffled_rows(joined) < 400
    assert_same_rows(joined, left.join(right, "key", how).collect())


def test_hot_key_replication_grows_at_most_linearly(spark, setting, monkeypatch):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "0")
    monkeypatch.setattr(balanced_join, "CELL_ROWS", 20)

    def count_shuffled_rows(num_rows):
        left, right = (
            spark.range(num_rows).selectExpr("1 AS key", f"id AS {name}")
            for name in "ab"
        )
        joined = balanced_join.balanced_join(left, right, ["key"]).filter(
            "abs(a - b) <= 1"
        )
        assert len(joined.collect()) == 3 * num_rows - 2
        return costs.shuffled_rows(joined)

    assert count_shuffled_rows(1280) <= 4 * count_shuffled_rows(320)
