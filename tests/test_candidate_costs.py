"""Shuffle cost tests for shortlist refreshes: changed profiles and hundreds of candidates each."""

import pytest

from fitrank.operators import nearest
from fitrank.operators.census import Census
from fitrank.sources import tables
from fitrank.workspace import materialize
from tests import costs
from tests.comparing import assert_same_rows


def test_probe_columns_are_not_shuffled_per_candidate(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PILOT_PAIRS", 0)
    targets = materialize(
        spark.range(3000).selectExpr("id", "array(1L, xxhash64(id)) AS tokens")
    )
    search = nearest.NearestSets(
        targets, Census(targets), "id", 100, min_similarity=0.0
    )
    # Each note is 1,280 bytes of synthetic, incompressible text.
    note_expr = "array_join(transform(sequence(1, 20), n -> sha2(concat(id, ' ', n), 256)), '') AS note"
    probes = materialize(
        spark.range(150).selectExpr("id AS probe", "array(1L) AS tokens", note_expr)
    )
    with costs.shuffling(spark) as metrics:
        candidates = (
            search.nearest(probes, "probe")
            .select("probe", "note", "id", "rank")
            .collect()
        )
    probe_rows = probes.select("probe", "note").collect()
    assert_same_rows(
        candidates, [(*probe, n, n + 1) for probe in probe_rows for n in range(100)]
    )
    assert 0 < metrics["bytes"] < 200 * len(candidates)


@pytest.mark.parametrize(
    ("held", "most_moved"), [("NULL", 200), ("nullif(id, 7)", 400)]
)
def test_upserts_are_compared_only_with_versioned_rows(
    spark, setting, monkeypatch, tmp_path, held, most_moved
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    schema = {"id": "bigint", "version": "bigint"}
    table = tables.KeyedTable(spark, f"{tmp_path}/table", schema, ["id"], "version")
    table.replace(spark.range(100).selectExpr("id", f"{held} AS version"))
    table.upsert(spark.range(100).selectExpr("id", "50 AS version"))
    monkeypatch.setattr(tables, "BUCKET_BYTES", 1)
    assert costs.shuffled_rows(table.read()) <= most_moved
    assert_same_rows(
        table.read(), [(n, 50 if held == "NULL" else max(n, 50)) for n in range(100)]
    )
