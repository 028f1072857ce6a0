"""Cost tests for searching a saved index after many incremental updates."""

import pytest

from fitrank.jobs import signatures
from fitrank.plans.matching import entries
from fitrank.schemas import OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from fitrank.sources import tables
from fitrank.sources.store import STORE_SCHEMA, ParquetStore
from tests import costs
from tests.building import create_dataframe, opportunity, student
from tests.comparing import assert_same_rows


def test_search_does_not_remerge_updates(spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.load(
        create_dataframe(
            spark, [student(n, [f"old{n}"]) for n in range(8000)], STUDENT_SCHEMA
        )
    )
    index = signatures.save_index(store, f"{tmp_path}/index")
    updates = [student(n, [f"new{n}"], last_offset=n) for n in range(6000)]
    store.upsert(create_dataframe(spark, updates, STORE_SCHEMA))
    index.follow(store)
    matcher = signatures.CurrentMatcher(store, index=index)()
    postings = [
        opportunity(n, [skill]) for n, skill in enumerate(["old5", "new5", "old7000"])
    ]
    with costs.shuffling(spark) as metrics:
        matches = entries(
            matcher.shortlists(create_dataframe(spark, postings, OPPORTUNITY_SCHEMA)),
            "opportunity_id",
        )
        assert_same_rows(
            matches.select("opportunity_id", "student_id"), [(1, 5), (2, 7000)]
        )
    assert 0 < metrics["rows"] < 100


def test_single_update_does_not_rewrite_large_index(spark, monkeypatch, tmp_path):
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.load(
        create_dataframe(
            spark, [student(n, [f"old{n}"]) for n in range(500)], STUDENT_SCHEMA
        )
    )
    index = signatures.save_index(store, f"{tmp_path}/index")
    store.upsert(
        create_dataframe(spark, [student(500, ["new"], last_offset=1)], STORE_SCHEMA)
    )
    monkeypatch.setattr(tables, "BUCKET_BYTES", 8000)
    initial_revision = index.revision()
    index.follow(store)
    assert index.revision() == initial_revision + 1
    assert index.entries().count() == 501


@pytest.mark.parametrize("batches", [0, 1, 2])
def test_first_search_scans_each_entry_once(spark, setting, tmp_path, batches):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.load(
        create_dataframe(
            spark, [student(n, [f"old{n}"]) for n in range(300)], STUDENT_SCHEMA
        )
    )
    index = signatures.save_index(store, f"{tmp_path}/index", None)
    for batch in range(batches):
        updates = [student(n, [f"new{n}"], last_offset=batch) for n in range(100)]
        store.upsert(create_dataframe(spark, updates, STORE_SCHEMA))
        index.follow(store)
    postings = create_dataframe(
        spark, [opportunity(0, ["old5"]), opportunity(1, ["new5"])], OPPORTUNITY_SCHEMA
    )
    with costs.shuffling(spark) as metrics:
        matcher = signatures.CurrentMatcher(store, index=index)()
        matches = entries(matcher.shortlists(postings), "opportunity_id")
        assert_same_rows(
            matches.select("opportunity_id", "student_id"), [(min(batches, 1), 5)]
        )
    assert metrics["scanned"] == 300 + 100 * batches


@pytest.mark.parametrize("batches", [1, 2])
def test_single_scan_merge_preserves_null_and_duplicate_keys(spark, tmp_path, batches):
    def create_versions_df(name, *versions):
        rows = [(*version, name) for version in versions]
        return spark.createDataFrame(rows, "id bigint, version bigint, name string")

    table_args = f"{tmp_path}/table", {
        "id": "bigint",
        "version": "bigint",
        "name": "string",
    }
    unbucketed = tables.KeyedTable(
        spark, *table_args, ["id"], "version", bucketed=False
    )
    duplicates = [(None, None), (1, None), (2, None)] * 2
    unbucketed.replace(
        create_versions_df(
            "loaded", *duplicates, (3, 5), (4, 5), (5, 5), (6, 5), (7, None)
        )
    )
    updates = [
        create_versions_df(
            None,
            (None, 1),
            (2, 1),
            (3, 4),
            (4, 5),
            (5, 6),
            (6, None),
            (7, None),
            (8, None),
        ),
        create_versions_df("later", (None, 2), (2, 0), (3, 9), (5, 6), (9, 1)),
    ]
    for batch in updates[:batches]:
        unbucketed.upsert(batch)
    bucketed = tables.KeyedTable(spark, *table_args, ["id"], "version")
    assert_same_rows(unbucketed.read(), bucketed.read().collect())
    assert_same_rows(
        unbucketed.read().filter("id < 3"), [(1, None, "loaded")] * 2 + [(2, 1, None)]
    )


def test_similarity_bound_discounts_only_updates_missing_from_statistics(
    spark, tmp_path
):
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.load(
        create_dataframe(spark, [student(n, ["a"]) for n in range(100)], STUDENT_SCHEMA)
    )
    index = signatures.save_index(store, f"{tmp_path}/index", None)

    def upsert_and_get_bound(skill, offset):
        updates = [student(n, [skill], last_offset=offset) for n in range(80)]
        store.upsert(create_dataframe(spark, updates, STORE_SCHEMA))
        index.follow(store)
        profiles, _, token_stats = index.prepared()
        return (
            profiles.filter("student_id = 99")
            .select(token_stats.assured_similarity(50))
            .first()[0]
        )

    # The smallest set size that the token statistics distinguish is two tokens.
    assert upsert_and_get_bound("a", 1) == 1 / 2
    assert upsert_and_get_bound("b", 2) is None
