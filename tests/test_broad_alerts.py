"""Tests for alerts on opportunities that match a large fraction of all students."""

from fitrank.operators import balanced_join, gathering
from fitrank.plans import alerts
from fitrank.queries.dataset import Dataset
from fitrank.schemas import MESSAGE_SCHEMA, OPPORTUNITY_SCHEMA
from tests import costs
from tests.building import create_dataframe, profile_message, opportunity
from tests.comparing import assert_same_rows


def test_broad_alerts_are_not_shuffled(spark):
    postings = [
        opportunity(n, ["common", f"own{n % 40}"], min_similarity=0.0)
        for n in range(50)
    ]
    messages = [
        profile_message(n, {"id": 1 + n % 100, "skills": ["common"]})
        for n in range(200)
    ]
    with costs.shuffling(spark) as metrics:
        finder = alerts.AlertFinder(
            create_dataframe(spark, postings, OPPORTUNITY_SCHEMA)
        )
        alerts_df = finder.first_fits(
            create_dataframe(spark, messages, MESSAGE_SCHEMA)
        ).select(*alerts.PAIR_KEY, "msg_offset")
        assert_same_rows(
            alerts_df,
            [(posting_id, 1 + n, n) for posting_id in range(50) for n in range(100)],
        )
    assert 0 < metrics["rows"] < 5 * len(messages)


def test_alerts_for_broad_and_selective_requirements_with_skewed_students(
    spark, folder, model, setting, monkeypatch
):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "30000")
    monkeypatch.setattr(alerts, "ALERTS_PER_MESSAGE", 0)
    monkeypatch.setattr(gathering, "BUSY_ROWS", 5)
    splits = []

    def gathered_spy(*args):
        splits.append(gathering.gathered(*args))
        return splits[-1]

    monkeypatch.setattr(alerts, "gathered", gathered_spy)
    dataset = Dataset(spark, folder)
    alerts_df = alerts.AlertFinder(dataset.opportunities()).first_fits(
        dataset.topic().read()
    )
    assert_same_rows(alerts_df, model.stream_profile_alerts())
    assert splits[0].busy is not None
