"""Shuffle cost tests for point-in-time shortlists, computed as of each posting's timestamp."""

import pytest

from fitrank.operators import balanced_join, gathering, nearest
from fitrank.plans import history
from fitrank.plans.history import profile_periods, shortlists_as_of_posting
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import MESSAGE_SCHEMA, OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from tests import costs
from tests.building import (
    create_dataframe,
    profile_message,
    minutes_after_noon,
    opportunity,
    student,
)
from tests.comparing import assert_same_rows


def test_unmatched_rows_are_not_shuffled_when_keys_exceed_layout_limit(
    spark, setting, monkeypatch
):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "0")
    monkeypatch.setattr(balanced_join, "LAYOUT_KEYS", 25)
    left = spark.range(3000).toDF("key")
    right = spark.range(2900, 6000).toDF("key")
    joined = balanced_join.balanced_join(left, right, ["key"])
    assert costs.shuffled_rows(joined) < 400
    assert_same_rows(joined, [(key,) for key in range(2900, 3000)])


@pytest.mark.parametrize("busy_rows", [10, 1000])
def test_most_profile_versions_are_shuffled_once(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(gathering, "BUSY_ROWS", busy_rows)
    student_ids = [1] * 20 + [n for n in range(2, 102) for _ in range(5)]
    timestamps = [minutes_after_noon(offset) for offset in range(len(student_ids))]
    messages = [
        profile_message(n, {"id": key, "skills": ["a"]}, timestamps[n])
        for n, key in enumerate(student_ids)
    ]
    end_times = [
        end if a == b else None
        for a, b, end in zip(student_ids, student_ids[1:], timestamps[1:])
    ]
    expected = [
        *zip(student_ids, range(len(messages)), [*end_times, None]),
        *[(2, None, timestamps[20])] * 2,
    ]
    students = create_dataframe(spark, [student(2, ["a"])] * 2, STUDENT_SCHEMA)
    with costs.shuffling(spark) as metrics:
        periods = profile_periods(
            students,
            create_dataframe(spark, messages + messages[15:25], MESSAGE_SCHEMA),
        )
        assert_same_rows(
            periods.select("student_id", "profile_offset", "valid_to"), expected
        )
    assert 0 < metrics["rows"] < 2 * len(messages)


def _build_shortlists(spark, postings, students, messages, rules=MatchRules()):
    input_dfs = create_dataframe(spark, postings, OPPORTUNITY_SCHEMA), create_dataframe(
        spark, students, STUDENT_SCHEMA
    )
    shortlists = shortlists_as_of_posting(
        *input_dfs, create_dataframe(spark, messages, MESSAGE_SCHEMA), rules
    )
    return shortlists.select("opportunity_id", "student_id", "profile_offset")


def _build_update_messages(student_ids, minutes_apart):
    return [
        profile_message(
            n,
            {"id": student_id, "skills": ["a"]},
            minutes_after_noon(n * minutes_apart),
        )
        for n, student_id in enumerate(student_ids)
    ]


def test_postings_are_not_replicated_for_rare_bucket_widths(spark, setting):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "0")
    skills = [[f"skill {n} {i}" for i in range(20)] for n in range(200)]
    postings = [
        opportunity(n, required, min_similarity=0.05)
        for n, required in enumerate(skills)
    ]
    students = [student(n, skills[n]) for n in range(5)]
    with costs.shuffling(spark) as metrics:
        shortlists = _build_shortlists(
            spark, postings, students, _build_update_messages([9, 9, 9], 10)
        )
        assert_same_rows(shortlists, [(n, n, None) for n in range(5)])
    assert 0 < metrics["rows"] < 3 * sum(map(len, skills))


@pytest.mark.parametrize(
    ("unchanged", "minutes_apart", "widths"),
    [(50, 10, []), (5, 10, [3600]), (5, 600, [86_400])],
)
def test_selects_bucket_width_that_fits_most_versions(
    spark, unchanged, minutes_apart, widths
):
    students = create_dataframe(
        spark, [student(n, ["a"]) for n in range(unchanged)], STUDENT_SCHEMA
    )
    messages = create_dataframe(
        spark, _build_update_messages([99] * 30, minutes_apart), MESSAGE_SCHEMA
    )
    assert (
        history._explode_time_buckets(profile_periods(students, messages))[1] == widths
    )


def test_pilot_search_finds_active_version_among_short_lived_versions(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "PILOT_PAIRS", 0)
    postings = [
        opportunity(n, ["a"], posted_at=minutes_after_noon(n)) for n in (-1, 0, 60, 599)
    ]
    shortlists = _build_shortlists(
        spark,
        postings,
        [],
        _build_update_messages([1, 2, 3] * 200, 1),
        MatchRules(candidate_limit=2),
    )
    assert_same_rows(
        shortlists, [(0, 1, 0), (60, 1, 60), (60, 2, 58), (599, 1, 597), (599, 2, 598)]
    )


def test_preserves_rows_with_null_ids_duplicate_ids_or_null_timestamps(spark):
    students = [student(key, ["b"]) for key in (None, 2, 2)] + [
        student(3),
        student(4, [None]),
    ]
    postings = [opportunity(key, ["b"]) for key in (None, 1, 1)] + [opportunity(2)]
    postings += [opportunity(3, ["a"]), opportunity(4, ["a"], posted_at=None)]
    expected = [
        (posting_id, key, None) for posting_id in (None, 1, 1) for key in (None, 2, 2)
    ]
    shortlists = _build_shortlists(
        spark,
        postings,
        students,
        [*_build_update_messages([9, 9, 9], 10), profile_message(3, None)],
    )
    assert_same_rows(shortlists, [*expected, (3, 9, 0), (4, 9, 2)])
