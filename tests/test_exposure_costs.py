"""Tests that the exposure report runs only one search for most requirements."""

import pytest

from fitrank.plans.diagnostics import exposure
from fitrank.plans.matching import Matcher
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from tests.building import create_dataframe, opportunity, student
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(("hash_tables", "searched_again"), [(None, 2), (10, 3)])
def test_repeats_search_only_for_truncated_lists(
    spark, monkeypatch, hash_tables, searched_again
):
    original_eligible = Matcher.eligible
    requirement_counts = []

    def eligible_spy(self, requirements, among):
        requirement_counts.append(requirements.count())
        return original_eligible(self, requirements, among)

    monkeypatch.setattr(Matcher, "eligible", eligible_spy)
    # Student 7 is the last candidate for skill c and does not meet the minimum studying hours.
    students = [
        student(n, [skill], studying_hours=int(n != 7))
        for n, skill in enumerate("aabbbcccc")
    ]
    postings = [
        opportunity(n, [skill], studying_hours=1) for n, skill in enumerate("aabc")
    ]
    rules = MatchRules(candidate_limit=3, hash_tables=hash_tables)
    exposure_df = exposure(
        Matcher(create_dataframe(spark, students, STUDENT_SCHEMA), rules),
        create_dataframe(spark, postings, OPPORTUNITY_SCHEMA),
    )
    expected = [
        (0, 2, 2),
        (1, 2, 2),
        *[(n, 1, 1) for n in range(2, 7)],
        (7, 0, 0),
        (8, 1, 0),
    ]
    assert_same_rows(
        exposure_df.select("student_id", "eligible_count", "shortlist_count"), expected
    )
    assert requirement_counts == [searched_again]
