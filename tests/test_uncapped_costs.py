"""Shuffle cost tests for matching without a candidate limit."""

from fitrank.operators.shapes import mask_unshared_tokens
from fitrank.plans.matching import Matcher, match_without_cap
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from tests import costs
from tests.building import create_dataframe, opportunity, student
from tests.comparing import assert_same_rows


def test_only_rows_with_unshared_tokens_are_aggregated(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_df = spark.range(1000).selectExpr(
        "id", "array(1L, 2L, if(id < 10, 100 + id, 3)) AS tokens"
    )
    shared_tokens_df = spark.range(1, 4).toDF("token")
    with costs.shuffling(spark) as shuffle_metrics:
        masked_tokens_by_id = dict(
            mask_unshared_tokens(input_df, "id", shared_tokens_df, "student").collect()
        )
    placeholder = masked_tokens_by_id[0][2]
    assert placeholder not in (3, 100)
    assert masked_tokens_by_id == {
        n: [1, 2, placeholder if n < 10 else 3] for n in range(1000)
    }
    assert 0 < shuffle_metrics["rows"] < 1100


def test_shuffle_bytes_per_match_are_bounded(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    students = [student(n, ["a", "b"], gpa="4") for n in range(1, 11)]
    students.append(student(0, ["a", "b", "c"], gpa="4"))
    opportunities = [
        opportunity(n, list("abc"), min_similarity=0.5, min_gpa=n / 500)
        for n in range(1000)
    ]
    matcher = Matcher(create_dataframe(spark, students, STUDENT_SCHEMA))
    with costs.shuffling(spark) as shuffle_metrics:
        matches_df = match_without_cap(
            matcher, create_dataframe(spark, opportunities, OPPORTUNITY_SCHEMA)
        )
        actual_rows = matches_df.select(
            "opportunity_id", "student_id", "match_rank", "lost_to_cap"
        ).collect()
    assert_same_rows(
        actual_rows,
        [
            (n, student_id, student_id + 1, False)
            for n in range(1000)
            for student_id in range(10)
        ],
    )
    assert 0 < shuffle_metrics["bytes"] < 80 * len(actual_rows)


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    students = [student(student_id, ["a"], gpa="3") for student_id in (None, 2, 2, 5)]
    students += [student(1, ["a"]), student(3), student(4, [None])]
    opportunities = [
        opportunity(opportunity_id, ["a"], min_gpa=2.0)
        for opportunity_id in (None, 1, 1)
    ] + [opportunity(2)]
    matcher = Matcher(
        create_dataframe(spark, students, STUDENT_SCHEMA), MatchRules(candidate_limit=3)
    )
    matches_df = match_without_cap(
        matcher, create_dataframe(spark, opportunities, OPPORTUNITY_SCHEMA)
    )
    expected_matches = [(None, 1, True), (2, 2, False), (2, 3, False), (5, 4, True)]
    assert_same_rows(
        matches_df.select("opportunity_id", "student_id", "match_rank", "lost_to_cap"),
        [
            (opportunity_id, *row)
            for opportunity_id in (None, 1, 1)
            for row in expected_matches
        ],
    )
