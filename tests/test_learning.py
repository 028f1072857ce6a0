"""Tests that the models keep shuffle volume low on long-tailed skill and major distributions."""

from fitrank.plans import learning
from fitrank.schemas import STUDENT_SCHEMA
from tests import costs
from tests.building import create_dataframe, student


def test_one_large_profile_does_not_inflate_candidates_for_all_students(spark):
    skills = [f"s{n:03}" for n in range(200)]
    rows = [student(0, skills), *(student(n, ["a"]) for n in range(1, 30))]
    suggestions = learning.suggest_skills(create_dataframe(spark, rows, STUDENT_SCHEMA))
    actual = {row.student_id: row.suggestions for row in suggestions.collect()}
    assert actual == {0: ["skill:a"]} | {
        n: [f"skill:{s}" for s in skills[:5]] for n in range(1, 30)
    }
    aggregates = [
        op
        for op in costs.get_executed_operators(suggestions)
        if "Aggregate" in op.nodeName()
    ]
    assert aggregates
    assert not any("ranking" in op.child().schema().fieldNames() for op in aggregates)


def test_rare_majors_of_a_common_skill_are_not_shuffled_per_student(spark):
    rows = [
        student(5 * n + 1, ["a"], major=f"rare{n}" if n < 60 else "usual")
        for n in range(200)
    ]
    predictions = learning.predict_majors(create_dataframe(spark, rows, STUDENT_SCHEMA))
    assert costs.shuffled_rows(predictions) < 5 * len(rows)
    assert {row.predicted_major for row in predictions.collect()} == {"usual"}


def test_low_weight_votes_break_ties_and_can_determine_prediction(spark):
    samples = [("a", "x")] * 29 + [("a", "y")] + [("b", "y")] * 29 + [("b", "z")]
    for skill in "cde":
        samples += [(skill, f"{skill}{n // 2}") for n in range(28)] + [(skill, "weak")]
    rows = [
        student(5 * n + 1, [skill], major=major)
        for n, (skill, major) in enumerate(samples)
    ]
    rows += [student(2, ["a", "b"]), student(3, ["c", "d", "e"])]
    predictions = learning.predict_majors(
        create_dataframe(spark, rows, STUDENT_SCHEMA)
    ).filter("known_major IS NULL")
    assert dict(predictions.select("student_id", "predicted_major").collect()) == {
        2: "y",
        3: "weak",
    }
