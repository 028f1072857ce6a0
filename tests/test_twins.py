"""Test that grouping duplicate and near-duplicate students for search does not change results."""

import pytest

from fitrank import queries
from fitrank.plans import matching
from fitrank.queries.dataset import Dataset
from fitrank.schemas import OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from tests import odd_rows
from tests.brute_force import Model
from tests.building import opportunity, student, write_table
from tests.comparing import assert_same_rows
from tests.running import run_queries, get_selected_names

GRADES = [None, "2,0", "3.5", "3,50"]
HOURS = [None, 60, 120]
DUPLICATE_SKILL_STUDENTS = [
    student(n, list("abcd"), gpa=GRADES[n % 4], studying_hours=HOURS[n % 3])
    for n in range(9, 1209)
]
OTHER_STUDENTS = [
    student(n, list("abcdefgh"[n % 3 : n]), gpa="3", studying_hours=90)
    for n in range(9)
]
OTHER_STUDENTS += [
    student(n, [*"pqrstuv", f"own {n}"], gpa=GRADES[n % 2]) for n in range(2000, 3100)
]
OPPORTUNITIES = [
    opportunity(1, list("abcd")),
    opportunity(2, list("abcd")),
    opportunity(3, list("abcde"), min_gpa=3.0),
    opportunity(4, list("abcdef"), studying_hours=90),
    opportunity(5, list("aagh"), min_similarity=0.1, min_gpa=2.0, studying_hours=100),
    *(
        opportunity(n, [*"pqrstuv", f"rare {n}"], min_gpa=n % 2 or None)
        for n in range(10, 34)
    ),
    opportunity(40, [*"pqrstuv", "own 3000"]),
    # These share a token pattern. Each repeats a token that no student has or the near-duplicates share.
    opportunity(6, [*"pqrstuv", *"w" * 7, *"xy"]),
    opportunity(7, [*"pqrstuv", *"k" * 7, *"lm"]),
    opportunity(8, [*"pqrstuv", *"wx", *"z" * 7]),
    opportunity(9, [*"pqrstuv", *"p" * 6, *"wxy"]),
]


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    odd_rows.write_empty_tables(data_dir)
    write_table(
        data_dir / "students.parquet",
        OTHER_STUDENTS + DUPLICATE_SKILL_STUDENTS,
        STUDENT_SCHEMA,
    )
    write_table(data_dir / "opportunities.parquet", OPPORTUNITIES, OPPORTUNITY_SCHEMA)
    return str(data_dir)


@pytest.fixture(scope="module")
def crowded_result(spark, crowded_folder, request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(matching, "CROWD_HOLDERS", 1000)
        return run_queries(
            spark, queries.get_queries(), get_selected_names(request), crowded_folder
        )


def test_near_duplicates_collapse_into_few_groups(spark, crowded_folder, monkeypatch):
    monkeypatch.setattr(matching, "CROWD_HOLDERS", 1000)
    dataset = Dataset(spark, crowded_folder)
    matcher, prepared_df = dataset.matcher().by_shape(dataset.opportunities())
    assert matcher.twins.leaders.filter("student_id >= 2000").count() == 3
    assert (
        prepared_df.filter("opportunity_id >= 10").select("ask_id").distinct().count()
        == 3
    )


def test_duplicates_have_one_representative_per_gpa_and_hours(spark, crowded_folder):
    groups_df = (
        Dataset(spark, crowded_folder).matcher().twins.leaders.filter("students > 1")
    )
    assert sorted(row.students for row in groups_df.collect()) == [100] * 6 + [200] * 3


@pytest.mark.parametrize(
    "name",
    [
        "blocking_tokens",
        "match_funnel",
        "match_without_cap",
        "missing_token_gains",
        "opportunities_for_student",
        "similarity_threshold_sweep",
        "student_exposure",
    ],
)
def test_matches_brute_force(name, crowded_result, crowded_folder):
    expected = list(getattr(Model(crowded_folder), name)())
    assert expected
    assert_same_rows(crowded_result(name), expected)
