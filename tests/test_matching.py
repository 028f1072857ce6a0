"""Tests for shortlist scoring, match rules and match job outputs."""

import json
import random
from itertools import combinations

import pytest

from fitrank.jobs import match
from fitrank.jobs.signatures import CurrentMatcher, SavedIndex, save_index
from fitrank.operators.minhash import MinHash
from fitrank.plans import alerts, approximate, learning
from fitrank.plans.matching import (
    Matcher,
    Requirement,
    entries,
    match_one,
    match_without_cap,
)
from fitrank.plans.requests import ERROR_MESSAGES
from fitrank.plans.responses import build_cards
from fitrank.plans.scoring import MatchRules
from fitrank.queries.dataset import Dataset
from fitrank.schemas import JSON_REQUEST_SCHEMA, OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from fitrank.sources.store import ParquetStore
from tests.building import (
    create_dataframe,
    json_request,
    opportunity,
    student,
    write_table,
)
from tests.comparing import assert_same_rows

REQUIRED_SKILLS = list("abcdefg")
QUALIFYING_FIELDS = {"gpa": "3,5", "studying_hours": 132}
STUDENTS = [
    student(1, REQUIRED_SKILLS, gpa="3,00", studying_hours=132),
    student(2, REQUIRED_SKILLS, **QUALIFYING_FIELDS, full_name="Ada"),
    student(3, [*REQUIRED_SKILLS, "x"], **QUALIFYING_FIELDS),
    student(4, REQUIRED_SKILLS[:6], **QUALIFYING_FIELDS),
    student(5, [*REQUIRED_SKILLS[:6], "x", "y"], **QUALIFYING_FIELDS),
    student(6, [*REQUIRED_SKILLS, *"wxyz"], **QUALIFYING_FIELDS),
    student(7, REQUIRED_SKILLS, studying_hours=132),
    student(8, REQUIRED_SKILLS, gpa="4", studying_hours=131),
    student(9),
]
MIN_REQUIREMENTS = {"min_gpa": 3.01, "studying_hours": 132}


@pytest.fixture
def students(spark):
    return create_dataframe(spark, STUDENTS, STUDENT_SCHEMA)


@pytest.fixture
def store(tmp_path):
    return write_table(tmp_path / "students.parquet", STUDENTS, STUDENT_SCHEMA)


@pytest.mark.parametrize(
    ("rules", "scores"),
    [
        (MatchRules(), {2: 1, 3: 0.9125, 4: 0.857143}),
        (
            MatchRules(min_similarity=0.6),
            {2: 1, 3: 0.9125, 4: 0.857143, 6: 0.745455, 5: 0.72381},
        ),
        (MatchRules(candidate_limit=5), {2: 1, 3: 0.9125}),
        (MatchRules(min_match_ratio=1, similarity_weight_pct=0), {2: 1, 3: 1}),
        (MatchRules(shortlist_size=1, hash_tables=3), {2: 1}),
    ],
)
def test_batch_and_single_matching_return_expected_scores(
    spark, students, rules, scores
):
    opportunities_df = create_dataframe(
        spark, [opportunity(1, REQUIRED_SKILLS, **MIN_REQUIREMENTS)], OPPORTUNITY_SCHEMA
    )
    shortlists_df = Matcher(students, rules).shortlists(opportunities_df)
    entries_df = entries(shortlists_df).withColumnRenamed("student_id", "id")
    for result_df in (
        entries_df,
        match_one(students, Requirement(REQUIRED_SKILLS, **MIN_REQUIREMENTS), rules),
    ):
        rows = result_df.orderBy("match_rank").collect()
        assert [(int(row.id), round(row.final_score, 6)) for row in rows] == list(
            scores.items()
        )


def test_card_percentages_round_half_up(spark):
    skills = [f"s{n}" for n in range(80)]
    matcher = Matcher(
        create_dataframe(
            spark, [student(1, skills[:16]), student(2, skills)], STUDENT_SCHEMA
        )
    )
    opportunity_rows = [
        opportunity(1, skills[:13]),
        opportunity(2, skills[-23:], min_similarity=0.2),
    ]
    cards_df = build_cards(
        matcher, create_dataframe(spark, opportunity_rows, OPPORTUNITY_SCHEMA)
    )
    assert_same_rows(
        cards_df.select("opportunity_id", "similarity_text"),
        [(1, "81.3%"), (2, "28.8%")],
    )


@pytest.mark.parametrize(
    ("fields", "status"),
    [
        ({"min_gpa": 3.0, "skills": [" "]}, "no_input"),
        ({"studying_hours": 5}, "no_tokens"),
    ],
)
def test_rejects_requirement_without_tokens(fields, status):
    with pytest.raises(ValueError, match=ERROR_MESSAGES[status]):
        Requirement(**fields)


@pytest.mark.parametrize(
    "fields", [{"candidate_limit": 0}, {"similarity_weight_pct": 101}]
)
def test_rejects_invalid_match_rules(fields):
    with pytest.raises(ValueError):
        MatchRules(**fields)


def test_json_requests_return_student_list_or_error(spark, store, tmp_path):
    bodies = [
        {"skills": REQUIRED_SKILLS, "minGpa": 3.2},
        {"major": "none"},
        "{",
        {"studyingHours": 1},
    ]
    rows = [json_request(*item) for item in enumerate(bodies)]
    requests_path = write_table(tmp_path / "in.parquet", rows, JSON_REQUEST_SCHEMA)
    output_path = tmp_path / "out"
    match.answer_json_requests(
        spark, requests_path, store, str(output_path), MatchRules(shortlist_size=1)
    )

    lines = [
        line for file in output_path.glob("responses/*.json") for line in file.open()
    ]
    responses = {
        response["request_id"]: response["students"]
        for response in map(json.loads, lines)
    }
    string_fields = {"id": "2", "full_name": "Ada", "email": "", "major": ""}
    numeric_fields = {"gpa_d": 3.5, "studying_hours": 132, "similarity": 1.0}
    assert responses == {
        0: [
            {
                **string_fields,
                **numeric_fields,
                "skills_arr": REQUIRED_SKILLS,
                "courses_arr": [],
            }
        ],
        1: [],
    }
    assert_same_rows(
        spark.read.parquet(str(output_path / "rejected")),
        [
            (2, "invalid_json", ERROR_MESSAGES["invalid_json"]),
            (3, "no_tokens", ERROR_MESSAGES["no_tokens"]),
        ],
    )


def test_saved_index_search_uses_stored_hash_functions(spark, store, tmp_path):
    index_path = str(tmp_path / "index")
    output_path = str(tmp_path / "out")
    hasher = MinHash(6, 2, seed=1)
    save_index(ParquetStore(spark, store), index_path, hasher)
    assert SavedIndex(spark, index_path).hashing == hasher
    assert (
        match.open_matcher(
            spark, store, MatchRules(hash_tables=2), index_path
        ).hashing.tables
        == 2
    )
    with pytest.raises(ValueError, match="fewer than 7"):
        match.answer_requirement(
            spark,
            store,
            Requirement(REQUIRED_SKILLS),
            MatchRules(hash_tables=7),
            index_path,
        )

    opportunity_rows = [
        opportunity(1, REQUIRED_SKILLS, min_similarity=1.0, **MIN_REQUIREMENTS),
        opportunity(2, min_gpa=1.0),
    ]
    opportunities_path = write_table(
        tmp_path / "in.parquet", opportunity_rows, OPPORTUNITY_SCHEMA
    )
    empty_store = write_table(tmp_path / "nobody.parquet", [], STUDENT_SCHEMA)
    shortlist_df = match.shortlist_opportunities(
        spark, empty_store, opportunities_path, output_path, index=index_path
    )
    assert_same_rows(shortlist_df, [(1, 2, 1, 1.0, 1.0, 1.0)])
    rejected_df = match.rejected_table(spark, output_path).read()
    assert_same_rows(rejected_df, [(2, "no_input", ERROR_MESSAGES["no_input"])])


def test_index_tracks_any_writer_and_stale_token_stats_drop_no_matches(spark, tmp_path):
    store = ParquetStore(spark, tmp_path / "store")
    store.load(
        create_dataframe(
            spark, [student(n, ["a", f"own {n}"]) for n in range(100)], STUDENT_SCHEMA
        )
    )
    index = SavedIndex.create(spark, str(tmp_path / "index"), None)
    get_matcher = CurrentMatcher(store, MatchRules(candidate_limit=3), index)

    def get_top_student_ids():
        index.follow(store)
        requirement_df = Requirement(["a"], min_similarity=0.0).as_row(spark)
        return [
            entry.student_id
            for entry in get_matcher().shortlists(requirement_df).first().shortlist
        ]

    assert get_top_student_ids() == [0, 1, 2]
    updates_df = create_dataframe(
        spark,
        [student(n, REQUIRED_SKILLS if n else []) for n in range(99)],
        STUDENT_SCHEMA,
    )
    ParquetStore(spark, tmp_path / "store").upsert(
        updates_df.selectExpr("*", "1 AS last_offset")
    )
    assert get_top_student_ids() == [99, 1, 2]
    store.load(create_dataframe(spark, [student(500, ["a"])], STUDENT_SCHEMA))
    assert get_top_student_ids() == [500]


def test_large_buckets_do_not_reduce_lsh_recall(spark):
    rng = random.Random(1)
    skills = [f"tool {n}" for n in range(40)]
    students_df = create_dataframe(
        spark,
        [student(n, rng.sample(skills, 4)) for n in range(20_000)],
        STUDENT_SCHEMA,
    )
    pairs = enumerate(combinations(skills, 2))
    opportunities_df = create_dataframe(
        spark,
        [opportunity(*pair, min_similarity=0.5) for pair in pairs],
        OPPORTUNITY_SCHEMA,
    )
    exact_matches, lsh_matches = (
        {
            row[:2]
            for row in entries(
                matcher.shortlists(opportunities_df), "opportunity_id"
            ).collect()
        }
        for matcher in (
            Matcher(students_df),
            Matcher(students_df, MatchRules(hash_tables=10)),
        )
    )
    assert len(exact_matches & lsh_matches) >= 0.99 * len(exact_matches) > 0


def test_lsh_searches_agree_without_similarity_threshold(spark):
    dissimilar_students = [
        student(n, ["a", *(f"{n} {m}" for m in range(4))]) for n in range(60)
    ]
    students_df = create_dataframe(spark, dissimilar_students, STUDENT_SCHEMA)
    opportunity_rows = [opportunity(1, ["a"])]
    rules = MatchRules(min_similarity=0, shortlist_size=60, hash_tables=3)
    nearest_df = approximate.nearest_candidates(
        create_dataframe(spark, opportunity_rows, OPPORTUNITY_SCHEMA),
        students_df,
        rules,
    )
    candidates = nearest_df.selectExpr("string(student_id)", "similarity").collect()
    assert 0 < len(candidates) < 60 and {row.similarity for row in candidates} == {0.2}
    assert_same_rows(
        match_one(students_df, Requirement(["a"]), rules)["id", "similarity"],
        candidates,
    )


def test_crafted_hash_collision_does_not_match(spark):
    students_df = create_dataframe(
        spark, [student(1, ["maaaaamanhx6-v8m6)"])], STUDENT_SCHEMA
    )
    requirement_df = Requirement(["machine learning 1"]).as_row(spark)
    for rules in (MatchRules(), MatchRules(hash_tables=10)):
        assert (
            Matcher(students_df, rules).shortlists(requirement_df).first().status
            == "no_match"
        )


def test_uncapped_matching_finds_top_score_beyond_candidate_limit(spark):
    partial_matches = [student(n, REQUIRED_SKILLS[:4]) for n in range(12)]
    students_df = create_dataframe(
        spark,
        [*partial_matches, student(99, [*REQUIRED_SKILLS, *"tuvwxyz"])],
        STUDENT_SCHEMA,
    )
    opportunities_df = create_dataframe(
        spark, [opportunity(1, REQUIRED_SKILLS, min_similarity=0.1)], OPPORTUNITY_SCHEMA
    )
    shortlist_df = match_without_cap(
        Matcher(students_df, MatchRules(candidate_limit=12)), opportunities_df
    )
    expected = [(99, 1, True), *((n, n + 2, False) for n in range(9))]
    assert_same_rows(
        shortlist_df.select("student_id", "match_rank", "lost_to_cap"), expected
    )


def test_student_with_all_popular_skills_still_gets_suggestions(spark):
    popular_skills = [f"popular {n}" for n in range(40)]
    rows = [student(n, popular_skills + ["rare"] * (n < 2)) for n in range(9)]
    suggestions_df = learning.suggest_skills(
        create_dataframe(spark, rows, STUDENT_SCHEMA)
    ).drop("hidden_skill")
    assert_same_rows(suggestions_df, [(n, ["skill:rare"] * (n >= 2)) for n in range(9)])


def test_alerts_for_frequently_reposted_opportunities(
    spark, folder, model, monkeypatch
):
    monkeypatch.setattr(alerts, "FEW_REPOSTS", 1)
    dataset = Dataset(spark, folder)
    alerts_df = alerts.AlertFinder(dataset.opportunities()).first_fits(
        dataset.topic().read()
    )
    assert_same_rows(alerts_df, model.stream_profile_alerts())
