"""Tests that matching avoids shuffling most students when requirements are too big to broadcast."""

import pytest

from fitrank.jobs import load, match
from fitrank.operators import balanced_join, minhash, set_join
from fitrank.plans import alerts, diagnostics, history, matching
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import MESSAGE_SCHEMA, OPPORTUNITY_SCHEMA, STUDENT_SCHEMA
from fitrank.sources.export import EXPORT_SCHEMA
from fitrank.sources.store import ParquetStore
from fitrank.sources.topic import FolderTopic
from tests import costs
from tests.building import (
    export_row,
    create_dataframe,
    profile_message,
    opportunity,
    student,
)
from tests.comparing import assert_same_rows

# Each of the first 40 students matches a distinct opportunity. All others match opportunity 41.
SKILLS = {n: [f"own{n}"] if n <= 40 else ["common"] for n in range(1, 401)}
UNIQUE_SKILL_PAIRS = [(n, n) for n in range(1, 41)]
ELIGIBLE_PAIRS = UNIQUE_SKILL_PAIRS + [(41, n) for n in range(41, 401)]
SHORTLISTED_PAIRS = ELIGIBLE_PAIRS[:50]
PAIR_COLUMNS = ["opportunity_id", "student_id"]


@pytest.fixture
def posted(spark):
    return create_dataframe(
        spark, [opportunity(n, SKILLS[n]) for n in range(1, 42)], OPPORTUNITY_SCHEMA
    )


@pytest.fixture
def students(spark):
    return create_dataframe(
        spark, [student(n, skills) for n, skills in SKILLS.items()], STUDENT_SCHEMA
    )


@pytest.fixture
def moved_share(setting, monkeypatch):
    """Return a function giving the max rows shuffled per student by any token or bucket join."""
    setting(balanced_join.BROADCAST_CONFIG_KEY, "4000")
    joins = []

    def join_spy(*args):
        joins.append(balanced_join.balanced_join(*args))
        return joins[-1]

    for module in (minhash, set_join):
        monkeypatch.setattr(module, "balanced_join", join_spy)
    return lambda: max(map(costs.shuffled_rows, joins)) / len(SKILLS)


def test_alerts(spark, posted, moved_share):
    messages = [
        profile_message(n, {"id": n, "skills": skills}) for n, skills in SKILLS.items()
    ]
    alerts_df = alerts.AlertFinder(posted).first_fits(
        create_dataframe(spark, messages, MESSAGE_SCHEMA)
    )
    assert_same_rows(alerts_df.select(*PAIR_COLUMNS), ELIGIBLE_PAIRS)
    assert moved_share() < 0.5


def test_shortlists_without_a_candidate_limit(students, posted, moved_share):
    shortlists = matching.match_without_cap(matching.Matcher(students), posted)
    assert_same_rows(shortlists.select(*PAIR_COLUMNS), SHORTLISTED_PAIRS)
    assert moved_share() < 0.5


def test_shortlists_as_of_posting(spark, students, posted, moved_share):
    shortlists = history.shortlists_as_of_posting(
        posted, students, create_dataframe(spark, [], MESSAGE_SCHEMA)
    )
    assert_same_rows(shortlists.select(*PAIR_COLUMNS), SHORTLISTED_PAIRS)
    assert moved_share() < 0.5


def test_minhash_shortlists(students, posted, moved_share):
    rules = MatchRules(hash_tables=10)
    shortlists = matching.Matcher(students, rules).shortlists(posted)
    assert_same_rows(
        matching.entries(shortlists, "opportunity_id").select(*PAIR_COLUMNS),
        SHORTLISTED_PAIRS,
    )
    assert moved_share() < 0.5 * rules.hash_tables


def test_refresh_shortlists(spark, students, posted, moved_share, tmp_path):
    paths = store_path, postings_path, _ = [
        f"{tmp_path}/{name}" for name in ("store", "posted", "output")
    ]
    ParquetStore(spark, store_path).load(students)
    posted.write.parquet(postings_path)
    changes = match.refresh_shortlists(spark, *paths).select(
        *PAIR_COLUMNS, "change_type"
    )
    assert_same_rows(changes, [(*pair, "entered") for pair in SHORTLISTED_PAIRS])
    assert moved_share() < 0.5


def test_exposure(students, posted, moved_share):
    exposure_df = diagnostics.exposure(matching.Matcher(students), posted)
    counts = exposure_df.select("student_id", "eligible_count", "shortlist_count")
    assert_same_rows(counts, [(n, 1, int(n <= 50)) for n in SKILLS])
    assert moved_share() < 0.5


def test_initial_load(spark, posted, moved_share, tmp_path):
    dir_names = "export", "topic", "store", "posted", "output", "progress"
    export_path, topic_path, store_path, postings_path, *output_paths = (
        f"{tmp_path}/{name}" for name in dir_names
    )
    rows = [
        export_row(n, str(n), skills=f'["{skill}"]') for n, (skill,) in SKILLS.items()
    ]
    create_dataframe(spark, rows, EXPORT_SCHEMA).drop("line_no").write.csv(
        export_path, header=True, escape='"'
    )
    posted.write.parquet(postings_path)
    inputs = export_path, FolderTopic(spark, topic_path), store_path, postings_path
    assert_same_rows(
        load.load_and_shortlist(spark, *inputs, *output_paths).select(*PAIR_COLUMNS),
        SHORTLISTED_PAIRS,
    )
    assert moved_share() < 0.5
