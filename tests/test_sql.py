"""Test the queries against their SQL equivalents, run in DuckDB on the same tables."""

import duckdb
import pytest

from fitrank.queries import insights_sql, matching_sql, profiles_sql, requests_sql
from tests.comparing import assert_same_rows
from tests.odd_rows import TABLES

SQL = {
    "load_profiles": profiles_sql.LOADED_PROFILES,
    "profile_tokens": profiles_sql.PROFILE_TOKENS,
    "publish_batch_marks": profiles_sql.BATCH_WATERMARKS,
    "opportunity_tokens": requests_sql.OPPORTUNITY_TOKENS,
    "parse_form_fields": requests_sql.FORM_FIELDS,
    "match_opportunities": matching_sql.SHORTLISTS,
    "match_one_opportunity": matching_sql.EXAMPLE_SHORTLIST,
    "eligible_pairs": matching_sql.ELIGIBLE_PAIRS,
    "match_responses": matching_sql.RESPONSES,
    "match_cards": matching_sql.CARDS,
    "match_explanations": matching_sql.EXPLANATIONS,
    "match_without_cap": matching_sql.UNCAPPED_SHORTLISTS,
    "opportunities_for_student": matching_sql.RECOMMENDATIONS,
    "match_funnel": insights_sql.FUNNEL,
    "student_exposure": insights_sql.EXPOSURE,
    "missing_token_gains": insights_sql.TOKEN_GAINS,
    "similarity_threshold_sweep": insights_sql.THRESHOLD_SWEEP,
    "score_weight_sweep": insights_sql.WEIGHT_SWEEP,
    "similar_students": insights_sql.SIMILAR_STUDENTS,
    "token_supply_demand": insights_sql.SUPPLY_AND_DEMAND,
}


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        yield connection


@pytest.mark.parametrize("name", SQL)
def test_matches_reference_sql(name, result, database):
    expected = database.sql(SQL[name])
    rows = result(name)
    assert list(rows[0].asDict()) == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
