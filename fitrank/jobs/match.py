"""Match opportunities, JSON requests and uploads against the store, and write the results."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fitrank.jobs.signatures import CurrentMatcher, SavedIndex
from fitrank.plans.documents import DEFAULT_EXTENSIONS
from fitrank.plans.history import rank_changes
from fitrank.plans.matching import SCORES, Matcher, Requirement, entries, match_one
from fitrank.plans.profiles import loaded_columns
from fitrank.plans.requests import (
    union_request_channels,
    parse_json_requests,
    rejected,
    resolve_uploads,
)
from fitrank.plans.responses import DETAIL_COLUMNS, build_responses
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import (
    JSON_REQUEST_SCHEMA,
    OPPORTUNITY_SCHEMA,
    SHORTLIST_SCHEMA,
    UPLOAD_SCHEMA,
)
from fitrank.sources.folders import Folder, read_parquet
from fitrank.sources.store import open_store
from fitrank.sources.tables import Table
from fitrank.sources.uploads import read_upload_files

REJECTED_OPPORTUNITY_SCHEMA = {
    "opportunity_id": "bigint",
    "status": "string",
    "error": "string",
}


def open_matcher(
    spark: SparkSession,
    store: str,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
) -> Matcher:
    """Return a matcher over the store's students, using the saved index at `index` if given."""
    return open_refreshing_matcher(spark, store, rules, index)()


def open_refreshing_matcher(
    spark: SparkSession,
    store: str,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
) -> CurrentMatcher:
    """Like `open_matcher`, but for long-running jobs that must pick up store and index changes."""
    return CurrentMatcher(
        open_store(spark, store), rules, index and SavedIndex(spark, index)
    )


def shortlist_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/shortlists", SHORTLIST_SCHEMA)


def rejected_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/rejected", REJECTED_OPPORTUNITY_SCHEMA)


def shortlist_opportunities(
    spark: SparkSession,
    store: str,
    opportunities_path: str,
    output: str,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
) -> DataFrame:
    """Overwrite the `shortlists` and `rejected` tables in `output`, and return the shortlists."""
    matcher = open_matcher(spark, store, rules, index)
    opportunities_df = matcher.prepare(
        read_parquet(spark, opportunities_path, OPPORTUNITY_SCHEMA)
    )
    rejected_table(spark, output).replace(rejected(opportunities_df, "opportunity_id"))
    table = shortlist_table(spark, output)
    table.replace(entries(matcher.shortlists(opportunities_df), "opportunity_id"))
    return table.read()


def refresh_shortlists(
    spark: SparkSession,
    store: str,
    opportunities_path: str,
    output: str,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
) -> DataFrame:
    """Recompute the saved shortlists, and return the additions, removals and rank changes."""
    previous_df = shortlist_table(spark, output).read()
    current_df = shortlist_opportunities(
        spark, store, opportunities_path, output, rules, index
    )
    return rank_changes(previous_df, current_df)


def answer_requirement(
    spark: SparkSession,
    store: str,
    requirement: Requirement,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
) -> DataFrame:
    """Return the profiles and scores of the stored students who best match one requirement."""
    if index is None:
        return match_one(open_store(spark, store).students(), requirement, rules)
    shortlist_df = open_matcher(spark, store, rules, index).shortlists(
        requirement.as_row(spark), DETAIL_COLUMNS
    )
    return shortlist_df.selectExpr("inline(shortlist)").select(
        "match_rank", *loaded_columns(), *SCORES
    )


def write_responses(
    matcher: Matcher, requirements_df: DataFrame, output: str, *id_cols: str
) -> DataFrame:
    """Write one JSON line per accepted requirement to `responses`, and the rest to `rejected`.

    Returns all the shortlists. An interrupted run is completed by the next one; the output of a
    completed run is never overwritten.
    """
    prepared_df = matcher.prepare(requirements_df)
    shortlists_df = matcher.shortlists(prepared_df, DETAIL_COLUMNS)
    Folder(requirements_df.sparkSession, output).add_together(
        {
            "rejected": rejected(prepared_df, *id_cols).write.parquet,
            "responses": build_responses(shortlists_df, *id_cols)
            .write.option("ignoreNullFields", True)
            .json,
        }
    )
    return shortlists_df


def answer_json_requests(
    spark: SparkSession,
    requests_path: str,
    store: str,
    output: str,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
) -> DataFrame:
    """Parse, validate and match a table of request bodies, and write the responses."""
    parsed_df = parse_json_requests(
        read_parquet(spark, requests_path, JSON_REQUEST_SCHEMA)
    )
    return write_responses(
        open_matcher(spark, store, rules, index), parsed_df, output, "request_id"
    )


def answer_uploads(
    spark: SparkSession,
    uploads: str,
    store: str,
    output: str,
    rules: MatchRules = MatchRules(),
    index: str | None = None,
    *,
    endings: Collection[str] = DEFAULT_EXTENSIONS,
    loose_files: bool = False,
) -> DataFrame:
    """Respond to a table of uploads or, with `loose_files`, a directory of requirement files."""
    if loose_files:
        uploads_df = read_upload_files(spark, uploads)
    else:
        uploads_df = read_parquet(spark, uploads, UPLOAD_SCHEMA)
    matcher = open_matcher(spark, store, rules, index)
    resolved_df = resolve_uploads(uploads_df, endings)
    return write_responses(matcher, resolved_df, output, "upload_id", "file_name")


def answer_all_channels(
    matcher: Matcher,
    requirement: Requirement,
    requests_path: str,
    uploads: str,
    output: str,
    endings: Collection[str] = DEFAULT_EXTENSIONS,
) -> DataFrame:
    """Match a requirement, JSON requests and uploads in one search, keyed by `channel` and id."""
    spark = matcher.students.sparkSession
    tables = read_parquet(spark, requests_path, JSON_REQUEST_SCHEMA), read_parquet(
        spark, uploads, UPLOAD_SCHEMA
    )
    single_df = requirement.as_row(spark).selectExpr(
        "*", "'single' AS channel", "0L AS source_id", "'ok' AS status"
    )
    requirements_df = union_request_channels(*tables, endings).unionByName(
        single_df, allowMissingColumns=True
    )
    return write_responses(matcher, requirements_df, output, "channel", "source_id")
