"""Point-in-time shortlists and rank changes between shortlist versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    when,
)

from fitrank.functions.tokens import digest
from fitrank.operators.census import Census
from fitrank.operators.gathering import gathered
from fitrank.operators.nearest import NearestSets
from fitrank.operators.ordered import min_after, with_running_aggregates
from fitrank.plans.asks import assign_ask_ids, prepare, join_ask_results
from fitrank.plans.messages import deduplicate_by_offset, parse_messages
from fitrank.plans.profiles import MATCHING_FIELDS, to_match_profiles
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import SHORTLIST_ENTRY_SCHEMA
from fitrank.workspace import materialize, materialize_with_metrics

# Time bucket widths in seconds: an hour, a day, a week and eight weeks.
BUCKET_SECONDS = (3600, 86_400, 7 * 86_400, 56 * 86_400)

EPOCH_SECONDS_SQL = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})"
LIFETIME_SECONDS = (
    f"{EPOCH_SECONDS_SQL.format('valid_to')} - {EPOCH_SECONDS_SQL.format('valid_from')}"
)

# A null `posted_at` matches versions that are unbounded or valid for longer than the widest bucket.
VALID_AT_POSTING = f"""if(
    posted_at IS NULL,
    coalesce({LIFETIME_SECONDS} > {max(BUCKET_SECONDS)}, true),
    coalesce(valid_from <= posted_at, true) AND coalesce(posted_at < valid_to, true))"""


def profile_periods(students: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each matchable profile version with its validity interval [`valid_from`, `valid_to`).

    Null means unbounded. A message is valid from its send time until any message for that student
    with a higher offset is sent. A stored profile precedes all messages and has no `profile_offset`.
    """
    updates = to_match_profiles(
        parse_messages(messages, MATCHING_FIELDS), "msg_offset", "sent_at"
    )
    updates = updates.withColumnsRenamed(
        {"msg_offset": "profile_offset", "sent_at": "valid_from"}
    )
    # Add a unique id so identical stored rows are not deduplicated as redeliveries.
    stored = to_match_profiles(students).withColumn(
        "_stored", monotonically_increasing_id()
    )
    versions, metrics = materialize_with_metrics(
        updates.unionByName(stored, allowMissingColumns=True), rows=count("*")
    )
    unskewed, skewed = gathered(versions, "student_id", metrics["rows"])
    newest_first = Window.partitionBy("student_id").orderBy(desc("profile_offset"))
    replaced_at = F.min("valid_from").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        deduplicate_by_offset(unskewed)
        .drop("_stored")
        .withColumn("valid_to", replaced_at)
    )
    if skewed is not None:
        skewed_periods = with_running_aggregates(
            materialize(deduplicate_by_offset(skewed).drop("_stored")),
            ["student_id"],
            ["profile_offset"],
            {"valid_to": min_after(col("valid_from"))},
        )
        periods = periods.unionByName(skewed_periods)
    return periods.filter("coalesce(valid_from < valid_to, true) AND size(tokens) > 0")


def shortlists_as_of_posting(
    opportunities: DataFrame,
    students: DataFrame,
    messages: DataFrame,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Build each opportunity's shortlist from the profile versions valid at its posting time."""
    versions, widths = _explode_time_buckets(profile_periods(students, messages))
    token_stats = Census(versions, always="valid_from IS NULL AND valid_to IS NULL")
    as_of_options = {
        "on": ["period"],
        "where": VALID_AT_POSTING,
        "dropped": ["period", "valid_from", "valid_to"],
    }
    index = NearestSets(
        versions, token_stats, "student_id", rules.candidate_limit, **as_of_options
    )
    prepared = prepare(opportunities, rules).withColumn(
        "ask_id", digest("ask_id", "posted_at")
    )
    asks, ask_mapping = assign_ask_ids(
        materialize(prepared), "opportunity_id", "posted_at"
    )
    posting_buckets = array(
        *(_bucket("posted_at", width) for width in widths), _catch_all_bucket()
    )
    candidates = index.nearest(
        asks.withColumn("period", explode(posting_buckets)), "ask_id"
    )
    columns = [*SHORTLIST_ENTRY_SCHEMA, "profile_offset"]
    shortlisted = rules.shortlisted(rules.scored(candidates)).select("ask_id", *columns)
    return join_ask_results(ask_mapping, shortlisted, "inner").select(
        "opportunity_id", *columns
    )


def _explode_time_buckets(periods: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return one row per version and overlapping time bucket (`period`), and the widths used.

    Each width adds another copy of every posting to the join, so it is used only if the versions
    assigned to it would outnumber the longer-lived ones. Otherwise they move to a wider bucket.
    """
    count_exprs = {
        f"within_{width}": count_if(_fits_bucket_width(width))
        for width in BUCKET_SECONDS
    }
    versions, metrics = materialize_with_metrics(
        periods, rows=count("*"), **count_exprs
    )
    widths, assigned_count = [], 0
    for width in BUCKET_SECONDS:
        cumulative_count = metrics[f"within_{width}"]
        if cumulative_count - assigned_count > metrics["rows"] - cumulative_count:
            widths.append(width)
            assigned_count = cumulative_count
    return versions.withColumn("period", explode(_lifetime_buckets(widths))), widths


def _lifetime_buckets(widths: Sequence[int]) -> Column:
    """Return the one or two buckets a version overlaps, at the smallest width that fits its lifetime.

    A posting falls in one bucket per width, so it joins to a version at most once, and only if the
    version was valid around the posting time. Only versions that outlast the widest bucket join to
    all postings.
    """
    buckets = array(_catch_all_bucket())
    for width in reversed(widths):
        endpoint_buckets = array(
            _bucket("valid_from", width), _bucket("valid_to", width)
        )
        buckets = when(
            _fits_bucket_width(width), array_distinct(endpoint_buckets)
        ).otherwise(buckets)
    return buckets


def _fits_bucket_width(width: int) -> Column:
    return expr(LIFETIME_SECONDS) <= width


def _epoch_seconds(timestamp_col: str) -> Column:
    return expr(EPOCH_SECONDS_SQL.format(timestamp_col))


def _bucket(timestamp_col: str, width: int) -> Column:
    """Return the timestamp's bucket id, which is unique across bucket widths."""
    num_levels = len(BUCKET_SECONDS) + 1
    return floor(
        _epoch_seconds(timestamp_col) / width
    ) * num_levels + BUCKET_SECONDS.index(width)


def _catch_all_bucket() -> Column:
    return lit(len(BUCKET_SECONDS)).cast("bigint")


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the students who entered, left or changed rank between two shortlist versions."""
    join_keys = ["opportunity_id", "student_id"]
    before = old.selectExpr(
        *join_keys, "match_rank AS old_rank", "final_score AS old_score"
    )
    after = new.selectExpr(
        *join_keys, "match_rank AS new_rank", "final_score AS new_score"
    )
    return (
        before.join(after, join_keys, "full")
        .filter("NOT old_rank <=> new_rank")
        .selectExpr(
            *join_keys,
            """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                    ELSE 'moved' END AS change_type""",
            "old_rank",
            "new_rank",
            "old_score",
            "new_score",
        )
    )
