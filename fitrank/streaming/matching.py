"""Matching jobs over streams of requests, profiles and opportunities."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, transform
from pyspark.sql.streaming import StreamingQuery

from fitrank.jobs.signatures import CurrentMatcher, SavedIndex
from fitrank.operators.set_join import similar_pairs
from fitrank.operators.top_k import first_per_key
from fitrank.plans.alerts import PAIR_KEY, AlertFinder
from fitrank.plans.asks import ASK_SCHEMA, distinct_asks, prepare, join_ask_results
from fitrank.plans.documents import DEFAULT_EXTENSIONS
from fitrank.plans.matching import Matcher, entries, build_minhash
from fitrank.plans.messages import parse_messages, with_profile
from fitrank.plans.profiles import distinct_token_sets
from fitrank.plans.requests import union_request_channels, rejected
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import (
    JSON_REQUEST_SCHEMA,
    MESSAGE_SCHEMA,
    OPPORTUNITY_SCHEMA,
    SHORTLIST_ENTRY_SCHEMA,
    STORED_FIELDS,
    UPLOAD_SCHEMA,
    to_ddl,
)
from fitrank.sources.folders import stream_parquet
from fitrank.sources.store import ParquetStore
from fitrank.sources.tables import KeyedTable, Table
from fitrank.sources.topic import Topic
from fitrank.streaming.batches import Batch, for_each_batch
from fitrank.streaming.ingest import apply_batch
from fitrank.workspace import materialize, materialize_with_metrics

REQUEST_KEY_SCHEMA = {"channel": "string", "source_id": "bigint"}
ANSWER_SCHEMA = {
    **REQUEST_KEY_SCHEMA,
    "status": "string",
    "student_ids": "array<bigint>",
    "best_score": "double",
}
SERVED_ANSWER_SCHEMA = {
    **ANSWER_SCHEMA,
    "received_at": "timestamp_ntz",
    "store_offset": "bigint",
}
REQUEST_ERROR_SCHEMA = {**REQUEST_KEY_SCHEMA, "status": "string", "error": "string"}

ALERT_SCHEMA = {
    "opportunity_id": "bigint",
    "student_id": "bigint",
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "similarity": "double",
    "final_score": "double",
}

POSTED_ASK_SCHEMA = {"opportunity_id": "bigint", "status": "string", **ASK_SCHEMA}

LIVE_SHORTLIST_SCHEMA = {
    "opportunity_id": "bigint",
    "shortlist": f"array<struct<{to_ddl(SHORTLIST_ENTRY_SCHEMA)}>>",
}


def answer_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/answers", ANSWER_SCHEMA)


def error_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/errors", REQUEST_ERROR_SCHEMA)


def served_answer_table(spark: SparkSession, output: str) -> Table:
    """Return the answer table of `serve`. Each row records the latest offset ingested by then."""
    return Table(spark, f"{output}/answers", SERVED_ANSWER_SCHEMA)


def answer_requests(
    current: CurrentMatcher,
    requests: str,
    uploads: str,
    output: str,
    progress: str,
    *,
    endings: Collection[str] = DEFAULT_EXTENSIONS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Answer each JSON request and upload from the two input directories exactly once.

    Every request gets a row in `answers`; rejected requests also get an error message in `errors`.
    Each batch reads the latest snapshot of the store, which another job may be writing to.
    """
    spark = current.store.spark
    answers = answer_table(spark, output)
    errors = error_table(spark, output)

    def process_batch(batch: Batch) -> None:
        if not answers.has(batch.tag):
            answers.append(
                _answer_requirements(current(), batch.rows, errors, batch.tag),
                batch.tag,
            )

    input_stream = _stream_requirements(
        spark, requests, uploads, endings, files_per_batch
    )
    return for_each_batch(input_stream, process_batch, progress, every)


def serve(
    topic: Topic,
    requests: str,
    uploads: str,
    store: ParquetStore,
    output: str,
    progress: str,
    *,
    rules: MatchRules = MatchRules(),
    endings: Collection[str] = DEFAULT_EXTENSIONS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest profiles and answer requests in one job, applying each batch's messages first.

    Later messages never change an answer. The job maintains its own index of student tokens, so
    each batch tokenizes only the students it changes.
    """
    spark = topic.spark
    current_matcher = _build_current_matcher(store, rules, progress)
    answers = served_answer_table(spark, output)
    errors = error_table(spark, output)
    applied_offsets = Table(spark, f"{progress}/applied", {"store_offset": "bigint"})
    requirements = _stream_requirements(
        spark, requests, uploads, endings, files_per_batch
    )
    profiles = with_profile(topic.stream(progress))
    profiles = profiles.select("msg_offset", "student_id", *STORED_FIELDS)

    def process_batch(batch: Batch) -> None:
        if answers.has(batch.tag):
            return
        batch_df, metrics = materialize_with_metrics(
            batch.rows, messages=count("msg_offset"), requests=count("channel")
        )
        if metrics["messages"]:
            apply_batch(batch_df.filter("student_id IS NOT NULL"), batch, store)
            applied_offsets.append(
                batch_df.agg(F.max("msg_offset").alias("store_offset")), batch.tag
            )
        if metrics["requests"]:
            current_matcher.index.follow(store)
            store_offset = applied_offsets.read().agg(F.max("store_offset")).first()[0]
            batch_requests = batch_df.filter("channel IS NOT NULL").select(
                *requirements.columns
            )
            batch_answers = _answer_requirements(
                current_matcher(), batch_requests, errors, batch.tag
            )
            answers.append(
                batch_answers.withColumn("store_offset", lit(store_offset)), batch.tag
            )

    input_stream = profiles.unionByName(requirements, allowMissingColumns=True)
    return for_each_batch(input_stream, process_batch, progress, every)


def _stream_requirements(
    spark: SparkSession,
    requests: str,
    uploads: str,
    endings: Collection[str],
    files_per_batch: int | None,
) -> DataFrame:
    json_requests = stream_parquet(
        spark, requests, JSON_REQUEST_SCHEMA, files_per_batch
    )
    return union_request_channels(
        json_requests,
        stream_parquet(spark, uploads, UPLOAD_SCHEMA, files_per_batch),
        endings,
    )


def _answer_requirements(
    matcher: Matcher, requirements: DataFrame, errors: Table, tag: str
) -> DataFrame:
    """Append rejected requirements to `errors` and return an answer for every requirement."""
    prepared = matcher.prepare(requirements)
    errors.append(rejected(prepared, *REQUEST_KEY_SCHEMA), tag)
    return matcher.shortlists(prepared).selectExpr(
        "*",
        "shortlist.student_id AS student_ids",
        "get(shortlist, 0).final_score AS best_score",
    )


def _build_current_matcher(
    store: ParquetStore, rules: MatchRules, progress: str
) -> CurrentMatcher:
    store.create()
    index = SavedIndex.create(store.spark, f"{progress}/index", build_minhash(rules))
    return CurrentMatcher(store, rules, index)


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ALERT_SCHEMA, PAIR_KEY)


def alert_on_profiles(
    topic: Topic,
    opportunities: DataFrame,
    output: str,
    progress: str,
    *,
    rules: MatchRules = MatchRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert the first time a student's message matches a previously posted opportunity.

    A late-arriving match with a lower offset supersedes the existing alert.
    """
    alerts = alert_table(topic.spark, output)
    finder = AlertFinder(opportunities, rules)

    def process_batch(batch: Batch) -> None:
        if alerts.has(batch.tag):
            return
        matches = finder.first_fits(batch.rows)
        # The first batch contains the whole backlog and has no prior alerts to deduplicate against.
        if alerts.commits():
            matches = materialize(matches)
            existing_alerts = alerts.lookup(matches).selectExpr(
                *PAIR_KEY, "msg_offset AS raised_at"
            )
            matches = matches.join(existing_alerts, PAIR_KEY, "left").filter(
                "coalesce(msg_offset < raised_at, true)"
            )
        alerts.append(matches, batch.tag)

    return for_each_batch(topic.stream(progress), process_batch, progress, every)


def _live_shortlist_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, LIVE_SHORTLIST_SCHEMA, ["opportunity_id"])


def read_live_shortlists(spark: SparkSession, path: str) -> DataFrame:
    """Read the shortlists maintained by `keep_shortlists_current`, one row per shortlist entry."""
    return entries(_live_shortlist_table(spark, path).read(), "opportunity_id")


def keep_shortlists_current(
    topic: Topic,
    opportunities: str,
    store: ParquetStore,
    output: str,
    progress: str,
    *,
    rules: MatchRules = MatchRules(),
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply profile messages to the store and incrementally update each opportunity's shortlist.

    Both inputs share one query, so each batch has a consistent view of them. A batch matches its
    new opportunities, and rematches existing ones only if a changed profile is or was similar.
    Students and opportunities are tokenized once, on arrival.
    """
    spark = topic.spark
    current_matcher = _build_current_matcher(store, rules, progress)
    shortlists = _live_shortlist_table(spark, output)
    opportunity_table = KeyedTable(
        spark, f"{progress}/asks", POSTED_ASK_SCHEMA, ["opportunity_id"]
    )
    input_stream = topic.stream(progress).unionByName(
        stream_parquet(spark, opportunities, OPPORTUNITY_SCHEMA, files_per_batch),
        allowMissingColumns=True,
    )

    def process_batch(batch: Batch) -> None:
        if shortlists.has(batch.tag):
            return
        messages = batch.rows.filter("msg_offset IS NOT NULL").select(*MESSAGE_SCHEMA)
        apply_batch(parse_messages(messages), batch, store)
        new_opportunities = batch.rows.filter("opportunity_id IS NOT NULL").select(
            *OPPORTUNITY_SCHEMA
        )
        new_opportunities = first_per_key(
            new_opportunities, ["opportunity_id"], [desc("posted_at")]
        )
        opportunity_table.upsert(prepare(new_opportunities, rules), batch.tag)
        affected = _find_affected_opportunities(opportunity_table, store, batch.tag)
        if not affected.isEmpty():
            current_matcher.index.follow(store)
            shortlist_col = transform(
                "shortlist", lambda entry: entry.dropFields("shared", "union_size")
            )
            shortlists.upsert(
                current_matcher()
                .shortlists(affected)
                .withColumn("shortlist", shortlist_col),
                batch.tag,
            )

    return for_each_batch(input_stream, process_batch, progress, every)


def _find_affected_opportunities(
    opportunity_table: KeyedTable, store: ParquetStore, tag: str
) -> DataFrame:
    """Return the prepared opportunities whose shortlists may be affected by the tagged batch.

    An existing one is included if a changed profile is or was similar enough to be its candidate.
    """
    new_opportunities = opportunity_table.written(tag)
    existing = opportunity_table.read(before=tag)
    if not store.has(tag) or existing.isEmpty():
        return new_opportunities
    changed_profiles = store.written(tag)
    token_sets = materialize(
        distinct_token_sets(
            changed_profiles.unionByName(store.lookup(changed_profiles, before=tag))
        )
    )
    unchanged = existing.join(new_opportunities, "opportunity_id", "anti")
    candidate_pairs = similar_pairs(distinct_asks(unchanged).drop("copies"), token_sets)
    affected = join_ask_results(
        unchanged, candidate_pairs.select("ask_id").distinct(), "inner"
    )
    return materialize(new_opportunities.unionByName(affected))
