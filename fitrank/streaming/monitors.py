"""Streaming consumers that monitor the profile topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fitrank.functions.text import coalesce_array
from fitrank.functions.tokens import token_set
from fitrank.functions.values import truncate_to_hour
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.ordered import max_before, with_running_aggregates
from fitrank.plans.messages import (
    deduplicate_by_offset,
    latest_profiles,
    parse_messages,
    with_profile,
)
from fitrank.plans.profiles import TOKEN_FIELDS, with_tokens
from fitrank.sources.tables import KeyedTable, Table
from fitrank.sources.topic import Topic
from fitrank.streaming.batches import (
    Batch,
    deduplicate_stream,
    for_each_batch,
    for_each_update,
)
from fitrank.workspace import materialize, materialize_with_metrics

BATCH_LOG_SCHEMA = dict.fromkeys(
    ("batch_id", "rows_read", "rows_valid", "first_offset", "last_offset"), "bigint"
)

SENDER_HOUR_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "student_id": "bigint",
    "messages": "bigint",
}

HOURLY_TRAFFIC_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "messages": "bigint",
    "invalid_messages": "bigint",
    "active_students": "bigint",
    "top_student_id": "bigint",
    "top_student_messages": "bigint",
}

STALE_UPDATE_SCHEMA = {
    "msg_offset": "bigint",
    "student_id": "bigint",
    "updated_at": "date",
    "newest_seen": "date",
    "days_behind": "int",
}

# An `updated_at` value seen for a student. Stored profiles have a null offset, so they sort first.
SEEN_DATE_SCHEMA = {
    "student_id": "bigint",
    "msg_offset": "bigint",
    "updated_at": "date",
}

TOKEN_COUNT_COLUMNS = ("students_before", "students_now", "gained", "lost")

# `at_start` is null until a student's first message.
STUDENT_TOKENS_SCHEMA = {
    "student_id": "bigint",
    "at_start": "array<string>",
    "now": "array<string>",
    "last_offset": "bigint",
}


def audit_batches(
    topic: Topic, log: str, progress: str, *, every: str | None = None
) -> StreamingQuery:
    """Write one audit row per micro-batch with its total and valid row counts and offset range."""
    log_table = Table(topic.spark, log, BATCH_LOG_SCHEMA)

    def process_batch(batch: Batch) -> None:
        log_entry = with_profile(batch.rows, ()).agg(
            lit(batch.id).alias("batch_id"),
            count("*").alias("rows_read"),
            count("student_id").alias("rows_valid"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        log_table.append(log_entry, batch.tag)

    return for_each_batch(topic.stream(progress), process_batch, progress, every)


def audit_totals(spark: SparkSession, log: str) -> DataFrame:
    """Aggregate the batch log into one row for reconciliation against the topic."""
    log_entries = Table(spark, log, BATCH_LOG_SCHEMA).read()
    return log_entries.selectExpr(
        "coalesce(sum(rows_read), 0) AS rows_read",
        "coalesce(sum(rows_valid), 0) AS rows_valid",
        "coalesce(sum(rows_read - rows_valid), 0) AS rows_dropped",
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "count(*) AS batches",
    )


def hourly_traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HOURLY_TRAFFIC_SCHEMA, ["hour_start"])


def track_hourly_traffic(
    topic: Topic, output: str, progress: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert traffic metrics per event-time hour. No watermark is set, so late data is counted."""
    traffic_table = hourly_traffic_table(topic.spark, output)
    sender_table = Table(
        topic.spark, f"{progress}/senders", SENDER_HOUR_SCHEMA, ["hour_start"]
    )
    messages = with_profile(topic.stream(progress), ()).withColumn(
        "hour_start", truncate_to_hour("sent_at")
    )

    def process_batch(batch: Batch) -> None:
        counts = batch.rows.groupBy("hour_start", "student_id").agg(
            count("*").alias("messages")
        )
        sender_table.append(counts, batch.tag)
        traffic_table.upsert(
            _aggregate_hourly_traffic(sender_table.lookup(batch.rows)), batch.tag
        )

    deduplicated = deduplicate_stream(
        messages, "msg_offset", ["hour_start", "student_id"]
    )
    return for_each_update(deduplicated, process_batch, progress, every)


def _aggregate_hourly_traffic(sender_counts: DataFrame) -> DataFrame:
    counts = sender_counts.groupBy("hour_start", "student_id").agg(
        F.sum("messages").alias("sent")
    )
    is_valid = "student_id IS NOT NULL"
    return counts.groupBy("hour_start").agg(
        F.sum("sent").alias("messages"),
        expr(f"sum(if({is_valid}, 0, sent)) AS invalid_messages"),
        count("student_id").alias("active_students"),
        expr(
            f"min(if({is_valid}, struct(-sent, student_id), NULL)).student_id AS top_student_id"
        ),
        expr(f"max(if({is_valid}, sent, 0)) AS top_student_messages"),
    )


def stale_update_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STALE_UPDATE_SCHEMA, ["msg_offset"])


def flag_stale_updates(
    topic: Topic,
    students: DataFrame,
    output: str,
    progress: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append each message whose `updated_at` is older than one already seen for its student.

    `students` provides the initial dates. Each batch is compared with one state row per student,
    holding their maximum offset and date. A student's full history is re-evaluated only when one
    of their messages arrives out of offset order.
    """
    stale_table = stale_update_table(topic.spark, output)
    history = Table(
        topic.spark, f"{progress}/history", SEEN_DATE_SCHEMA, ["student_id"]
    )
    state = KeyedTable(
        topic.spark, f"{progress}/newest", SEEN_DATE_SCHEMA, ["student_id"]
    )
    history.start_with(students.withColumn("msg_offset", lit(None)))
    state.start_with(history.read())

    def process_batch(batch: Batch) -> None:
        if state.has(batch.tag):
            return
        updates = (
            parse_messages(batch.rows, ["updated_at"])
            .select(*SEEN_DATE_SCHEMA)
            .dropna()
        )
        new_updates, prior_dates = _with_earlier_dates(
            deduplicate_by_offset(updates), state, history, batch.tag
        )
        aggregates = {"newest_seen": max_before(col("updated_at"))}
        dates = with_running_aggregates(
            new_updates.unionByName(prior_dates),
            ["student_id"],
            ["msg_offset"],
            aggregates,
        )
        with_lag = dates.withColumn(
            "days_behind", datediff("newest_seen", "updated_at")
        )
        stale_table.append(with_lag.filter("days_behind > 0"), batch.tag)
        history.append(new_updates, batch.tag)
        max_exprs = [F.max(name).alias(name) for name in ("msg_offset", "updated_at")]
        state.upsert(dates.groupBy("student_id").agg(*max_exprs), batch.tag)

    return for_each_batch(topic.stream(progress), process_batch, progress, every)


def _with_earlier_dates(
    messages: DataFrame, state: KeyedTable, history: Table, tag: str
) -> tuple[DataFrame, DataFrame]:
    """Return the messages excluding redeliveries, and the prior dates to compare them with."""
    messages = materialize(messages)
    prior_state = materialize(state.lookup(messages))
    max_offsets = prior_state.selectExpr("student_id", "msg_offset AS reached")
    is_out_of_order = expr("coalesce(msg_offset <= reached, false)")
    joined, metrics = materialize_with_metrics(
        balanced_join(messages, max_offsets, ["student_id"], "left"),
        lowest=F.min(when(is_out_of_order, col("msg_offset"))),
    )
    in_order, out_of_order = (
        joined.filter(condition).drop("reached")
        for condition in (~is_out_of_order, is_out_of_order)
    )
    if metrics["lowest"] is None:
        return in_order, prior_state
    # Redeliveries arrive soon after the original, so the offset filter skips nearly all history.
    delivered = history.lookup(out_of_order, tag).filter(
        col("msg_offset") >= metrics["lowest"]
    )
    late = materialize(out_of_order.join(delivered, "msg_offset", "anti"))
    if late.isEmpty():
        return in_order, prior_state
    in_order_state = prior_state.join(
        late.select("student_id").distinct(), "student_id", "anti"
    )
    return in_order.unionByName(late), in_order_state.unionByName(
        history.lookup(late, tag)
    )


def _token_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {"token": "string", **dict.fromkeys(TOKEN_COUNT_COLUMNS, "bigint")}
    return KeyedTable(spark, path, schema, ["token"])


def read_token_supply(spark: SparkSession, path: str) -> DataFrame:
    """Read `track_token_supply` output for tokens with a positive initial or current count."""
    return (
        _token_table(spark, path)
        .read()
        .filter("students_before > 0 OR students_now > 0")
    )


def track_token_supply(
    topic: Topic,
    students: DataFrame,
    output: str,
    progress: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the number of students per token, initialized from `students`.

    Each batch decrements the counts of removed tokens and increments those of added tokens.
    """
    counts_table = _token_table(topic.spark, output)
    state = KeyedTable(
        topic.spark, f"{progress}/held", STUDENT_TOKENS_SCHEMA, ["student_id"]
    )
    initial_state = with_tokens(students).selectExpr(
        "student_id", "NULL AS at_start", "tokens AS now", "NULL AS last_offset"
    )
    state.start_with(initial_state)
    initial_counts = (
        state.read().select(explode("now").alias("token")).groupBy("token").count()
    )
    initial_exprs = [
        "count AS students_before",
        "count AS students_now",
        "0 AS gained",
        "0 AS lost",
    ]
    counts_table.start_with(initial_counts.selectExpr("token", *initial_exprs))

    def process_batch(batch: Batch) -> None:
        if state.has(batch.tag):
            return
        latest = materialize(latest_profiles(parse_messages(batch.rows, TOKEN_FIELDS)))
        prior_state = state.lookup(latest).selectExpr(
            "student_id", "at_start", "now AS old", "last_offset AS old_offset"
        )
        updates = materialize(
            latest.join(prior_state, "student_id", "left")
            .filter("coalesce(last_offset > old_offset, true)")
            .select(
                "student_id",
                coalesce_array(coalesce("at_start", "old")).alias("at_start"),
                coalesce_array("old").alias("old"),
                token_set().alias("now"),
                "last_offset",
            )
        )
        deltas = materialize(_token_count_deltas(updates))
        by_token = counts_table.lookup(deltas).unionByName(deltas).groupBy("token")
        counts_table.upsert(
            by_token.agg(*[F.sum(name).alias(name) for name in TOKEN_COUNT_COLUMNS]),
            batch.tag,
        )
        state.upsert(updates, batch.tag)

    return for_each_batch(topic.stream(progress), process_batch, progress, every)


def _token_count_deltas(updates: DataFrame) -> DataFrame:
    """Compute per-token count deltas from the difference between the `old` and `now` arrays."""
    token_changes = updates.selectExpr(
        "at_start",
        """inline(concat(transform(array_except(now, old), token -> struct(token, 1 AS step)),
                         transform(array_except(old, now), token -> struct(token, -1 AS step))))""",
    ).withColumn("original", array_contains("at_start", col("token")))
    return token_changes.groupBy("token").agg(
        lit(0).alias("students_before"),
        F.sum("step").alias("students_now"),
        expr("sum(if(original, 0, step)) AS gained"),
        expr("sum(if(original, -step, 0)) AS lost"),
    )
