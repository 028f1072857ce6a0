"""Streaming consumers that ingest profile messages from the topic into tables."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from fitrank.functions.tokens import text_digest
from fitrank.jobs.signatures import SavedIndex
from fitrank.plans.messages import (
    dead_letters,
    latest_profiles,
    parse_messages,
    with_profile,
)
from fitrank.schemas import STORED_FIELDS
from fitrank.sources.store import Store
from fitrank.sources.tables import KeyedTable
from fitrank.sources.topic import Topic
from fitrank.streaming.batches import (
    Batch,
    deduplicate_stream,
    for_each_batch,
    for_each_update,
    start,
)

log = logging.getLogger(__name__)

TYPED_MESSAGE_SCHEMA = {"msg_offset": "bigint", "student_id": "bigint", **STORED_FIELDS}

DEAD_LETTER_SCHEMA = {
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "msg_key": "string",
    "reason": "string",
    "deliveries": "bigint",
}

DEDUPLICATED_MESSAGE_SCHEMA = {
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "student_id": "bigint",
    "updated_at": "date",
}


def ingest_profiles(
    topic: Topic,
    store: Store,
    progress: str,
    *,
    index: SavedIndex | None = None,
    begin: str = "earliest",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the topic's profiles into the store, excluding PII fields.

    `begin` is `earliest`, or `latest` to skip messages already in the topic on the first run. If
    given, `index` is refreshed at startup, and then after each batch for the changed students.
    """
    store.create()
    if index is not None:
        index.follow(store)

    def process_batch(batch: Batch) -> None:
        apply_batch(parse_messages(batch.rows), batch, store)
        if index is not None:
            index.follow(store)

    return for_each_batch(topic.stream(progress, begin), process_batch, progress, every)


def apply_batch(profiles: DataFrame, batch: Batch, store: Store) -> None:
    """Upsert each student's latest parsed message. If there are none, the store is unchanged."""
    if store.has(batch.tag):
        log.info("Batch %d: already stored", batch.id)
        return
    observation = Observation()
    latest = latest_profiles(profiles)
    store.upsert(
        latest.observe(observation, F.sum("message_count").alias("rows")), batch.tag
    )
    log.info("Batch %d: %d rows", batch.id, observation.get["rows"] or 0)


def append_typed_messages(
    topic: Topic, table: str, progress: str, *, every: str | None = None
) -> StreamingQuery:
    """Append every valid message to a Parquet table as typed columns, including redeliveries."""
    typed_messages = parse_messages(topic.stream(progress)).select(
        *TYPED_MESSAGE_SCHEMA
    )
    return start(
        typed_messages.writeStream.format("parquet").option("path", table),
        progress,
        every,
    )


def dead_letter_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, DEAD_LETTER_SCHEMA, ["msg_offset"])


def keep_dead_letters(
    topic: Topic, quarantine: str, progress: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert rejected messages into the dead-letter table, with their reason and delivery count."""
    table = dead_letter_table(topic.spark, quarantine)
    dead_letter_counts = (
        dead_letters(topic.stream(progress))
        .groupBy("msg_offset", "sent_at", "msg_key", "reason")
        .agg(count("*").alias("deliveries"))
    )
    return for_each_update(
        dead_letter_counts,
        lambda batch: table.upsert(batch.rows, batch.tag),
        progress,
        every,
    )


def _deduplicated_message_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, {**DEDUPLICATED_MESSAGE_SCHEMA, "payload": "string"}, ["payload"]
    )


def read_deduplicated_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated messages written by `drop_resends`."""
    return _deduplicated_message_table(spark, path).read().drop("payload")


def drop_resends(
    topic: Topic, output: str, progress: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages by payload, keeping the first no matter how late duplicates arrive.

    The state stores a digest instead of the payload, so it contains no PII. If a duplicate with a
    lower offset arrives late, it is also appended and supersedes the previously emitted message.
    """
    table = _deduplicated_message_table(topic.spark, output)
    valid = with_profile(topic.stream(progress), ["updated_at"]).filter(
        "student_id IS NOT NULL"
    )
    hashed = valid.withColumn("payload", text_digest("msg_value"))
    deduplicated = deduplicate_stream(hashed, "payload", DEDUPLICATED_MESSAGE_SCHEMA)
    return for_each_update(
        deduplicated, lambda batch: table.append(batch.rows, batch.tag), progress, every
    )
