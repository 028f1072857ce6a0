"""Parse raw topic messages into profiles. Parsing supports both streaming and batch DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from fitrank.functions.json_text import parse_json_object
from fitrank.functions.text import coalesce_text, trimmed
from fitrank.functions.tokens import digest
from fitrank.functions.values import year_first_date
from fitrank.operators.columns import with_column_once
from fitrank.operators.ordered import (
    count_after,
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from fitrank.operators.top_k import first_per_key
from fitrank.plans.profiles import changed_fields, stored_fields
from fitrank.schemas import PAYLOAD_SCHEMA, STORED_FIELDS, to_ddl
from fitrank.workspace import materialize


def with_profile(
    messages: DataFrame, fields: Collection[str] = STORED_FIELDS
) -> DataFrame:
    """Add the payload's `student_id` (null for an invalid message) and the given stored fields.

    The payload schema is pruned to the requested fields and the parser skips the rest, so gender,
    address and birth date are never extracted.
    """
    schema = to_ddl(
        {
            name: dtype
            for name, dtype in PAYLOAD_SCHEMA.items()
            if name == "id" or name in fields
        }
    )

    def extract_field(name: str) -> Column:
        value = col(f"_payload.{name}")
        return (
            year_first_date(value) if STORED_FIELDS[name] == "date" else value
        ).alias(name)

    parsed = with_column_once(
        messages, "_payload", parse_json_object("msg_value", schema)
    )
    student_id = col("_payload.id").alias("student_id")
    return parsed.select(*messages.columns, student_id, *map(extract_field, fields))


def parse_messages(
    messages: DataFrame, fields: Collection[str] = STORED_FIELDS
) -> DataFrame:
    """Return `msg_offset`, `sent_at`, `student_id` and the given fields for every valid message."""
    valid = with_profile(messages, fields).filter("student_id IS NOT NULL")
    return valid.select("msg_offset", "sent_at", "student_id", *fields)


def deduplicate_by_offset(profiles: DataFrame) -> DataFrame:
    """Drop redelivered messages, which are identical in all columns."""
    return profiles.distinct()


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their `reason`, omitting the payload because it may contain PII."""
    lenient_payload = parse_json_object("msg_value", "id string")
    reason = (
        when(coalesce_text(trimmed("msg_value")) == "", "empty")
        .when(lenient_payload.isNull(), "malformed")
        .when(lenient_payload.getField("id").isNull(), "no_id")
        .otherwise("bad_id")
    )
    invalid = with_profile(messages, ()).filter("student_id IS NULL")
    return invalid.select("msg_offset", "sent_at", "msg_key", reason.alias("reason"))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each student's latest profile by offset, with `last_offset` and `message_count`."""
    fields = struct(*[name for name in STORED_FIELDS if name in profiles.columns])
    latest = profiles.groupBy("student_id").agg(
        max_by(fields, "msg_offset").alias("profile"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("message_count"),
    )
    return latest.select("student_id", "profile.*", "last_offset", "message_count")


def merge_report(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether upserting `latest_profiles` inserts, updates or leaves each student unchanged."""
    existing = stored.select(
        "student_id",
        stored_fields().alias("old"),
        col("last_offset").alias("stored_offset"),
    )
    is_stale = col("stored_offset") > col("last_offset")
    return (
        latest.join(existing, "student_id", "left")
        .withColumn("new", when(is_stale, col("old")).otherwise(stored_fields()))
        .withColumn("changed_fields", changed_fields("old", "new"))
        .selectExpr(
            "student_id",
            """CASE WHEN old IS NULL THEN 'inserted' WHEN size(changed_fields) > 0 THEN 'updated'
                    ELSE 'unchanged' END AS action""",
            "changed_fields",
            "last_offset",
            "message_count",
        )
    )


def version_history(messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 profile history, with versions valid from `from_offset` up to `to_offset`.

    A message starts a new version if its stored fields differ from the student's previous message.
    Changes are detected by hash, so the fields themselves are shuffled only once, at the end.
    """
    profiles = materialize(parse_messages(messages))
    content_hashes = profiles.select(
        "student_id", "msg_offset", digest(*STORED_FIELDS).alias("content")
    )
    with_previous = with_running_aggregates(
        deduplicate_by_offset(content_hashes),
        ["student_id"],
        ["msg_offset"],
        {
            "previous": max_before(struct("msg_offset", "content")),
            "later": count_after(),
        },
    )
    changes = with_previous.filter("NOT previous.content <=> content").drop(
        "previous", "content"
    )
    versions = with_running_aggregates(
        changes,
        ["student_id"],
        ["msg_offset"],
        {"earlier": count_before(), "next": min_after(struct("msg_offset", "later"))},
    )
    details = first_per_key(profiles.drop("student_id"), ["msg_offset"], ["sent_at"])
    return versions.join(details, "msg_offset").selectExpr(
        "student_id",
        "earlier + 1 AS version_no",
        "msg_offset AS from_offset",
        "next.msg_offset AS to_offset",
        "sent_at",
        "later - coalesce(next.later, -1) AS message_count",
        *STORED_FIELDS,
    )
