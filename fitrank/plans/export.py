"""Parse the string-typed export into typed profiles and build the messages that publish them."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    expr,
    inline,
    lit,
    max_by,
    size,
    struct,
    to_json,
    when,
)

from fitrank.functions.json_text import json_list
from fitrank.functions.text import null_if_empty
from fitrank.functions.values import grade, month_first_date, truncated_number
from fitrank.operators.columns import aggregate_rows
from fitrank.operators.ordered import add_row_numbers
from fitrank.plans.profiles import changed_fields, stored_fields
from fitrank.schemas import PAYLOAD_SCHEMA
from fitrank.sources.export import Watermark

BATCH_SIZE = 500
PAUSE_SECONDS = 20
SEND_ORDER = ("student_id", "line_no")

CELL_PARSERS = {
    "id": partial(truncated_number, kind="bigint"),
    "skills": json_list,
    "courses": json_list,
    "studying_hours": truncated_number,
    "training": truncated_number,
    "created_at": month_first_date,
    "updated_at": month_first_date,
}

# GPA stays a string until matching, where invalid values also silently become null.
VALIDATION_PARSERS = {**CELL_PARSERS, "gpa": grade}


def _cleaned_columns() -> list[Column]:
    return [
        CELL_PARSERS.get(name, null_if_empty)(name).alias(name)
        for name in PAYLOAD_SCHEMA
    ]


def clean_export(export: DataFrame) -> DataFrame:
    """Return one typed profile per export row with a valid id. Other invalid cells become null."""
    profiles = export.select("line_no", *_cleaned_columns()).withColumnRenamed(
        "id", "student_id"
    )
    return profiles.filter("student_id IS NOT NULL")


def find_invalid_cells(export: DataFrame) -> DataFrame:
    """Return `line_no`, `field_name` and `cell` for each non-empty cell that parses to null."""
    parse_errors = [
        when(
            (col(name) != "") & parser(name).isNull(),
            struct(lit(name).alias("field_name"), col(name).alias("cell")),
        )
        for name, parser in VALIDATION_PARSERS.items()
    ]
    return export.select("line_no", inline(array_compact(array(*parse_errors))))


def field_quality(export: DataFrame, invalid_cells: DataFrame) -> DataFrame:
    """Count missing, invalid and valid cells per parsed field, using `find_invalid_cells` output."""
    field_metrics = [
        {
            "field_name": f"'{name}'",
            "cells": "count(*)",
            "missing_cells": f"count_if(coalesce({name}, '') = '')",
        }
        for name in VALIDATION_PARSERS
    ]
    invalid_counts = invalid_cells.groupBy("field_name").agg(
        F.count("*").alias("bad_cells"), F.min("line_no").alias("first_bad_line")
    )
    return (
        aggregate_rows(export, field_metrics)
        .join(invalid_counts, "field_name", "left")
        .fillna(0, ["bad_cells"])
        .selectExpr(
            "field_name",
            "missing_cells",
            "bad_cells",
            "cells - missing_cells - bad_cells AS good_cells",
            "first_bad_line",
        )
    )


def build_message_batches(
    export: DataFrame, watermark: Watermark, batch_size: int
) -> tuple[DataFrame, int]:
    """Return the messages for export rows past the watermark, and the message count.

    Each message gets a `position` and a `batch_no`, ordered by `student_id` and `line_no`.
    """
    messages, count = add_row_numbers(
        _filter_unsent(export, watermark), SEND_ORDER, "position", _to_messages
    )
    return messages.withColumn("batch_no", _batch_no(batch_size)), count


def _filter_unsent(export: DataFrame, watermark: Watermark) -> DataFrame:
    return export.withColumn("student_id", CELL_PARSERS["id"]("id")).filter(
        watermark.is_unsent()
    )


def _batch_no(batch_size: int) -> Column:
    return expr(f"(position - 1) div {batch_size} + 1")


def _to_messages(rows: DataFrame) -> DataFrame:
    """Replace the payload columns with a message key and a JSON object of the cleaned fields."""
    options = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    message_columns = {
        "msg_key": col("student_id").cast("string"),
        "msg_value": to_json(struct(*_cleaned_columns()), options),
    }
    return rows.withColumns(message_columns).drop(*PAYLOAD_SCHEMA)


def with_batch_watermark(batched: DataFrame) -> DataFrame:
    """Add `mark_after`, the watermark saved after each batch: its maximum student id."""
    max_id = F.max("student_id").over(Window.partitionBy("batch_no"))
    return batched.withColumn("mark_after", max_id)


def batch_watermarks(
    export: DataFrame, batch_size: int = BATCH_SIZE, pause_seconds: int = PAUSE_SECONDS
) -> DataFrame:
    """Return the id range and earliest start time of each batch in a full republish."""
    numbered, _ = add_row_numbers(
        _filter_unsent(export, Watermark()).select(*SEND_ORDER), SEND_ORDER, "position"
    )
    batches = numbered.groupBy(_batch_no(batch_size).alias("batch_no")).agg(
        F.count("*").alias("row_count"),
        size(collect_set("student_id")).cast("bigint").alias("distinct_ids"),
        F.min("student_id").alias("first_id"),
        F.max("student_id").alias("mark_after"),
    )
    next_batches = batches.selectExpr("batch_no - 1 AS batch_no", "first_id AS next_id")
    return batches.join(next_batches, "batch_no", "left").select(
        *batches.columns,
        expr("next_id <=> mark_after AS splits_id"),
        ((col("batch_no") - 1) * pause_seconds).alias("start_second"),
    )


def reconcile(
    export: DataFrame, students: DataFrame, watermark: Watermark
) -> DataFrame:
    """Compare each id's last export row with the stored profile.

    A new or changed row at or below the watermark is `stranded`: the publisher will never send it.
    """
    exported = (
        clean_export(export)
        .groupBy("student_id")
        .agg(
            max_by(stored_fields(), "line_no").alias("new"),
            F.count("*").alias("export_rows"),
        )
    )
    stored = students.select("student_id", stored_fields().alias("old"))
    return (
        exported.join(stored, "student_id", "full")
        .withColumn("changed_fields", changed_fields("old", "new"))
        .withColumn(
            "state",
            expr(
                """CASE WHEN old IS NULL THEN 'export_only' WHEN new IS NULL THEN 'store_only'
                        WHEN size(changed_fields) = 0 THEN 'same' ELSE 'changed' END"""
            ),
        )
        .selectExpr(
            "student_id",
            "state",
            "changed_fields",
            "coalesce(export_rows, 0) AS export_rows",
            f"state IN ('changed', 'export_only') AND student_id <= {watermark.student_id} AS stranded",
        )
    )
