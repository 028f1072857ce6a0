"""Reader for the CSV export of CVs, and the watermark that tracks publishing progress."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    format_string,
    lit,
    regexp_replace,
)

from fitrank.functions.values import whole_number
from fitrank.operators.columns import repartition_scan
from fitrank.operators.ordered import add_row_numbers_by_part
from fitrank.schemas import PAYLOAD_SCHEMA, to_ddl
from fitrank.sources.folders import Folder
from fitrank.workspace import materialize

EXPORT_SCHEMA = {"line_no": "bigint", **{name: "string" for name in PAYLOAD_SCHEMA}}

# The export has a header row, escapes quotes by doubling them, and allows multiline fields.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "multiLine": True}

WATERMARK_SCHEMA = {"last_sent_id": "string", "last_sent_line": "bigint"}


def read_export(
    spark: SparkSession, path: str, single_line_records: bool = False
) -> DataFrame:
    """Read the export's columns as strings, matched by header name, with each record's `line_no`.

    If the export has no `line_no` column, records are numbered by file name and position. In
    multiline mode, each file is read by a single task and scanned only once. If no field contains
    a line break, set `single_line_records` so that Spark can split a file across tasks.
    """
    records_df = _read_csv_records(spark, path, single_line_records)
    if "id" not in records_df.columns:
        raise ValueError(f"The export at {path} has no column named id")
    if missing_line_no := "line_no" not in records_df.columns:
        records_df, _ = add_row_numbers_by_part(records_df, "_file", "line_no")
    projection = [
        f"CAST({name if name in records_df.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in EXPORT_SCHEMA.items()
    ]
    projection = records_df.selectExpr(*projection)
    repartitioned_df = repartition_scan(projection, "line_no")
    return (
        repartitioned_df
        if missing_line_no or repartitioned_df is projection
        else materialize(repartitioned_df)
    )


def _read_csv_records(
    spark: SparkSession, path: str, single_line_records: bool
) -> DataFrame:
    """Read CSV files with any line ending, adding each record's source file and split as `_file`.

    Spark's CRLF auto-detection would also convert CRLF to LF inside quoted fields. To avoid that,
    split lines on LF and strip the trailing CR from the last column.
    """
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False)
    reader = reader.option("multiLine", not single_line_records)
    records_df = reader.csv(path, lineSep="\n")
    if "\r" in ",".join(records_df.columns).rstrip():
        records_df = reader.csv(path, lineSep="\r")
    *leading_cols, last_col = (records_df[f"`{name}`"] for name in records_df.columns)
    last_col = regexp_replace(last_col, r"\r\z", "").alias(
        records_df.columns[-1].removesuffix("\r")
    )
    split_id = format_string(
        "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    return records_df.select(*leading_cols, last_col, split_id.alias("_file"))


@dataclass(frozen=True)
class Watermark:
    """High-water mark holding the last published student ID.

    `line_no` is set only if a batch ended partway through that ID's rows, so that a restart sends
    the remaining rows instead of skipping a student's later edits.
    """

    student_id: int = 0
    line_no: int | None = None

    def is_unsent(self) -> Column:
        """Return a predicate that selects cleaned export rows past this watermark."""
        has_higher_id = col("student_id") > self.student_id
        if self.line_no is None:
            return has_higher_id
        return has_higher_id | (col("student_id") == self.student_id) & (
            col("line_no") > self.line_no
        )


class WatermarkStore:
    """Parquet table of a publisher's saved watermarks. The highest is the current watermark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> Watermark:
        if not (self.folder.is_file() or self.folder.last()):
            return Watermark()
        max_row = (
            self.spark.read.schema(to_ddl(WATERMARK_SCHEMA))
            .parquet(self.folder.path, recursiveFileLookup=True)
            .select(
                whole_number("last_sent_id", "bigint").alias("id"), "last_sent_line"
            )
            .filter("id IS NOT NULL")
            .orderBy(desc("id"), desc_nulls_first("last_sent_line"))
            .first()
        )
        return Watermark(*max_row) if max_row else Watermark()

    def save(self, watermark: Watermark) -> None:
        """Save a watermark, replacing this run's previous one, so each run adds only one row."""

        def write(path: str) -> bool:
            self.spark.range(1, numPartitions=1).select(
                lit(str(watermark.student_id)).alias("last_sent_id"),
                lit(watermark.line_no).cast("bigint").alias("last_sent_line"),
            ).write.parquet(path)
            return True

        self.folder.supersede(f"mark-{uuid.uuid4().hex}", write)

    def publisher(self) -> str:
        """Get or create the publisher ID for this watermark store. A new store gets a new ID."""
        if self.folder.text("_publisher") is None:
            self.folder.add_text("_publisher", uuid.uuid4().hex)
        return self.folder.text("_publisher")
