"""Publish the export's new rows to the topic in ordered batches."""

import json
import logging
from dataclasses import astuple
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fitrank.plans.export import (
    BATCH_SIZE,
    PAUSE_SECONDS,
    build_message_batches,
    with_batch_watermark,
)
from fitrank.sources.export import Watermark, WatermarkStore, read_export
from fitrank.sources.topic import PublishReceipt, Topic
from fitrank.workspace import materialize_as_parquet

log = logging.getLogger(__name__)


class PublishRun:
    """Publishes the batches above the saved watermark in two steps: send, then checkpoint."""

    def __init__(
        self,
        export: DataFrame,
        watermark_store: WatermarkStore,
        topic: Topic,
        batch_size: int = BATCH_SIZE,
    ):
        if batch_size < 1:
            raise ValueError("The batch size must be positive")
        self.saved = watermark_store
        self.topic = topic
        self.batch_size = batch_size
        topic.create()
        self.start_mark = self._mark = watermark_store.read()
        self._publisher = watermark_store.publisher()
        # If a run stopped before saving its watermark, recover it from the topic's receipt.
        if watermark_json := topic.note_of(self._receipt_name()):
            self.save_mark(Watermark(*json.loads(watermark_json)))
        self.messages, self.rows = build_message_batches(export, self._mark, batch_size)
        self.batches = -(-self.rows // batch_size)

    def send(self, first_batch: int, last_batch: int) -> Watermark:
        """Send the batches that follow the saved watermark, and return the new watermark."""
        mark = self._mark_after(last_batch)
        batches_df = self.messages.filter(
            col("batch_no").between(first_batch, last_batch)
        )
        position = col("position") - (first_batch - 1) * self.batch_size
        receipt = PublishReceipt(self._receipt_name(), json.dumps(astuple(mark)))
        self.topic.send(batches_df.withColumn("position", position), receipt)
        return mark

    def save_mark(self, mark: Watermark) -> None:
        self.saved.save(mark)
        self._mark = mark

    def publish(
        self, pause_seconds: float = PAUSE_SECONDS, batches_per_mark: int | None = None
    ) -> None:
        """Send all pending batches, `batches_per_mark` at a time, pausing between sends.

        The watermark is saved only after its batches are written, so a crash never loses a message.
        By default a restart resends at most one batch, and none if the topic stores receipts. Such
        a topic therefore receives all batches in one parallel write when there is no pause.
        """
        use_single_write = self.topic.keeps_receipts and not pause_seconds
        batches_per_mark = batches_per_mark or (
            max(self.batches, 1) if use_single_write else 1
        )
        if self.batches > batches_per_mark:
            self.messages = materialize_as_parquet(self.messages)
        for first_batch in range(1, self.batches + 1, batches_per_mark):
            last_batch = min(first_batch + batches_per_mark - 1, self.batches)
            self.save_mark(self.send(first_batch, last_batch))
            log.info(
                "Published batches %d to %d of %d",
                first_batch,
                last_batch,
                self.batches,
            )
            if last_batch < self.batches:
                sleep(pause_seconds)

    def _receipt_name(self) -> str:
        return f"{self._publisher}-after-{self._mark.student_id}-{self._mark.line_no}"

    def _mark_after(self, batch_no: int) -> Watermark:
        end_position = min(batch_no * self.batch_size, self.rows)
        boundary_df = self.messages.filter(
            col("position").between(end_position, end_position + 1)
        )
        last_row, *next_rows = sorted(
            boundary_df.select("student_id", "line_no").collect()
        )
        id_spans_batches = any(
            row.student_id == last_row.student_id for row in next_rows
        )
        return Watermark(
            last_row.student_id, last_row.line_no if id_spans_batches else None
        )


def publish_export(
    spark: SparkSession,
    export: str,
    mark: str,
    topic: Topic,
    *,
    batch_size: int = BATCH_SIZE,
    pause_seconds: float = PAUSE_SECONDS,
    batches_per_mark: int | None = None,
    single_lines: bool = False,
) -> DataFrame:
    """Publish the CSV export rows above the saved watermark, and return the messages sent."""
    export_df = read_export(spark, export, single_lines)
    run = PublishRun(export_df, WatermarkStore(spark, mark), topic, batch_size)
    run.publish(pause_seconds, batches_per_mark)
    sent_df = with_batch_watermark(run.messages)
    return sent_df.select("line_no", "batch_no", "msg_key", "msg_value", "mark_after")


def simulate_crash_recovery(
    spark: SparkSession,
    export: str,
    mark: str,
    topic: Topic,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Simulate a worst-case crash to show that no student records are lost.

    The first run stops after writing its middle batch but before saving that watermark. The second
    resumes from the saved watermark alone. Returns the delivery count per student in the topic.
    """
    crashed_run = PublishRun(
        read_export(spark, export), WatermarkStore(spark, mark), topic, batch_size
    )
    crash_batch = (crashed_run.batches + 1) // 2
    if crash_batch > 1:
        crashed_run.save_mark(crashed_run.send(1, crash_batch - 1))
    if crash_batch > 0:
        crashed_run.send(crash_batch, crash_batch)

    resumed_run = PublishRun(
        read_export(spark, export), WatermarkStore(spark, mark), topic, batch_size
    )
    resumed_run.publish(pause_seconds=0)
    return (
        topic.read()
        .groupBy(col("msg_key").try_cast("bigint").alias("student_id"))
        .agg(count("*").alias("deliveries"))
        .withColumn(
            "resume_mark", lit(resumed_run.start_mark.student_id).cast("bigint")
        )
        .withColumn(
            "final_mark", lit(resumed_run.saved.read().student_id).cast("bigint")
        )
    )
