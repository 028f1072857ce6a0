"""The profile message topic, backed by either a directory of Parquet files or Kafka.

Both backends expose `msg_offset`, `sent_at`, `msg_key` and `msg_value`.
"""

import json
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    shiftleft,
    to_timestamp_ntz,
)

from fitrank.schemas import MESSAGE_SCHEMA
from fitrank.sources.folders import Folder, read_parquet, stream_parquet

STARTING_POSITIONS = ("earliest", "latest")

# Kafka offsets are per partition. Packing the partition into this many low bits of `msg_offset`
# makes it unique across partitions and preserves per-key ordering.
PARTITION_BITS = 16


class PublishReceipt(NamedTuple):
    """Metadata stored with a published batch: an idempotency key (`name`) and a `note`."""

    name: str
    note: str


def _validate_starting_position(position: str) -> None:
    if position not in STARTING_POSITIONS:
        raise ValueError(
            f"The starting position must be one of {STARTING_POSITIONS}, not {position!r}"
        )


class FolderTopic:
    """A topic backed by Parquet files. `batch_limit` caps the number of files per micro-batch.

    Each batch is published atomically with its receipt. Its files get modification times in offset
    order, so streams read them in that order. Files from other writers may arrive in any order.
    """

    keeps_receipts = True

    def __init__(self, spark: SparkSession, path: str, batch_limit: int | None = None):
        self.spark, self.batch_limit = spark, batch_limit
        self.folder = Folder(spark, path)
        self._last_sent: int | None = None
        self._last_dated = 0

    def create(self) -> None:
        """Create the topic. For publishers only: consumers fail on a missing one to catch typos."""
        self.folder.create()

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.folder.path, MESSAGE_SCHEMA)

    def end_offset(self) -> int | None:
        """Return the highest offset in the topic, or None if it is empty."""
        return self.read().agg(F.max("msg_offset")).first()[0]

    def stream(self, progress: str, starting_position: str = "earliest") -> DataFrame:
        """Stream the messages. `starting_position` is resolved and saved on the first run only."""
        _validate_starting_position(starting_position)
        progress_dir = Folder(self.spark, progress)
        if progress_dir.text("start.json") is None:
            last_skipped_offset = (
                self.end_offset() if starting_position == "latest" else None
            )
            progress_dir.add_text(
                "start.json", json.dumps({"after_offset": last_skipped_offset})
            )
        after_offset = json.loads(progress_dir.text("start.json"))["after_offset"]
        messages = stream_parquet(
            self.spark, self.folder.path, MESSAGE_SCHEMA, self.batch_limit
        )
        return (
            messages
            if after_offset is None
            else messages.filter(col("msg_offset") > after_offset)
        )

    def note_of(self, receipt_name: str) -> str | None:
        """Return the note of the batch published with this receipt, or None if there is none."""
        batch_dir = self.folder.last(f"from-*-{receipt_name}")
        return batch_dir and self.folder.text(f"{batch_dir}/_receipt")

    def send(
        self, messages: DataFrame, receipt: PublishReceipt = PublishReceipt("any", "")
    ) -> None:
        """Append `msg_key` and `msg_value`, ordered by the 1-based `position` column."""
        end_offset = (
            (self.end_offset() or 0) if self._last_sent is None else self._last_sent
        )
        records = messages.select(
            (col("position") + end_offset).alias("msg_offset"),
            convert_timezone(None, lit("UTC"), localtimestamp()).alias("sent_at"),
            "msg_key",
            "msg_value",
        )
        observation = Observation()

        def write_batch(path: str) -> bool:
            observed = records.observe(observation, F.max("msg_offset").alias("end"))
            # The topic retains every message, and Zstandard compresses JSON text much better.
            observed.write.parquet(path, compression="zstd")
            batch_dir = Folder(self.spark, path)
            batch_dir.add_text("_receipt", receipt.note)
            # Tasks write ascending offset ranges but finish in any order, so reset the file mtimes.
            for name in batch_dir.names():
                self._last_dated = max(self._last_dated + 1, time.time_ns() // 10**6)
                batch_dir.set_time(name, self._last_dated)
            return observation.get["end"] is not None

        if self.folder.add(f"from-{end_offset + 1:020d}-{receipt.name}", write_batch):
            self._last_sent = observation.get["end"]


class KafkaTopic:
    """A Kafka topic. Requires spark-sql-kafka. `batch_limit` caps the messages per micro-batch."""

    keeps_receipts = False

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        batch_limit: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.batch_limit = batch_limit
        self.connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def create(self) -> None:
        """Do nothing; topic creation is left to the broker."""

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.connection, subscribe=self.name
        )
        return from_kafka_records(reader.load())

    def stream(self, progress: str, starting_position: str = "earliest") -> DataFrame:
        """Stream the messages. Spark saves the starting position in the query's checkpoint."""
        _validate_starting_position(starting_position)
        reader = self.spark.readStream.format("kafka").options(
            **self.connection, subscribe=self.name, startingOffsets=starting_position
        )
        if self.batch_limit is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return from_kafka_records(reader.load())

    def note_of(self, receipt_name: str) -> None:
        """Return None. Spark's Kafka sink is not transactional, so a publish may be partial."""

    def send(self, messages: DataFrame, receipt: PublishReceipt | None = None) -> None:
        """Publish a batch and wait for all replicas. Each key is sent in order by a single task."""
        ordered = messages.repartition("msg_key").sortWithinPartitions("position")
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        ordered.selectExpr("msg_key AS key", "msg_value AS value").write.format(
            "kafka"
        ).options(**self.connection, **producer_options, topic=self.name).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("msg_offset"),
        convert_timezone(None, lit("UTC"), to_timestamp_ntz("timestamp")).alias(
            "sent_at"
        ),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> Topic:
    """Open the topic at a filesystem path or at `kafka://host:port,host:port/name`."""
    if location.startswith("kafka://"):
        bootstrap_servers, _, name = location.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, bootstrap_servers, name, batch_limit)
    return FolderTopic(spark, location, batch_limit)
