"""Helpers for idempotent micro-batch processing with `foreachBatch`."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitrank.operators.columns import repartition_scan
from fitrank.workspace import materialize_with_metrics, temporary_tables

# Unbounded state would outgrow the heap, so it is stored in RocksDB. Row count tracking is disabled
# because it costs a lookup for every write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The state store has many partitions. A batch's updates are coalesced to about this many rows per
# task, so that a small batch doesn't write one file per state partition.
ROWS_PER_TASK = 50_000


class Batch(NamedTuple):
    """A micro-batch. `tag` is its idempotency key for table writes and is stable across replays."""

    rows: DataFrame
    id: int
    tag: str


def start(
    writer: DataStreamWriter, progress: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{progress}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    progress: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch of a stateless stream."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            handler(_make_batch(repartition_scan(batch_df), batch_id))

    return start(stream.writeStream.foreachBatch(process_batch), progress, interval)


def for_each_update(
    aggregate: DataFrame,
    handler: Callable[[Batch], None],
    progress: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handler` with the rows of a streaming aggregation that each micro-batch updates.

    The rows are materialized exactly once, because evaluating them also commits the state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates, metrics = materialize_with_metrics(batch_df, rows=count("*"))
        handler(
            _make_batch(
                updates.coalesce(metrics["rows"] // ROWS_PER_TASK + 1), batch_id
            )
        )

    with _use_rocksdb_state_store(aggregate.sparkSession):
        return start(
            aggregate.writeStream.outputMode("update").foreachBatch(process_batch),
            progress,
            interval,
        )


def deduplicate_stream(
    stream: DataFrame, key: str, columns: Iterable[str]
) -> DataFrame:
    """Emit each key's minimum row, ordered by `columns`, in the micro-batch where it first arrives.

    Use with `for_each_update`. `dropDuplicates` would keep an arbitrary duplicate within a batch
    and shuffle all duplicates to one task. An aggregation keeps the minimum and combines duplicates
    before the shuffle. The current timestamp is constant within a batch, even on replay, so it
    identifies whether the minimum row is from this batch. A key is emitted again only if a smaller
    row arrives late.
    """
    aggregated = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            F.min(struct(*columns, "_batch_time")).alias("first"),
            F.max("_batch_time").alias("now"),
        )
    )
    return (
        aggregated.filter("first._batch_time = now")
        .select(key, "first.*")
        .drop("_batch_time")
    )


def _make_batch(batch_df: DataFrame, batch_id: int) -> Batch:
    # The query ID is stored in the checkpoint, so tags never collide between streams.
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return Batch(batch_df, batch_id, f"{query_id}-{batch_id}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply any `STATE_STORE_SETTINGS` the user has not set to queries started in this context."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
