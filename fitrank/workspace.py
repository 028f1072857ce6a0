"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tables created in the innermost `temporary_tables` block, keyed by path.
_TABLES: ContextVar[dict[str, DataFrame] | None] = ContextVar("tables", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="fitrank-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so it can be reused without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame by writing it to Parquet and reading it back.

    This enables row group pruning and gives the planner accurate size statistics. Iterative jobs
    need the latter: a checkpoint keeps its plan's size estimate, which every further join squares.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    if (created_tables := _TABLES.get()) is not None:
        created_tables[path] = table
    return table


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """On exit, delete the tables created by `materialize_as_parquet` within the block.

    Tables added to the yielded list are retained, and ownership passes to the enclosing block.
    """
    outer_tables = _TABLES.get()
    created_tables = {}
    retained_tables = []
    reset_token = _TABLES.set(created_tables)
    try:
        yield retained_tables
    finally:
        _TABLES.reset(reset_token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path, table in created_tables.items():
            if not any(table is retained for retained in retained_tables):
                hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
                hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
            elif outer_tables is not None:
                outer_tables[path] = table


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Their Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
