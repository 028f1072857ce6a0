"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams checkpoint in every micro-batch; let Spark delete those files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across batches and stages. One match exceeds the default cache size of
    # 100 classes, and per-session class loaders would make each stream recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `SETTINGS` and any overrides. The rest is up to spark-submit."""
    settings = {**SETTINGS, **(overrides or {})}
    conf = SparkConf().setAppName("fitrank").setAll(list(settings.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
