"""Entry points for every job and report, each taking a Spark session and a data folder.

The folder contains the tables defined by `dataset.Dataset` and is treated as read-only. Queries
write their output to a new folder under `spark.checkpoint.dir`.

The `*_sql` modules provide DuckDB reference SQL for many of the queries.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitrank.queries import insights, matching, profiles, requests, streams


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in (profiles, requests, matching, streams, insights)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
