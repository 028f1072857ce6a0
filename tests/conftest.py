import os
from pathlib import Path

import pytest

from fitrank import queries
from fitrank.session import build_session
from tests import odd_rows
from tests.brute_force import Model
from tests.running import run_queries, get_selected_names


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short queries, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", returncode=4
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def folder(sample_folder, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    data_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables(data_dir, sample_folder)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    odd_rows.write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def model(folder):
    return Model(folder)


@pytest.fixture(scope="session")
def result(spark, folder, request):
    """Return a function that maps a query name to its result rows for the data in `folder`."""
    return run_queries(
        spark, queries.get_queries(), get_selected_names(request), folder
    )
