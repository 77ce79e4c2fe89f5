"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from coplay.session import build_session
from tests.odd_data import write_edge_case_tables
from tests.support import TINY_LIMITS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Reuse the process-wide session; requesting it again with other directories would leave its config out of sync.
    if active_session := SparkSession.getActiveSession():
        return active_session
    session = build_session(
        "coplay-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=[{}, TINY_LIMITS], ids=["default-limits", "tiny-limits"])
def limits(request, spark):
    """Run a test with default and tiny size limits, which affect the query plan but must not change results."""
    with settings(spark, request.param):
        yield
