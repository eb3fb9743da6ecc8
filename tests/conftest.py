import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # On small inputs, JVM warm-up and query plan formatting dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a time zone with daylight saving time to check that it does not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
