import os

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_empty_tables, write_edge_case_tables

# The tests run many tiny jobs, for which the JVM's optimising compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a time zone with daylight saving time; results must not depend on the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={temp_dir} {FAST_STARTUP_JVM_OPTIONS}",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrise a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
