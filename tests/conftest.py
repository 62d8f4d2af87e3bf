"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from flowline.operators.sequences import MIN_HEAVY_ROWS_SETTING
from flowline.session import build_session, settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "flowline-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny queries do not benefit from the optimizing JIT or Spark UI history.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty("derby.system.home", str(base_dir))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the path to the smallest sample dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root):
    """Return the path to a sample dataset with enough devices and orders for statistical checks."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cut_heavy_keys(spark):
    """Lower the skew threshold so hot keys are split across tasks even in tiny tables."""
    with settings(spark, {MIN_HEAVY_ROWS_SETTING: 10}):
        yield


@pytest.fixture
def foreign_time_zone(spark):
    """Use a session time zone whose hour and day boundaries do not align with UTC."""
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield


@pytest.fixture
def database(tmp_path):
    """Return the JDBC URL of an empty, embedded in-memory Derby database."""
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
