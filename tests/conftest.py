"""Shared Spark session and fixtures for exercising the query plans used on large inputs."""

import os
from pathlib import Path

import pytest

from cohortmart.plans.store import MartStore
from cohortmart.session import get_session
from cohortmart.sources.raw import RawTables
from tests import worked_example
from tests.support import NO_BROADCAST_CONFIG, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Test data is small, so compilation, plan rendering and call-site capture dominate runtime.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.dataFrameQueryContext.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
        # The default manager spawns several shell commands for each local file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_plans(spark):
    """Disable broadcasting so that small test data takes the large-input code paths."""
    with configured(spark, NO_BROADCAST_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("large_plans")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), worked_example.TABLES)


@pytest.fixture
def example(spark, example_dir):
    return RawTables(spark, example_dir)


@pytest.fixture
def store(spark, tmp_path):
    return MartStore(spark, str(tmp_path / "mart"))
