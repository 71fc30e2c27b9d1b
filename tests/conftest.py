"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.tables import write_edge_case_tables, write_tables
from txlens.plans.scratch import release_scratch
from txlens.session import build_session

# Reduce per-job overhead, which dominates on small tables. None of these settings affects query plans.
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.driver.memory": "6g",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        # Low enough that even the smallest tables are split into chunks.
        "spark.txlens.minChunkRows": "200",
        # A half-hour offset and daylight saving time expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("txlens tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for the session config and restore all settings after the test."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif original_conf[key] != value:
            spark.conf.set(key, original_conf[key])


@pytest.fixture
def without_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins so that tests exercise the large-table join path."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, with 18,000 stored transfers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with skew, ties, duplicates, nulls and non-finite values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which all four tables are empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
