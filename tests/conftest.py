"""Shared pytest fixtures: a local Spark session, the test data directory and a temporary lake."""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tenantlake.plans.run import Run
from tenantlake.session import local_session
from tenantlake.sources.lake import Lake

# The tests run many queries on tiny inputs, so limit the JIT to the fast C1 compiler. Also list
# directories on the driver to avoid launching a Spark job.
SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.sql.shuffle.partitions": "3",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--export", help="compare the jobs with their SQL on this test data folder"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session(8, SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 exports."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(lake: Lake) -> Run:
    return Run(lake, "run-1", datetime(2026, 5, 6))
