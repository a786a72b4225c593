"""Shared fixtures: the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from launchodds.session import BROADCAST_BYTES, MAX_UNSLICED_ROWS, build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a dataset of 400 games and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset of 4,000 games and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to synthetic tables with nulls, boundary values, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on tiny inputs: slice skewed groups, and salt joins instead of broadcasting."""
    spark.conf.set(MAX_UNSLICED_ROWS.setting, "0")
    spark.conf.set(BROADCAST_BYTES.setting, "-1")
    yield
    spark.conf.unset(MAX_UNSLICED_ROWS.setting)
    spark.conf.unset(BROADCAST_BYTES.setting)
