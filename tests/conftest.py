"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from batchguard.runtime import SESSION_SETTINGS
from tests.tables import copy_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("batchguard-tests")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to check that it does not affect wall-clock timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return copy_tables(tiny_dir, tmp_path_factory.mktemp("empty"), "FROM {0} LIMIT 0")


@pytest.fixture
def many_ranges(monkeypatch):
    """Split small inputs into many range partitions to simulate a large table."""
    monkeypatch.setattr("batchguard.operators.ordering.TARGET_ROWS_PER_RANGE", 23)


@pytest.fixture
def large_batches(monkeypatch):
    """Treat batches of more than a few rows as too large for one task."""
    monkeypatch.setattr("batchguard.operators.batch_sizes.SMALL_BATCH_ROWS", 30)
