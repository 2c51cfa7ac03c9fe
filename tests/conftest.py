"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskframe.session import get_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Dataset with 100 training applicants."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Dataset with 1,000 training applicants."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Dataset with 10,000 training applicants."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(medium_dir, tmp_path_factory) -> str:
    """The medium dataset with extra nulls, duplicates, ties, edge-case strings and a hot key."""
    return write_edge_case_tables(
        medium_dir, tmp_path_factory.mktemp("odd"), nan_for_null=False
    )


@pytest.fixture(scope="session")
def odd_dir_with_nans(medium_dir, tmp_path_factory) -> str:
    """Same as ``odd_dir``, but half of the missing doubles are NaN rather than null."""
    return write_edge_case_tables(
        medium_dir, tmp_path_factory.mktemp("nans"), nan_for_null=True
    )
