"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from tabwright.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dirtiest_tables(small_tables):
    """Return the path of the tables with extra nulls and duplicate rows and keys, or ``small_tables`` if absent."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return folder if os.path.isdir(folder) else small_tables


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
