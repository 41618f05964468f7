"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farebox.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local SparkSession. Its time zone observes DST to expose time-zone-dependent behavior."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which has a few thousand rows per table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path of an empty temporary directory as a string."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
