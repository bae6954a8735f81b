"""Shared test fixtures: a Spark session and three datasets."""

import os
from pathlib import Path

import pytest

from blotter.session import get_local_session
from tests.support.odd_dataset import make_edge_case_tables
from tests.support.records import write_dataset

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_local_session("tests", 8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of 16,000 archived incidents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_limit(spark):
    """Lower a size limit for one test so that a small input exercises the code path for large inputs."""
    overridden_keys = []

    def set_limit(limit, value):
        spark.conf.set(limit.key, str(value))
        overridden_keys.append(limit.key)

    yield set_limit
    for key in overridden_keys:
        spark.conf.unset(key)
