"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from stayscope.session import build_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "12g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("stayscope-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the test dataset with 1,000 employees."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to the test dataset with 10,000 employees."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the test dataset with 100,000 employees."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the handcrafted edge-case tables and return their directory."""
    return sample_data.write_tables(
        tmp_path_factory.mktemp("odd"), **sample_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset with saved models, configurations and scenarios but empty data tables."""
    tables = {
        name: rows if name in sample_data.PARAMETER_TABLES else []
        for name, rows in sample_data.make_edge_case_tables().items()
    }
    return sample_data.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def out(tmp_path):
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def set_limit(set_conf):
    """Override a size limit so that small inputs use the query plan for large inputs."""
    return lambda limit, value: set_conf(limit.key, value)
