"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from wagescope.runtime import bounded
from wagescope.runtime.session import build_session
from wagescope.sources.results import ResultFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_data(data_root):
    """Return the path to a dataset of about 10,000 postings, enough to fit accurate models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory):
    """Return the path to a dataset of about 1,000 postings, with edge-case rows added to every table."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def folder(spark, tmp_path):
    return ResultFolder(spark, str(tmp_path / "results"))


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-table code paths for any table with more than two rows."""
    monkeypatch.setattr(bounded, "SMALL_ROWS", 2)
    monkeypatch.setattr(bounded, "CHEAP_INPUT_BYTES", -1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
