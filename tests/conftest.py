"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from attrsync import get_session
from attrsync.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tiny tables the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def _sample_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{role: [] for role in SCHEMAS}
    )


@pytest.fixture(scope="session")
def partitioned_data(tmp_path_factory):
    """Write the same rows as ``awkward_data``, partitioned by a date column and an integer column."""
    base_dir = tmp_path_factory.mktemp("partitioned")
    for role, rows in generate_edge_case_tables(seed=7).items():
        for part in range(3):
            write_tables(
                base_dir / f"{role}.parquet" / f"dt=2024-01-0{part + 1}" / "shard=7",
                **{role: rows[part::3]},
            )
    return str(base_dir)
