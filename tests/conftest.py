from __future__ import annotations

import os

import pytest

from tallymill.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    checking_written_plans,
    configured,
    write_tables,
)

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallymill tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with checking_written_plans():
        yield session


@pytest.fixture
def many_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with configured(spark, NO_BROADCAST_CONF):
        yield


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
