"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from tallyward.session import build_session
from tallyward.sources.store import TableStore
from tests import awkward_bank
from tests.helpers import NO_BROADCAST_CONF, session_with_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, which do not benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that treats every table as too large to broadcast or sort in one task."""
    return session_with_conf(spark, NO_BROADCAST_CONF)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_bank.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
