from __future__ import annotations

import os
from pathlib import Path

import pytest

from funnelscope.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_warehouse

# The tests run thousands of tiny Spark jobs, so startup time matters more than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("funnelscope-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session with automatic broadcast joins disabled, so plans match those for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic warehouse with about 50,000 edits."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small warehouse consisting mostly of edge cases."""
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a warehouse with configuration but no data."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
