import pytest

from funnelscope.llm.common.rows import BROADCAST_ROWS_CONF


@pytest.fixture(scope="session")
def large_scale(spark):
    """A session with broadcasting and partition coalescing disabled, so joins run as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(BROADCAST_ROWS_CONF, "-1")
    return session
