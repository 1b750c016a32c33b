"""Size estimates from Spark's optimizer statistics, obtained without executing the plan.

PySpark has no public API for these statistics, so JVM access is confined to this module. When that
access fails, as under Spark Connect, the size is treated as unknown and callers fall back to a
strategy that is safe for any size.
"""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

_LEAF_NODES_WITH_STATS = ("LogicalRelation", "LocalRelation", "Range")
_UNKNOWN_SIZE = 2**62


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is known to fit within the session's broadcast join threshold."""
    try:
        sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
        size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return size_bytes <= sql_conf.autoBroadcastJoinThreshold()
    except (AttributeError, Py4JError):
        return False


def input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the inputs to `df`, or None if any lacks usable statistics."""
    try:
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        sources = [leaves.apply(index) for index in range(leaves.size())]
        if any(source.nodeName() not in _LEAF_NODES_WITH_STATS for source in sources):
            return None
        size_bytes = sum(source.stats().sizeInBytes() for source in sources)
    except (AttributeError, Py4JError):
        return None
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None
