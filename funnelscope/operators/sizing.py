"""Scale the number of shuffle partitions with the input size.

Spark coalesces small shuffle partitions but never splits those that feed an aggregation. With the
session's fixed partition count, each task's hash table would grow with the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators.estimates import input_bytes

ROWS_PER_TASK = 500_000
_PACKED_ROW_BYTES = 16


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from the input size, falling back to `count()` if it is unknown."""
    n_bytes = input_bytes(rows)
    return rows.count() if n_bytes is None else n_bytes // _PACKED_ROW_BYTES


def fits_in_one_task(n_rows: int) -> bool:
    return n_rows <= ROWS_PER_TASK


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough tasks to fit each partition in memory and keep the cores busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(n_rows / ROWS_PER_TASK))
