"""Distributed row ranking for groups that are too large for a single task.

Each task sorts and numbers its own partition (a *slice*). The result is materialized so that the
positions are stable across task retries. A small table of row counts per group and partition then
converts partition-local positions into ranks within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, alias_columns
from funnelscope.llm.common.rows import broadcast_if_small
from funnelscope.session import materialize

SLICE, PLACE = "_slice", "_place"


def range_partition(df: DataFrame, *order_cols: ColumnLike) -> DataFrame:
    """Range-partition in ascending order. Ties from different input partitions may be split up."""
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(*order_cols, "_origin").drop("_origin")


def with_partition_positions(df: DataFrame, *order_cols: ColumnLike) -> DataFrame:
    """Sort each partition and add `SLICE` (partition id) and `PLACE` (position). Materialize before use."""
    position_cols = {
        SLICE: F.spark_partition_id(),
        PLACE: F.monotonically_increasing_id(),
    }
    return df.sortWithinPartitions(*order_cols).withColumns(position_cols)


def compute_rank_offsets(
    numbered_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute `_shift`, the offset from a row's position to its rank, per group and partition."""
    counts_df = numbered_df.groupBy(F.struct(*group_cols).alias("_group"), SLICE).agg(
        *alias_columns(n_rows=F.count("*"), first=F.min(PLACE))
    )
    running_count = F.sum("n_rows").over(Window.partitionBy("_group").orderBy(SLICE))
    offset = running_count - F.col("n_rows") - F.col("first")
    return counts_df.select("_group", SLICE, offset.alias("_shift"))


def apply_rank_offsets(
    numbered_df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Replace partition positions with a zero-based rank per group, using materialized offsets."""
    keyed_df = numbered_df.withColumn("_group", F.struct(*group_cols))
    joined_df = keyed_df.join(broadcast_if_small(offsets_df), ["_group", SLICE])
    ranked_df = joined_df.withColumn(rank_col, F.col(PLACE) + F.col("_shift"))
    return ranked_df.drop("_group", "_shift", SLICE, PLACE)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, a consecutive zero-based row number within each group.

    Without `order_cols`, rows are ranked in their existing partitions, which avoids a shuffle.
    """
    partitioned_df = range_partition(df, *group_cols, *order_cols) if order_cols else df
    numbered_df = materialize(
        with_partition_positions(partitioned_df, *group_cols, *order_cols),
        compression="zstd",
    )
    return apply_rank_offsets(
        numbered_df,
        materialize(compute_rank_offsets(numbered_df, group_cols)),
        group_cols,
        "rank",
    )
