"""Sessionize each deal's edits into bursts: sequences of edits separated by short gaps.

A burst has `start_ts`, `end_ts` and `n_moves`. Spark's session window is not used because it would
shuffle all of a deal's edits to one task and cannot merge in previously computed bursts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import (
    truncate_to_day,
    interval_literal,
    timestamp_literal,
)


def aggregate_into_bursts(edits: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate edits into tumbling windows of length `gap`, which never span two bursts."""
    time_bucket = F.call_function(
        "div", F.col("edit_ts") - timestamp_literal(date.min), interval_literal(gap)
    )
    return (
        edits.groupBy("opportunity_id", time_bucket.alias("slot"))
        .agg(
            *alias_columns(
                start_ts=F.min("edit_ts"), end_ts=F.max("edit_ts"), n_moves=F.count("*")
            )
        )
        .drop("slot")
    )


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each deal's bursts that overlap or are less than `gap` apart.

    Bursts are first merged within each day to limit skew. Only the few per day that could extend
    into another day are then merged in a window over the whole deal.
    """
    start = F.col("start_ts")
    end = F.col("end_ts")
    day = truncate_to_day("start_ts")
    # Explode bursts that cross midnight into one row per day, so they merge with the edits they span.
    daily_bursts = bursts.withColumn(
        "day", F.explode(F.sequence(day, truncate_to_day(end)))
    ).withColumns(
        {
            "start_ts": F.greatest(start, F.col("day").cast("timestamp_ntz")),
            "n_moves": F.when(F.col("day") == day, F.col("n_moves")).otherwise(0),
        }
    )
    is_within_day = truncate_to_day(start - interval_literal(gap)) == truncate_to_day(
        end + interval_literal(gap)
    )
    return _merge(_merge(daily_bursts, gap, day), gap, F.when(is_within_day, day))


def _merge(bursts: DataFrame, gap: timedelta, partition_key: Column) -> DataFrame:
    window = Window.partitionBy("opportunity_id", "part").orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn("part", partition_key)
        .withColumn(
            "starts_anew", F.col("start_ts") >= previous_max_end + interval_literal(gap)
        )
        .withColumn("burst", F.count_if("starts_anew").over(window))
        .groupBy("opportunity_id", "part", "burst")
        .agg(
            *alias_columns(
                start_ts=F.min("start_ts"),
                end_ts=F.max("end_ts"),
                n_moves=F.sum("n_moves"),
            )
        )
        .drop("part", "burst")
    )
