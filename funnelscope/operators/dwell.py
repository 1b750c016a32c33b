"""Time in stage: per-edit durations, stay intervals and summary statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import days_between
from funnelscope.functions.numbers import integer_divide
from funnelscope.funnel import Funnel
from funnelscope.operators.extract import STAGE_FIELD, filter_by_field
from funnelscope.operators.periods import FiscalYears
from funnelscope.operators.timeline import (
    EDIT_ORDER,
    build_validity_intervals,
    with_previous_values,
)


def with_days_in_stage(
    edits: DataFrame,
    order_cols: Sequence[str] = EDIT_ORDER,
    deals: DataFrame | None = None,
    *,
    carried_in: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate redelivered edits and add the calendar days since the deal's previous edit.

    `days_in_stage` is 0 for a deal's first edit. Filter by move type afterwards, because an edit
    that was filtered out cannot serve as the previous edit. To process only certain years, pass
    the result of `get_last_edits_before` for those years as `carried_in`.
    """
    days = F.coalesce(days_between("previous_edit_ts", "edit_ts"), F.lit(0))
    lagged = with_previous_values(
        edits, order=order_cols, deals=deals, carried_in=carried_in, sample=sample
    )
    return lagged.withColumn("days_in_stage", days).drop(
        *(f"previous_{name}" for name in order_cols)
    )


def get_last_edits_before(edits: DataFrame, years: FiscalYears) -> DataFrame:
    """Return each deal's latest `edit_ts` before the given years and in each gap between them.

    No sort is needed: map-side aggregation reduces the edits to one row per deal and gap.
    """
    gap_edits = edits.withColumn("run", years.next_run("edit_ts")).filter(
        F.col("run").isNotNull()
    )
    latest_ts = F.max("edit_ts").alias("edit_ts")
    return gap_edits.groupBy("opportunity_id", "run").agg(latest_ts).drop("run")


def stays(
    history: DataFrame,
    deals: DataFrame,
    map_stage: Callable[[str], Column],
    *,
    numbered: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return one row per interval that a known deal spent in a stage, with the deal's columns.

    A deal's first stay starts at its creation or its first move, whichever is earlier, and every
    move starts a new stay. `value` and `next_value` hold the stage names as mapped by `map_stage`.
    `valid_to`, `next_value` and `days` are null for the current stay. Passing a `sample` of the
    history avoids an extra scan; see `timeline`.
    """

    def extract_moves(df: DataFrame) -> DataFrame:
        stage_cols = {name: map_stage(name) for name in ("old_value", "new_value")}
        return filter_by_field(df, STAGE_FIELD).withColumns(stage_cols)

    deals = deals.withColumn("current_stage", map_stage("current_stage"))
    sampled_moves = None if sample is None else extract_moves(sample)
    return (
        build_validity_intervals(
            extract_moves(history),
            deals,
            "current_stage",
            numbered=numbered,
            sample=sampled_moves,
        )
        .withColumn(
            "valid_from", F.coalesce("valid_from", F.least("created_ts", "valid_to"))
        )
        .withColumn("days", days_between("valid_from", "valid_to"))
    )


def get_open_stage_stays(
    history: DataFrame,
    deals: DataFrame,
    funnel: Funnel,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the stays in open stages, with `ordinal` and `next_ordinal`."""
    return (
        stays(history, deals, funnel.ordinal_of, sample=sample)
        .withColumnsRenamed({"value": "ordinal", "next_value": "next_ordinal"})
        .filter(funnel.is_open("ordinal"))
    )


def compute_duration_stats(
    df: DataFrame, group_cols: Sequence[str], days_col: str
) -> DataFrame:
    """Compute `n`, `max_days`, `avg_days` and `stdev_days` per group.

    The mean and sample standard deviation are floored. Sums use exact arithmetic, so a standard
    deviation of exactly 3 is never computed as 2.999... and floored to 2. The standard deviation
    of a single row is 0.
    """
    weight = F.col("count").cast("decimal(18,0)")
    duration = F.col(days_col).cast("bigint")
    n = F.sum(weight)
    day_sum = F.sum(weight * duration)
    square_sum = F.sum(weight * duration * duration)
    variance = integer_divide(n * square_sum - day_sum * day_sum, n * (n - 1))
    aggregates = alias_columns(
        n=F.sum("count"),
        avg_days=integer_divide(day_sum, n),
        stdev_days=F.floor(F.sqrt(F.coalesce(variance, F.lit(0)))),
        max_days=F.max(duration),
    )
    return (
        df.groupBy(*group_cols, days_col).count().groupBy(*group_cols).agg(*aggregates)
    )


def compute_duration_percentiles(
    df: DataFrame, group_cols: Sequence[str], days_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute `n`, `avg_days` and a nearest-rank percentile for each entry in `percents`.

    Durations are whole days, so the size of each group's histogram is bounded by the date range.
    This gives exact results as cheaply as a quantile sketch.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram = df.groupBy(*group_cols, days_col).count()
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy(days_col)),
            "n": F.sum("count").over(group_window),
        }
    )
    percentiles = {
        name: F.min(
            F.when(F.col("so_far") * 100 >= F.col("n") * percent, F.col(days_col))
        )
        for name, percent in percents.items()
    }
    mean = F.sum(F.col("count") * F.col(days_col)) / F.sum("count")
    return cumulative.groupBy(*group_cols).agg(
        *alias_columns(n=F.sum("count"), avg_days=mean, **percentiles)
    )
