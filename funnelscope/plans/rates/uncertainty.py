"""Rate uncertainty: sampled snapshots, bootstrap intervals and window sensitivity analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import record
from funnelscope.models.binomial import with_binomial_quantiles
from funnelscope.operators import cohorts
from funnelscope.operators.cohorts import RATE_COLUMNS
from funnelscope.operators.extract import tracked_edits
from funnelscope.operators.moves import with_stage_ordinals
from funnelscope.operators.periods import RateWindow
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.scopes import (
    reported_deals,
    get_snapshot_members,
    get_tracked_moves,
)
from funnelscope.plans.stages.dwell import compute_dwell_stats
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import write_csv, write_table
from funnelscope.sources.warehouse import Warehouse

_HASH_RANGE = 2**64


def sampled_rate_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Preview the snapshot on a deterministic sample of deals and write their history.

    Deals are sampled by a hash of their id, so a sampled deal keeps all of its edits and the
    same deals are selected from any table, regardless of row order.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"the fraction to sample must lie between 0 and 1, not {fraction}"
        )
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    is_sampled = F.xxhash64(F.lit(seed), "opportunity_id") < int(
        (fraction - 0.5) * _HASH_RANGE
    )
    path = f"{resolve_output_dir(spark, target)}/sampled_history"
    history = write_table(warehouse.history.filter(is_sampled), path)
    moves = with_stage_ordinals(tracked_edits(history), funnel, warehouse.noise_values)
    members = cohorts.build_cohort_members(moves, funnel, RateWindow.trailing(anchor))
    members = members.join(
        reported_deals(warehouse).filter(is_sampled), "opportunity_id"
    )
    return cohorts.compute_stage_rates(members, funnel).select("stage", *RATE_COLUMNS)


def rate_bootstrap_intervals(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR, confidence: float = 0.95
) -> DataFrame:
    """Add a bootstrap confidence interval to each snapshot rate to separate noise from change.

    Resampling a stage's deals with replacement gives a binomial conversion count, so the interval
    is computed from that distribution instead of by simulation.
    """
    warehouse = Warehouse(spark, source)
    rates = cohorts.compute_stage_rates(
        get_snapshot_members(warehouse, anchor), warehouse.funnel
    )
    tail_probability = (1 - confidence) / 2
    rates_with_bounds = with_binomial_quantiles(
        rates,
        "denominator",
        "conversion_rate",
        rate_low=tail_probability,
        rate_high=1 - tail_probability,
    )
    return rates_with_bounds.select("stage", *RATE_COLUMNS, "rate_low", "rate_high")


def rate_sensitivity_sweep(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    last_day: date = date(2016, 6, 30),
    window_days: Sequence[int] = (90, 180, 360, 720),
    deviations: Sequence[int] = (1, 2),
) -> DataFrame:
    """Measure how stage rates vary with the window length and the time allowed for conversion.

    Each stage's cohort ends its mean dwell time plus `k` standard deviations before `last_day`,
    and starts `window_days` before that. All parameter combinations are computed in one pass, and
    the result is written as CSV.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel

    def build_window_struct(days: int, k: int) -> Column:
        days_to_convert = F.col("avg_days") + k * F.col("stdev_days")
        cohort_end = F.date_sub(F.lit(last_day), days_to_convert.cast("int"))
        bounds = {"from_date": F.date_sub(cohort_end, days), "cohort_end": cohort_end}
        return record(window_days=F.lit(days), k=F.lit(k), **bounds)

    windows = [build_window_struct(days, k) for days in window_days for k in deviations]
    dwell = compute_dwell_stats(warehouse).filter(funnel.is_rated("ordinal"))
    stages = materialize(dwell.withColumn("windows", F.array(*windows)))
    earliest_start = stages.agg(F.min(F.array_min("windows.from_date"))).first()[0]
    moves = get_tracked_moves(
        warehouse, RateWindow.whole_days(earliest_start, last_day, last_day)
    )
    counts = cohorts.count_cohorts_per_window(moves, funnel, stages, len(windows))
    window_counts = (
        stages.select("*", F.posexplode("windows").alias("window_no", "window"))
        .join(counts, ["ordinal", "window_no"], "left")
        .select("*", "window.*")
        .fillna(0, ["numerator", "denominator"])
    )
    param_columns = [
        "window_days",
        "k",
        "avg_days",
        "stdev_days",
        "from_date",
        "cohort_end",
    ]
    rows = cohorts.with_conversion_rate(window_counts, funnel).select(
        "stage", *param_columns, *RATE_COLUMNS
    )
    return write_csv(rows, f"{resolve_output_dir(spark, target)}/rate_sensitivity")
