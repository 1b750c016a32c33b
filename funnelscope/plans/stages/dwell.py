"""Dwell time: how long deals spend in each stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import days_between, fiscal_year
from funnelscope.operators.dwell import (
    compute_duration_percentiles,
    compute_duration_stats,
)
from funnelscope.operators.tallies import build_key_grid
from funnelscope.plans.defaults import AS_OF
from funnelscope.plans.scopes import stays_in_open_stages, stays_of_deals, timed_moves
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import write_table
from funnelscope.sources.warehouse import Warehouse


def compute_dwell_stats(warehouse: Warehouse) -> DataFrame:
    """Compute dwell time statistics per `ordinal` from its exits; stages with no exits get 0."""
    exits = timed_moves(warehouse).withColumnRenamed("old_ordinal", "ordinal")
    stages = build_key_grid(warehouse.spark, ordinal=warehouse.funnel.ordinals)
    stage_stats = F.broadcast(
        compute_duration_stats(exits, ["ordinal"], "days_in_stage")
    )
    return stages.join(stage_stats, "ordinal", "left").fillna(0)


def dwell_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean, standard deviation and maximum dwell time per stage, from whole days."""
    warehouse = Warehouse(spark, source)
    leading_columns = alias_columns(
        stage=warehouse.funnel.name_of("ordinal"), n_events="n"
    )
    return compute_dwell_stats(warehouse).select(
        *leading_columns, "avg_days", "stdev_days", "max_days"
    )


def approx_dwell_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute p50, p90 and p99 dwell days per open stage and fiscal year of exit."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    group_keys = {
        "fiscal_year": fiscal_year("edit_ts"),
        "stage": funnel.name_of("old_ordinal"),
    }
    exits = (
        timed_moves(warehouse)
        .filter(funnel.is_open("old_ordinal"))
        .withColumns(group_keys)
    )
    percentiles = {"p50_days": 50, "p90_days": 90, "p99_days": 99}
    summary = compute_duration_percentiles(
        exits, list(group_keys), "days_in_stage", percentiles
    )
    return summary.select(*group_keys, F.col("n").alias("n_events"), *percentiles)


def stage_intervals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the edit log as validity intervals, for point-in-time lookups of a deal's stage.

    A deal's intervals have no gaps or overlaps. Values outside the funnel are kept unchanged.
    """
    warehouse = Warehouse(spark, source)
    intervals = stays_of_deals(
        warehouse, warehouse.funnel.current_name, numbered=True
    ).select(
        "opportunity_id",
        *alias_columns(stay_no="span_no", stage="value"),
        "valid_from",
        "valid_to",
        F.col("next_value").alias("next_stage"),
        "days",
    )
    return write_table(
        intervals, f"{resolve_output_dir(spark, target)}/stage_intervals"
    )


def stage_survival_curves(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a deal is still in an open stage after N days.

    Ongoing stays are right-censored at `as_of`: they count as at risk, but not as exits.
    """
    warehouse = Warehouse(spark, source)
    elapsed_days = F.greatest(days_between("valid_from", F.lit(as_of)), F.lit(0))
    stage_window = Window.partitionBy("ordinal")
    conditional_survival = 1 - F.col("n_exits") / F.col("n_at_risk")
    return (
        stays_in_open_stages(warehouse)
        .groupBy("ordinal", F.coalesce("days", elapsed_days).alias("days"))
        .agg(*alias_columns(n_stays=F.count("*"), n_exits=F.count("valid_to")))
        .withColumn(
            "n_at_risk", F.sum("n_stays").over(stage_window.orderBy(F.desc("days")))
        )
        .filter(F.col("n_exits") > 0)
        .select(
            warehouse.funnel.name_of("ordinal").alias("stage"),
            "days",
            "n_at_risk",
            "n_exits",
            F.product(conditional_survival)
            .over(stage_window.orderBy("days"))
            .alias("survival"),
        )
    )


def stalled_deals(
    spark: SparkSession, source: str, *, as_of: date = AS_OF, deviations: int = 2
) -> DataFrame:
    """Return the open deals whose time in their current stage exceeds the stage's threshold.

    The threshold is the mean duration of completed stays plus `deviations` standard deviations.
    """
    warehouse = Warehouse(spark, source)
    days_waiting = days_between("valid_from", F.lit(as_of)).alias("days_waiting")
    ongoing_stay = F.when(
        F.col("valid_to").isNull(), F.struct("opportunity_id", "owner_id", days_waiting)
    )
    all_stays = stays_in_open_stages(warehouse)
    durations = materialize(
        all_stays.select("ordinal", "days", ongoing_stay.alias("waiting"))
    )
    threshold = (F.col("avg_days") + deviations * F.col("stdev_days")).cast("int")
    stage_thresholds = F.broadcast(
        compute_duration_stats(durations.dropna(subset="days"), ["ordinal"], "days")
        .filter(F.col("n") >= 2)
        .select("ordinal", threshold.alias("limit_days"))
    )
    stage = warehouse.funnel.name_of("ordinal").alias("stage")
    return (
        durations.select("ordinal", "waiting.*")
        .join(stage_thresholds, "ordinal")
        .filter(F.col("days_waiting") > F.col("limit_days"))
        .select("opportunity_id", "owner_id", stage, "days_waiting", "limit_days")
    )
