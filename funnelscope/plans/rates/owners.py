"""Snapshot conversion rates per sales rep."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.models.shrinkage import fit_priors
from funnelscope.operators.cohorts import RATE_COLUMNS, compute_rates_by_group
from funnelscope.operators.extract import OWNER_FIELD, filter_by_field
from funnelscope.operators.tallies import rank_within_group
from funnelscope.operators.timeline import build_validity_intervals
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.scopes import get_snapshot_members
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import overwrite_snapshot_partitions
from funnelscope.sources.warehouse import Warehouse

OWNER_RATES_TABLE = "owner_rates"


def compute_owner_rates(warehouse: Warehouse, anchor: date) -> DataFrame:
    """Compute snapshot rates per current owner, for the stages in which the owner has deals."""
    members = get_snapshot_members(warehouse, anchor)
    return compute_rates_by_group(members, warehouse.funnel, ["owner_id", "owner_name"])


def rate_by_owner(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
) -> DataFrame:
    """Write each sales rep's weekly snapshot to the partition for the anchor date."""
    rows = compute_owner_rates(Warehouse(spark, source), anchor).select(
        "owner_id", "owner_name", "stage", *RATE_COLUMNS, F.lit(anchor).alias("to_date")
    )
    path = f"{resolve_output_dir(spark, target)}/{OWNER_RATES_TABLE}"
    table = overwrite_snapshot_partitions(rows, path, [anchor])
    return table.filter(F.col("to_date") == anchor).drop("to_date")


def owner_leaderboard(
    spark: SparkSession,
    source: str,
    *,
    anchor: date = ANCHOR,
    top: int = 10,
    min_deals: int = 5,
) -> DataFrame:
    """Return the top reps by rate per stage, among those with at least `min_deals` in it."""
    rates = compute_owner_rates(Warehouse(spark, source), anchor)
    sort_order = [F.desc("conversion_rate"), F.desc("denominator"), "owner_id"]
    ranked = rank_within_group(
        rates.filter(F.col("denominator") >= min_deals), ["stage"], sort_order, top
    )
    return ranked.select("stage", "position", "owner_id", "owner_name", *RATE_COLUMNS)


def rate_by_owner_at_the_time(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Compute rates per rep, attributing each deal to its owner when it reached the stage."""
    warehouse = Warehouse(spark, source)
    owner_changes = filter_by_field(warehouse.history, OWNER_FIELD)
    sample = warehouse.history_sample(
        lambda history: filter_by_field(history, OWNER_FIELD)
    )
    owner_intervals = build_validity_intervals(
        owner_changes,
        get_snapshot_members(warehouse, anchor),
        "owner_id",
        sample=sample,
    )
    touch_ts = F.col("first_touch_ts")
    start = F.col("valid_from")
    end = F.col("valid_to")
    in_interval = (start.isNull() | (start <= touch_ts)) & (
        end.isNull() | (touch_ts < end)
    )
    attributed = owner_intervals.filter(in_interval).withColumn(
        "owner_id", F.col("value")
    )
    rates = compute_rates_by_group(attributed, warehouse.funnel, ["owner_id"])
    return rates.select("owner_id", "stage", *RATE_COLUMNS)


def owner_rate_shrinkage(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Shrink each rep's rate toward the stage's overall rate to stabilize small samples.

    The overall rate is a prior worth `prior_weight` deals. That weight is fitted per stage and
    decreases as the true variance between reps increases.
    """
    rates = compute_owner_rates(Warehouse(spark, source), anchor)
    counts = materialize(rates.select("owner_id", "stage", "numerator", "denominator"))
    stage_priors = F.broadcast(fit_priors(counts, "stage"))
    weight = F.col("prior_weight")
    smoothed = (F.col("numerator") + weight * F.col("prior_rate")) / (
        F.col("denominator") + weight
    )
    return counts.join(stage_priors, "stage").select(
        *counts.columns, weight, smoothed.alias("smoothed_rate")
    )
