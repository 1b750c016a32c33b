"""Steps that clean and enrich edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.parsing import parse_timestamp
from funnelscope.operators import cleaning
from funnelscope.operators.extract import tracked_edits
from funnelscope.operators.tallies import count_edits_and_deals
from funnelscope.plans.defaults import FISCAL_YEARS
from funnelscope.plans.history.tables import compute_wide_history
from funnelscope.plans.scopes import timed_moves
from funnelscope.sources.warehouse import Warehouse


def drop_noise_events(spark: SparkSession, source: str) -> DataFrame:
    """Filter out the edits that record who sourced a deal."""
    return cleaning.drop_staff_edits(Warehouse(spark, source).history)


def scrub_noise_values(
    spark: SparkSession, source: str, *, each_side: bool = False
) -> DataFrame:
    """Clear the old value of each edit whose old or new value is a listed staff name."""
    warehouse = Warehouse(spark, source)
    return cleaning.scrub_staff_names(
        warehouse.history, warehouse.noise_values, each_side=each_side
    )


def fill_missing_stage(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing old and new values in the edit log with `Created`."""
    return cleaning.fill_missing_stage(Warehouse(spark, source).history)


def canonicalize_stages(spark: SparkSession, source: str) -> DataFrame:
    """Replace legacy stage names in the edit log with their current names."""
    warehouse = Warehouse(spark, source)
    return cleaning.rename_legacy_stages(warehouse.history, warehouse.funnel)


def classify_events(spark: SparkSession, source: str) -> DataFrame:
    """Classify each edit as a deal creation or a stage change."""
    return cleaning.classify_events(Warehouse(spark, source).history)


def transition_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count edits and distinct deals per (old value, new value) pair after cleaning."""
    warehouse = Warehouse(spark, source)
    edits = tracked_edits(warehouse.history)
    cleaned_edits = cleaning.clean_history(
        edits, warehouse.funnel, warehouse.noise_values
    )
    counts = count_edits_and_deals(cleaned_edits, ["transition"])
    return counts.select("transition.*", "n_events", "n_deals")


def attach_probability(spark: SparkSession, source: str) -> DataFrame:
    """Add the win probability of the destination stage to each tracked edit."""
    warehouse = Warehouse(spark, source)
    probability = warehouse.funnel.probability_of(
        warehouse.funnel.ordinal_of("new_value")
    )
    return tracked_edits(warehouse.history).withColumn("probability", probability)


def days_in_stage(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated tracked edits with the calendar days since the deal's previous one."""
    moves = timed_moves(Warehouse(spark, source))
    return moves.select("event_seq", "opportunity_id", "edit_ts", "days_in_stage")


def column_completeness(
    spark: SparkSession, source: str, *, fiscal_years: Sequence[int] = FISCAL_YEARS
) -> DataFrame:
    """Count non-null values in each wide history column, per fiscal quarter and exited stage."""
    wide_history = compute_wide_history(Warehouse(spark, source), fiscal_years)
    group_keys = ["fiscal_period", "old_value"]
    non_null_counts = [
        F.count(name).alias(f"n_{name}")
        for name in wide_history.columns
        if name not in group_keys
    ]
    return (
        wide_history.filter(F.col("fiscal_year").isin(list(fiscal_years)))
        .groupBy(group_keys)
        .agg(*non_null_counts)
    )


def drop_incomplete_rows(spark: SparkSession, source: str) -> DataFrame:
    """Drop partner report rows that have a missing value in any column."""
    return cleaning.drop_incomplete_rows(
        Warehouse(spark, source).table("partner_report")
    )


def partner_creation_times(spark: SparkSession, source: str) -> DataFrame:
    """Parse the partner report's creation dates as timestamps. Unparseable values become null."""
    report = Warehouse(spark, source).table("partner_report")
    created_ts = parse_timestamp("created_date").alias("created_ts")
    return report.select("opportunity_id", "created_date", created_ts)
