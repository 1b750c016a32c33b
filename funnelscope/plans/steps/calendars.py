"""Steps that assign edits and records to calendar periods and snapshot windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import DAYS_PER_REPORT_MONTH, days_between
from funnelscope.operators.backfill import with_anchor_range
from funnelscope.operators.cleaning import with_calendar
from funnelscope.operators.extract import tracked_edits
from funnelscope.operators.losses import filter_by_fiscal_years, with_fiscal_calendar
from funnelscope.operators.moves import get_stage_entries
from funnelscope.operators.periods import (
    GRACE_MONTHS,
    WINDOW_MONTHS,
    Anchors,
    RateWindow,
)
from funnelscope.operators.tallies import (
    aggregate_with_all_keys,
    count_edits_and_deals,
    build_key_grid,
    number_by_period,
    rank_within_group,
)
from funnelscope.plans.defaults import (
    ANCHOR,
    BACKFILL_WEEKS,
    FISCAL_YEARS,
    RANGE_REPORT_DAY,
)
from funnelscope.session import materialize
from funnelscope.sources.warehouse import Warehouse


def activity_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Count tracked edits and distinct deals per day."""
    return _count_activity_by(["modified_date"], Warehouse(spark, source))


def activity_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count tracked edits and distinct deals per calendar month."""
    return _count_activity_by(["edit_year", "edit_month"], Warehouse(spark, source))


def activity_by_season(spark: SparkSession, source: str) -> DataFrame:
    """Count tracked edits and distinct deals per fiscal quarter number, across all years."""
    return _count_activity_by(["fiscal_quarter"], Warehouse(spark, source))


def activity_by_fiscal_quarter(spark: SparkSession, source: str) -> DataFrame:
    """Count tracked edits and distinct deals per fiscal year and quarter."""
    return _count_activity_by(
        ["fiscal_year", "fiscal_period"], Warehouse(spark, source)
    )


def activity_report(spark: SparkSession, source: str) -> DataFrame:
    """Count tracked edits and deals per fiscal quarter and field, numbered in report order."""
    counts = materialize(
        _count_activity_by(["fiscal_period", "field_event"], Warehouse(spark, source))
    )
    return number_by_period(counts, "fiscal_period", ["field_event"])


def rank_monthly_entries(spark: SparkSession, source: str) -> DataFrame:
    """Rank funnel stages by monthly entry count, including entries under legacy stage names."""
    warehouse = Warehouse(spark, source)
    month_keys = ["edit_year", "edit_month"]
    stage_entries = with_calendar(
        get_stage_entries(warehouse.history, warehouse.funnel)
    )
    named_entries = stage_entries.withColumn(
        "stage", warehouse.funnel.name_of("ordinal")
    )
    counts = count_edits_and_deals(named_entries, [*month_keys, "stage"])
    return rank_within_group(counts, month_keys, [F.desc("n_events"), "stage"])


def activity_by_months_ago(
    spark: SparkSession, source: str, *, today: date = RANGE_REPORT_DAY
) -> DataFrame:
    """Count tracked edits and deals per 30-day bucket before `today`, to help pick a date range."""
    months_ago = F.ceil(
        days_between("edit_ts", F.lit(today)) / DAYS_PER_REPORT_MONTH
    ).cast("int")
    edits = tracked_edits(Warehouse(spark, source).history).withColumn(
        "months_ago", months_ago
    )
    counts = count_edits_and_deals(
        edits.filter(F.col("months_ago") > 0), ["months_ago"]
    )
    from_date = F.date_sub(F.lit(today), F.col("months_ago") * DAYS_PER_REPORT_MONTH)
    return counts.withColumn("from_date", from_date)


def filter_fiscal_years(
    spark: SparkSession, source: str, *, fiscal_years: Sequence[int] = FISCAL_YEARS
) -> DataFrame:
    """Return the tracked edits in the given fiscal years, with their fiscal quarter."""
    window = RateWindow.fiscal_years(min(fiscal_years), max(fiscal_years))
    return filter_by_fiscal_years(
        tracked_edits(Warehouse(spark, source).history_in(window)), fiscal_years
    )


def assign_snapshot_windows(
    spark: SparkSession,
    source: str,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Return each tracked edit with the first and last weekly snapshot whose window contains it."""
    anchors = Anchors(anchor, weeks)
    history = Warehouse(spark, source).history_in(anchors.span)
    edits = with_anchor_range(tracked_edits(history), anchors)
    snapshot_range_cols = alias_columns(
        first_to_date=anchors.date_of("seen"),
        last_to_date=anchors.date_of(F.col("expires") - 1),
        n_snapshots=F.col("expires") - F.col("seen"),
    )
    edit_ranges = edits.select(
        "event_seq", "opportunity_id", "edit_ts", *snapshot_range_cols
    )
    return edit_ranges.filter(F.col("n_snapshots") > 0)


def records_per_week(
    spark: SparkSession,
    source: str,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Count published records per weekly snapshot date. A count of 0 indicates a missed run."""
    anchors = Anchors(anchor, weeks)
    snapshot_dates = build_key_grid(spark, week=range(weeks)).select(
        anchors.date_of("week").alias("to_date")
    )
    published = (
        Warehouse(spark, source)
        .table("published_rates")
        .filter(anchors.include("to_date"))
    )
    return aggregate_with_all_keys(
        snapshot_dates, published, n_records=F.count("record_id")
    )


def implied_windows(spark: SparkSession, source: str) -> DataFrame:
    """Derive the window start and cohort end of each published record from its `to_date`."""
    bounds = alias_columns(
        from_date=F.add_months("to_date", -WINDOW_MONTHS),
        cohort_end=F.add_months("to_date", -GRACE_MONTHS),
    )
    return (
        Warehouse(spark, source)
        .table("published_rates")
        .select("record_id", *bounds, "to_date")
    )


def _count_activity_by(group_keys: Sequence[str], warehouse: Warehouse) -> DataFrame:
    edits = with_fiscal_calendar(with_calendar(tracked_edits(warehouse.history)))
    return count_edits_and_deals(edits, group_keys)
