"""Backfill jobs that compute rate snapshots for many anchor dates in one run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, total
from funnelscope.operators.backfill import (
    compute_count_deltas,
    accumulate_counts_by_anchor,
    build_touch_intervals,
)
from funnelscope.operators.cohorts import RATE_COLUMNS, with_conversion_rate
from funnelscope.operators.periods import Anchors
from funnelscope.operators.published import to_snapshot_records, with_report_position
from funnelscope.operators.tallies import build_key_grid
from funnelscope.plans.defaults import ANCHOR, AS_OF, BACKFILL_WEEKS
from funnelscope.plans.rates.owners import OWNER_RATES_TABLE
from funnelscope.plans.rates.snapshot import RATES_TABLE
from funnelscope.plans.scopes import (
    reported_deals,
    get_reported_intervals,
    get_tracked_moves,
)
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.files import overwrite_snapshot_partitions
from funnelscope.sources.warehouse import Warehouse, deal_by_deal


def compute_backfill(warehouse: Warehouse, anchors: Anchors) -> DataFrame:
    """Compute the conversion rate of each rated stage at each anchor, without writing output."""
    stages = build_key_grid(warehouse.spark, ordinal=warehouse.funnel.rated)
    counts = accumulate_counts_by_anchor(
        _compute_backfill_deltas(warehouse, anchors), anchors, always=stages
    )
    return with_conversion_rate(counts, warehouse.funnel)


def rate_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
    report_date: date | None = None,
) -> DataFrame:
    """Backfill the rates table with the weekly snapshots up to `anchor`.

    Only the partitions for those dates are overwritten. `position` numbers the returned rows
    newest first, then in funnel order.
    """
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor, weeks)
    rates = compute_backfill(warehouse, anchors)
    records = to_snapshot_records(rates, warehouse.funnel, report_date or anchor)
    repartitioned = records.repartition(
        spark.sparkContext.defaultParallelism, "to_date"
    )
    table = overwrite_snapshot_partitions(
        repartitioned, f"{resolve_output_dir(spark, target)}/{RATES_TABLE}"
    )
    return with_report_position(
        table.filter(anchors.include("to_date")), warehouse.funnel, anchors
    )


def rate_backfill_by_owner(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Backfill the weekly snapshots per sales rep, for the stages in which they have deals."""
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor, weeks)
    counts = accumulate_counts_by_anchor(
        _compute_backfill_deltas(warehouse, anchors, ["owner_id"]),
        anchors,
        ["owner_id"],
    )
    rates = with_conversion_rate(
        counts.filter(F.col("denominator") > 0), warehouse.funnel
    )
    rows = rates.select("to_date", "owner_id", "stage", *RATE_COLUMNS).hint(
        "rebalance", "to_date"
    )
    path = f"{resolve_output_dir(spark, target)}/weekly_{OWNER_RATES_TABLE}"
    return overwrite_snapshot_partitions(rows, path, anchors.dates).filter(
        anchors.include("to_date")
    )


def rate_backfill_daily(
    spark: SparkSession,
    source: str,
    *,
    first: date = date(2012, 1, 1),
    last: date = AS_OF - timedelta(days=1),
) -> DataFrame:
    """Recompute the trailing-year rates for each day from `first` to `last`."""
    rates = compute_backfill(Warehouse(spark, source), Anchors.daily(first, last))
    return rates.select("to_date", "stage", *RATE_COLUMNS)


def late_event_restatement(
    spark: SparkSession,
    source: str,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Flag the weekly snapshots whose counts change when late-arriving edits are included.

    The `known_` counts use only the edits that had been loaded by each anchor.
    """
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor, weeks)
    funnel = warehouse.funnel
    is_point_in_time = F.col("back_then")
    moves = get_tracked_moves(warehouse, anchors.span)
    moves_by_view = moves.withColumn("back_then", F.explode(F.lit([True, False])))
    visible_ts = F.greatest("edit_ts", F.when(is_point_in_time, F.col("loaded_ts")))
    intervals = build_touch_intervals(
        moves_by_view, funnel, anchors, ["back_then"], visible_ts
    )
    deltas = compute_count_deltas(
        intervals.join(reported_deals(warehouse), "opportunity_id"), ["back_then"]
    )
    keys = build_key_grid(spark, back_then=[True, False], ordinal=funnel.rated)
    aggregates = alias_columns(
        known_numerator=total("numerator", is_point_in_time),
        known_denominator=total("denominator", is_point_in_time),
        numerator=total("numerator", ~is_point_in_time),
        denominator=total("denominator", ~is_point_in_time),
    )
    is_restated = F.array("known_numerator", "known_denominator") != F.array(
        "numerator", "denominator"
    )
    return (
        accumulate_counts_by_anchor(deltas, anchors, ["back_then"], always=keys)
        .groupBy("to_date", funnel.name_of("ordinal").alias("stage"))
        .agg(*aggregates)
        .withColumn("restated", is_restated)
    )


@deal_by_deal
def _compute_backfill_deltas(
    warehouse: Warehouse, anchors: Anchors, by: Sequence[str] = ()
) -> DataFrame:
    return compute_count_deltas(get_reported_intervals(warehouse, anchors), by)
