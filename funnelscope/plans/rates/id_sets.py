"""Rates stored with their exact deal id sets, for tracing a rate change to individual deals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.operators.backfill import make_intervals_disjoint
from funnelscope.operators.periods import Anchors
from funnelscope.plans.defaults import ANCHOR, BACKFILL_WEEKS
from funnelscope.plans.scopes import get_reported_intervals
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.id_sets import RateIdSetStore
from funnelscope.sources.warehouse import Warehouse, deal_by_deal


def open_id_set_store(spark: SparkSession, target: str) -> RateIdSetStore:
    """Open the id set store under `target`. Its `members` method decodes the sets to deal ids."""
    return RateIdSetStore(spark, f"{target}/rate_id_sets")


def store_rate_id_sets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date | None = None,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Write weekly rates up to `anchor` (default: today) with numerator and denominator id sets.

    A rerun overwrites only its own dates. Returns the rates written by this run.
    """
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor or date.today(), weeks)
    store = open_id_set_store(spark, resolve_output_dir(spark, target))
    store.replace(
        _get_membership_intervals(warehouse, anchors), warehouse.funnel, anchors
    )
    return store.rates().filter(anchors.include("to_date"))


def weekly_rate_id_sets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Write the weekly rates with their id sets and return the deals behind each week's change.

    These are the deals that joined or left a cohort, converted, or whose conversion fell outside
    the sliding window. They are found by diffing the stored bitmaps.
    """
    target = resolve_output_dir(spark, target)
    rates = store_rate_id_sets(spark, source, target, anchor=anchor, weeks=weeks)
    changes = open_id_set_store(spark, target).changes(Anchors(anchor, weeks))
    return changes.join(F.broadcast(rates), ["to_date", "stage"])


def cohort_id_sets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
) -> DataFrame:
    """Write one snapshot with its id sets and read back each member, joined to its stage rate."""
    target = resolve_output_dir(spark, target)
    rates = store_rate_id_sets(spark, source, target, anchor=anchor, weeks=1)
    members = (
        open_id_set_store(spark, target).members().filter(F.col("to_date") == anchor)
    )
    return members.join(F.broadcast(rates), ["to_date", "stage"]).drop("to_date")


@deal_by_deal
def _get_membership_intervals(warehouse: Warehouse, anchors: Anchors) -> DataFrame:
    intervals = make_intervals_disjoint(get_reported_intervals(warehouse, anchors))
    return intervals.select("opportunity_id", "ordinal", "joins", "converts", "expires")
