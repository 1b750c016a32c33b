"""Base views of the warehouse that are shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from funnelscope.operators.backfill import build_touch_intervals
from funnelscope.operators.cleaning import clean_values
from funnelscope.operators.cohorts import MovePredicate, build_cohort_members
from funnelscope.operators.dwell import (
    get_last_edits_before,
    get_open_stage_stays,
    stays,
    with_days_in_stage,
)
from funnelscope.operators.extract import (
    NEW_BUSINESS,
    TRACKED_FIELDS,
    tracked_edits,
    with_owner,
)
from funnelscope.operators.moves import with_stage_ordinals
from funnelscope.operators.periods import Anchors, FiscalYears, RateWindow
from funnelscope.operators.states import build_deal_snapshots
from funnelscope.operators.timeline import EDIT_ORDER, deduplicate_edits
from funnelscope.sources.warehouse import Transform, Warehouse, deal_by_deal


def get_tracked_moves(
    warehouse: Warehouse, window: RateWindow | None = None
) -> DataFrame:
    """Return the tracked edits of all deals as stage moves, with staff names scrubbed."""
    if window:
        edits = warehouse.edits_in(window, TRACKED_FIELDS)
    else:
        edits = tracked_edits(warehouse.history)
    return with_stage_ordinals(edits, warehouse.funnel, warehouse.noise_values)


@deal_by_deal
def window_members(
    warehouse: Warehouse, window: RateWindow, **tests: MovePredicate
) -> DataFrame:
    """Return the cohort members for a window, across all deal types and owners."""
    return build_cohort_members(
        get_tracked_moves(warehouse, window), warehouse.funnel, window, **tests
    )


def reported_deals(warehouse: Warehouse) -> DataFrame:
    """Return the deals in scope for snapshots: new business with a known owner."""
    return with_owner(warehouse.deals_of(NEW_BUSINESS), warehouse.owners)


@deal_by_deal
def reported_members(
    warehouse: Warehouse, window: RateWindow, **tests: MovePredicate
) -> DataFrame:
    """Return the cohort members among reported deals, with their deal and owner columns."""
    members = window_members(warehouse, window, **tests)
    return members.join(reported_deals(warehouse), "opportunity_id")


def get_snapshot_members(
    warehouse: Warehouse, anchor: date, **tests: MovePredicate
) -> DataFrame:
    """Return the cohort members for the snapshot at `anchor`."""
    return reported_members(warehouse, RateWindow.trailing(anchor), **tests)


def get_reported_intervals(warehouse: Warehouse, anchors: Anchors) -> DataFrame:
    """Return `build_touch_intervals` rows for reported deals, with deal and owner columns."""
    intervals = build_touch_intervals(
        get_tracked_moves(warehouse, anchors.span), warehouse.funnel, anchors
    )
    return intervals.join(reported_deals(warehouse), "opportunity_id")


@deal_by_deal
def distinct_history(
    warehouse: Warehouse, edits: Transform, deals: Transform | None = None
) -> DataFrame:
    """Apply the row-wise `edits` transform to the history and deduplicate the result.

    If `deals` is given, it transforms the deals table into a lookup that is joined to each edit.
    """
    lookup = deals(warehouse.deals) if deals else None
    return deduplicate_edits(
        edits(warehouse.history), lookup, sample=warehouse.history_sample(edits)
    )


@deal_by_deal
def timed_history(
    warehouse: Warehouse,
    fiscal_years: Sequence[int] | None = None,
    *,
    with_deals: bool = False,
) -> DataFrame:
    """Return the deduplicated tracked edits with cleaned values and `days_in_stage`.

    If `fiscal_years` is given, only edits in those years are sorted and returned, and later edits
    are not read. A deal's earlier edits are reduced to a single carry-in row, as are its edits in
    each gap between the selected years.
    """

    def project_edits(history: DataFrame) -> DataFrame:
        return tracked_edits(history).select(
            "opportunity_id", *EDIT_ORDER, "old_value", "new_value"
        )

    history, prior_edits, sample = (
        warehouse.history,
        None,
        warehouse.history_sample(project_edits),
    )
    if fiscal_years:
        years = FiscalYears(fiscal_years)
        history = warehouse.history_in(years.span).filter(years.hold("edit_ts"))
        prior_edits = get_last_edits_before(
            project_edits(warehouse.history_before(years.runs[-1].start)), years
        )
        sample = None if sample is None else sample.filter(years.hold("edit_ts"))
    deals = warehouse.deals if with_deals else None
    timed_edits = with_days_in_stage(
        project_edits(history), deals=deals, carried_in=prior_edits, sample=sample
    )
    return clean_values(timed_edits, warehouse.funnel, warehouse.noise_values)


@deal_by_deal
def timed_moves(warehouse: Warehouse) -> DataFrame:
    """Return `timed_history` with ordinals instead of stage names, to reduce shuffle size."""

    def project_moves(history: DataFrame) -> DataFrame:
        moves = with_stage_ordinals(
            tracked_edits(history), warehouse.funnel, warehouse.noise_values
        )
        return moves.select("opportunity_id", *EDIT_ORDER, "old_ordinal", "new_ordinal")

    return with_days_in_stage(
        project_moves(warehouse.history), sample=warehouse.history_sample(project_moves)
    )


@deal_by_deal
def stays_of_deals(
    warehouse: Warehouse, stage_of: Callable[[str], Column], *, numbered: bool = False
) -> DataFrame:
    """Return the `stays` of every known deal, across all stages."""
    sample = warehouse.history_sample()
    return stays(
        warehouse.history, warehouse.deals, stage_of, numbered=numbered, sample=sample
    )


@deal_by_deal
def stays_in_open_stages(warehouse: Warehouse) -> DataFrame:
    """Return every known deal's stays in open stages."""
    sample = warehouse.history_sample()
    return get_open_stage_stays(
        warehouse.history, warehouse.deals, warehouse.funnel, sample
    )


@deal_by_deal
def deals_as_of(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Return snapshots of every known deal at `dates`, for use with `state_columns_as_of`."""
    return build_deal_snapshots(warehouse.history, warehouse.deals, dates)
