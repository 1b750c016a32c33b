"""Steps that turn stage transitions into the counts for conversion rates and loss reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.funnel import Funnel
from funnelscope.operators.cohorts import compute_stage_rates
from funnelscope.operators.extract import semi_join_deals, tracked_edits
from funnelscope.operators.losses import losses
from funnelscope.operators.moves import explode_stage_touches, stages_advanced
from funnelscope.operators.periods import RateWindow
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.scopes import (
    get_snapshot_members,
    timed_history,
    get_tracked_moves,
    window_members,
)
from funnelscope.plans.stages.transitions import forward_transitions
from funnelscope.sources.warehouse import Warehouse

_EDIT_KEY_COLUMNS = ("event_seq", "opportunity_id", "edit_ts")


def filter_stage_touches(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Return each entry into and exit from a rated stage during a snapshot's cohort period."""
    warehouse = Warehouse(spark, source)
    window = RateWindow.trailing(anchor)
    moves = get_tracked_moves(warehouse, window).filter(window.admits("edit_ts"))
    stage = warehouse.funnel.name_of("ordinal").alias("stage")
    return explode_stage_touches(moves, warehouse.funnel.rated).select(
        *_EDIT_KEY_COLUMNS, stage, "side"
    )


def unfiltered_cohorts(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Return deals of any type or owner that entered or exited each stage in the cohort period."""
    warehouse = Warehouse(spark, source)
    members = window_members(warehouse, RateWindow.trailing(anchor))
    return members.select(
        warehouse.funnel.name_of("ordinal").alias("stage"), "opportunity_id"
    )


def cohort_histories(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Return all tracked edits, regardless of date, for deals in any of a snapshot's cohorts."""
    warehouse = Warehouse(spark, source)
    members = get_snapshot_members(warehouse, anchor)
    sample = warehouse.history_sample(tracked_edits)
    return semi_join_deals(tracked_edits(warehouse.history), members, sample)


def cohort_size(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Count the deals in each of a snapshot's cohorts."""
    warehouse = Warehouse(spark, source)
    rates = compute_stage_rates(
        get_snapshot_members(warehouse, anchor), warehouse.funnel
    )
    return rates.select("stage", "denominator")


def converted_count(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Count each cohort's converted deals, and how many of them converted in the grace period."""
    warehouse = Warehouse(spark, source)
    n_in_grace = F.count_if(~RateWindow.trailing(anchor).admits("converted_ts"))
    rates = compute_stage_rates(
        get_snapshot_members(warehouse, anchor), warehouse.funnel, n_in_grace=n_in_grace
    )
    return rates.select("stage", "numerator", "n_in_grace")


def filter_forward_moves(
    spark: SparkSession, source: str, *, wins_only: bool = False
) -> DataFrame:
    """Return transitions from a rated stage to any later stage, or optionally only direct wins."""
    warehouse = Warehouse(spark, source)
    moves = get_tracked_moves(warehouse).filter(stages_advanced() > 0)
    if wins_only:
        moves = moves.filter(warehouse.funnel.is_won("new_ordinal"))
    return _select_move_columns(moves, warehouse.funnel)


def skip_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated transitions that skip at least one stage."""
    warehouse = Warehouse(spark, source)
    skip_moves = get_tracked_moves(warehouse).filter(stages_advanced() > 1)
    return _select_move_columns(skip_moves, warehouse.funnel).distinct()


def adjacent_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count the transitions and deals for each pair of consecutive funnel stages."""
    pair_counts = forward_transitions(spark, source)
    return pair_counts.filter(F.col("stages_skipped") == 0).drop("stages_skipped")


def filter_losses(
    spark: SparkSession, source: str, *, from_funnel_only: bool = False
) -> DataFrame:
    """Return the edits used by the loss reports, each with the days in stage before the loss."""
    warehouse = Warehouse(spark, source)
    return losses(
        timed_history(warehouse), warehouse.funnel, from_funnel_only=from_funnel_only
    )


def _select_move_columns(moves: DataFrame, funnel: Funnel) -> DataFrame:
    stage_cols = alias_columns(
        old_stage=funnel.name_of("old_ordinal"),
        new_stage=funnel.name_of("new_ordinal"),
        stages_skipped=stages_advanced() - 1,
    )
    return moves.select(*_EDIT_KEY_COLUMNS, *stage_cols)
