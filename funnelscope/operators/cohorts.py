"""Stage conversion rates over a time window.

A deal is in a stage's *cohort* if it entered or left the stage between the window's start and the
cohort cutoff. It has *converted* if, at any time in the window, it left the stage for a later one.
Skipping stages counts as a conversion, and a later loss does not undo a conversion.

All stages are computed in one pass. Map-side aggregation reduces each task's edits to one row per
deal, so duplicate edits and skewed deals shrink before the shuffle. The result stays partitioned
by deal for the join with the deal table that usually follows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.functions.dates import truncate_to_day
from funnelscope.functions.numbers import safe_ratio
from funnelscope.funnel import Funnel
from funnelscope.operators.moves import explode_stage_touches
from funnelscope.operators.periods import RateWindow
from funnelscope.operators.tallies import aggregate_with_all_keys, build_key_grid

RATE_COLUMNS = ("conversion_rate", "numerator", "denominator")

MovePredicate = Callable[[int], Column]


def enters_stage(stage: int) -> Column:
    return F.col("new_ordinal") == stage


def leaves(stage: int) -> Column:
    return F.col("old_ordinal") == stage


def touches_stage(stage: int) -> Column:
    return enters_stage(stage) | leaves(stage)


def advances(stage: int) -> Column:
    return leaves(stage) & (F.col("new_ordinal") > stage)


def build_cohort_members(
    moves: DataFrame,
    funnel: Funnel,
    window: RateWindow,
    converts: MovePredicate = advances,
    **extra_predicates: MovePredicate,
) -> DataFrame:
    """Return one row per rated stage (`ordinal`) and deal in that stage's cohort.

    `first_touch_ts` is when the deal joined the cohort. `converted_ts` is the timestamp of its
    first move matching `converts`, or null. Each keyword in `extra_predicates` adds a column with
    the timestamp of the first move matching that predicate.
    """
    in_cohort_period = window.admits("edit_ts")
    edit_ts = F.col("edit_ts")
    predicates = {
        "first_touch_ts": lambda stage: in_cohort_period & touches_stage(stage),
        "converted_ts": converts,
        **extra_predicates,
    }

    def aggregate_first_timestamps(stage: int) -> Column:
        timestamps = {
            name: F.min(F.when(predicate(stage), edit_ts))
            for name, predicate in predicates.items()
        }
        return record(ordinal=F.lit(stage), **timestamps)

    return (
        moves.filter(window.holds(edit_ts))
        .filter(funnel.is_rated("new_ordinal") | funnel.is_rated("old_ordinal"))
        .groupBy("opportunity_id")
        .agg(F.array(*map(aggregate_first_timestamps, funnel.rated)).alias("stages"))
        .select("opportunity_id", F.inline("stages"))
        .filter(F.col("first_touch_ts").isNotNull())
    )


def count_cohorts_per_window(
    moves: DataFrame, funnel: Funnel, stage_windows: DataFrame, n_windows: int
) -> DataFrame:
    """Count `numerator` and `denominator` per `ordinal` and `window_no`, using per-stage windows.

    `stage_windows` has one row per ordinal, with a `windows` array of `from_date` and `cohort_end`
    structs. Conversions have no cutoff other than the end of `moves`. Windows are exploded only
    after aggregating each deal's edits, so they do not multiply the shuffled rows.
    """
    edit_date = truncate_to_day("edit_ts")

    def aggregate_cohort_flags(window: Column) -> Column:
        return record(
            is_member=F.bool_or(
                edit_date.between(window["from_date"], window["cohort_end"])
            ),
            converted=F.bool_or(F.col("advances") & (edit_date >= window["from_date"])),
        )

    cohort_flags = F.array(
        *(aggregate_cohort_flags(F.col("windows")[index]) for index in range(n_windows))
    )
    return (
        explode_stage_touches(moves, funnel.rated)
        .join(F.broadcast(stage_windows), "ordinal")
        .groupBy("opportunity_id", "ordinal")
        .agg(cohort_flags.alias("verdicts"))
        .select("ordinal", F.posexplode("verdicts").alias("window_no", "verdict"))
        .filter("verdict.is_member")
        .groupBy("ordinal", "window_no")
        .agg(
            *alias_columns(
                numerator=F.count_if("verdict.converted"), denominator=F.count("*")
            )
        )
    )


def member_count_aggregates() -> dict[str, Column]:
    """Return the `numerator` and `denominator` aggregates over cohort members."""
    return {
        "numerator": F.count("converted_ts"),
        "denominator": F.count("first_touch_ts"),
    }


def with_conversion_rate(counts: DataFrame, funnel: Funnel) -> DataFrame:
    """Add `stage` and `conversion_rate` (0.0 for an empty cohort) to per-ordinal counts."""
    return counts.withColumns(
        {
            "stage": funnel.name_of("ordinal"),
            "conversion_rate": safe_ratio("numerator", "denominator"),
        }
    )


def compute_stage_rates(
    members: DataFrame, funnel: Funnel, **extra_aggs: Column
) -> DataFrame:
    """Compute the conversion rate and `extra_aggs` for every rated stage, including empty ones."""
    stages = build_key_grid(members.sparkSession, ordinal=funnel.rated)
    return with_conversion_rate(
        aggregate_with_all_keys(
            stages, members, **member_count_aggregates(), **extra_aggs
        ),
        funnel,
    )


def compute_rates_by_group(
    members: DataFrame, funnel: Funnel, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the conversion rate for each group and stage with a non-empty cohort."""
    return with_conversion_rate(
        members.groupBy(*group_cols, "ordinal").agg(
            *alias_columns(**member_count_aggregates())
        ),
        funnel,
    )
