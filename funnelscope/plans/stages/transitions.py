"""Reports on stage transitions and deal paths through the funnel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import fiscal_year, truncate_to_month
from funnelscope.operators.cleaning import with_calendar
from funnelscope.operators.extract import tracked_edits
from funnelscope.operators.moves import (
    arrival,
    get_stage_entries,
    build_forward_pairs,
    get_stage_moves,
    explode_stage_touches,
)
from funnelscope.operators.tallies import count_edits_and_deals, rank_within_group
from funnelscope.plans.scopes import get_tracked_moves
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.files import write_table
from funnelscope.sources.warehouse import Warehouse

# 2^15 HyperLogLog registers: at most 32 kB per sketch, and a standard error of about 0.6%.
_SKETCH_BITS = 15


def forward_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count the transitions and deals for every forward stage pair, adjacent or not."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    pair_keys = ["old_ordinal", "new_ordinal"]
    old, new = map(F.col, pair_keys)
    pair_counts = count_edits_and_deals(
        get_tracked_moves(warehouse).filter(new > old), pair_keys
    )
    stage_cols = alias_columns(
        old_stage=funnel.name_of(old),
        new_stage=funnel.name_of(new),
        stages_skipped=new - old - 1,
    )
    all_pair_counts = build_forward_pairs(spark, funnel).join(
        F.broadcast(pair_counts), pair_keys, "left"
    )
    return all_pair_counts.fillna(0).select(*stage_cols, "n_events", "n_deals")


def stage_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count and classify transitions per fiscal year: same, next, skip, back, lost or reopened.

    `share` is based on distinct deals rather than transitions, so a deal that repeatedly cycles
    between stages does not dominate it.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    pair_keys = ["old_ordinal", "new_ordinal"]
    old, new = map(F.col, pair_keys)
    moves = get_stage_moves(warehouse.history, funnel).dropna(subset=pair_keys)
    moves_with_year = moves.withColumn("fiscal_year", fiscal_year("edit_ts"))
    kind = (
        F.when(new == old, "same")
        .when(funnel.is_lost(new), "lost")
        .when(~funnel.is_open(old), "reopened")
        .when(new < old, "back")
        .when(new == old + 1, "next")
        .otherwise("skip")
    )
    total_outgoing = F.sum("n_deals").over(Window.partitionBy("fiscal_year", old))
    return count_edits_and_deals(moves_with_year, ["fiscal_year", *pair_keys]).select(
        "fiscal_year",
        *alias_columns(
            old_stage=funnel.name_of(old), new_stage=funnel.name_of(new), kind=kind
        ),
        *alias_columns(
            n_moves="n_events",
            n_deals="n_deals",
            share=F.col("n_deals") / total_outgoing,
        ),
    )


def entries_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank stage entries per calendar month, using the raw stage names from the log."""
    edits = tracked_edits(Warehouse(spark, source).history).dropna(subset="new_value")
    month_keys = ["edit_year", "edit_month"]
    counts = (
        with_calendar(edits)
        .groupBy(*month_keys, "new_value")
        .agg(F.count_distinct("event_seq").alias("n_events"))
    )
    return rank_within_group(counts, month_keys, [F.desc("n_events"), "new_value"])


def top_stage_paths(spark: SparkSession, source: str, *, top: int = 20) -> DataFrame:
    """Return the most common paths through the funnel for won, lost and open deals.

    A path lists each stage once, in order of first entry, so its length is bounded by the number
    of stages regardless of how many edits the deal has.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    first_entries = (
        F.min(F.when(F.col("ordinal") == stage, arrival())) for stage in funnel.ordinals
    )
    deal_aggs = alias_columns(
        route=F.sort_array(F.array_compact(F.array(*first_entries)))["ordinal"],
        outcome=funnel.status_of(F.max(arrival())["ordinal"]),
    )
    path_cols = alias_columns(
        path=F.array_join(
            F.transform("route", lambda stage: funnel.name_of(stage)), " > "
        ),
        n_deals="count",
        share=F.col("count") / F.sum("count").over(Window.partitionBy("outcome")),
    )
    paths = (
        get_stage_entries(warehouse.history, funnel)
        .groupBy("opportunity_id")
        .agg(*deal_aggs)
        .groupBy("outcome", "route")
        .count()
        .select("outcome", *path_cols)
    )
    ranked = rank_within_group(paths, ["outcome"], [F.desc("n_deals"), "path"], top)
    return ranked.select("outcome", "position", "path", "n_deals", "share")


def approx_cohort_sizes(
    spark: SparkSession, source: str, target: str | None = None, *, months: int = 9
) -> DataFrame:
    """Estimate distinct deals entering or exiting each stage, monthly and over trailing `months`.

    A fixed-size HyperLogLog sketch is stored per stage and month, and the estimates use only
    those sketches. Use `estimate_cohort_sizes_between` to query them for any other range.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    sketches = (
        explode_stage_touches(get_stage_moves(warehouse.history, funnel), funnel.rated)
        .groupBy(
            *alias_columns(
                stage=funnel.name_of("ordinal"), edit_month=truncate_to_month("edit_ts")
            )
        )
        .agg(
            F.hll_sketch_agg(F.xxhash64("opportunity_id"), _SKETCH_BITS).alias("deals")
        )
    )
    stored_sketches = write_table(
        sketches, f"{resolve_output_dir(spark, target)}/cohort_sketches"
    )
    estimates = alias_columns(
        month_deals=F.max(F.when(F.col("lag") == 0, F.hll_sketch_estimate("deals"))),
        cohort_deals=F.hll_sketch_estimate(F.hll_union_agg("deals")),
    )
    return (
        stored_sketches.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy("stage", F.add_months("edit_month", "lag").alias("edit_month"))
        .agg(*estimates)
        .dropna(subset="month_deals")
    )


def estimate_cohort_sizes_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct deals per stage over a range of months from the stored sketches."""
    sketches_in_range = sketches.filter(
        F.col("edit_month").between(first_month.replace(day=1), last_month)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("deals"))
    return sketches_in_range.groupBy("stage").agg(estimate.alias("cohort_deals"))
