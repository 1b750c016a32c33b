"""Reports on deal progression and win/loss outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, total
from funnelscope.functions.dates import (
    truncate_to_day,
    days_between,
    fiscal_year,
    truncate_to_month,
)
from funnelscope.functions.numbers import safe_ratio
from funnelscope.operators.cohorts import touches_stage
from funnelscope.operators.dwell import compute_duration_percentiles
from funnelscope.operators.extract import filter_by_deal_type, join_deals
from funnelscope.operators.moves import (
    arrival,
    get_stage_entries,
    max_reached_ordinal,
    get_stage_moves,
)
from funnelscope.operators.tallies import aggregate_with_all_keys, build_key_grid
from funnelscope.plans.defaults import AS_OF
from funnelscope.sources.warehouse import Warehouse

# Maps each milestone column to the stage whose first entry date it holds.
_MILESTONES = {
    "qualified_date": "Qualified",
    "buying_process_date": "Buying Process id.",
    "short_list_date": "Short List",
    "chosen_vendor_date": "Chosen Vendor",
    "negotiation_date": "Negotiation/Review",
    "po_date": "PO In Progress",
    "won_date": "Closed Won",
}


def deal_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per deal with its first entry date for each stage and its furthest stage."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    ordinal = F.col("ordinal")

    def first_entry_date(condition: Column) -> Column:
        return truncate_to_day(F.min(F.when(condition, F.col("edit_ts"))))

    entry_dates = {
        column: first_entry_date(ordinal == funnel.stage(stage).ordinal)
        for column, stage in _MILESTONES.items()
    }
    milestone_aggs = alias_columns(
        **entry_dates,
        lost_date=first_entry_date(funnel.is_lost(ordinal)),
        furthest_stage=funnel.name_of(max_reached_ordinal()),
    )
    per_deal = (
        get_stage_entries(warehouse.history, funnel)
        .groupBy("opportunity_id")
        .agg(*milestone_aggs)
    )
    return warehouse.deals.select("opportunity_id").join(
        per_deal, "opportunity_id", "left"
    )


def creation_cohort_wins(
    spark: SparkSession, source: str, *, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Compute the cumulative month-end win rate of new-business deals, by creation month.

    Only months that ended before `as_of` are included. A win counts even if the deal is lost later.
    """
    warehouse = Warehouse(spark, source)
    report_month = F.add_months("created_month", "months_after")
    is_won_by_month_end = F.col("won_month") <= report_month
    return (
        filter_by_deal_type(warehouse.deals)
        .join(_get_first_wins(warehouse), "opportunity_id", "left")
        .groupBy(
            *alias_columns(
                created_month=truncate_to_month("created_ts"),
                won_month=truncate_to_month("won_ts"),
            )
        )
        .count()
        .withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .filter(F.last_day(report_month) < as_of)
        .groupBy("created_month", "months_after")
        .agg(
            *alias_columns(
                n_deals=total("count"), n_won=total("count", is_won_by_month_end)
            )
        )
        .withColumn("win_rate", safe_ratio("n_won", "n_deals"))
    )


def sales_cycle_length(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the days from deal creation to first win, per fiscal year and deal type."""
    warehouse = Warehouse(spark, source)
    cycle_cols = {
        "fiscal_year": fiscal_year("won_ts"),
        "days": days_between("created_ts", "won_ts"),
    }
    cycles = warehouse.deals.join(
        _get_first_wins(warehouse), "opportunity_id"
    ).withColumns(cycle_cols)
    summary = compute_duration_percentiles(
        cycles.filter(F.col("days") >= 0),
        ["fiscal_year", "deal_type"],
        "days",
        {"median_days": 50, "p90_days": 90},
    )
    return summary.withColumnRenamed("n", "n_deals")


def probability_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compare each stage's configured win probability with the win rate of its closed deals."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    current_ordinal = funnel.ordinal_of("current_stage")
    closed_deals = warehouse.deals.filter(~funnel.is_open(current_ordinal))
    visited_ordinals = [
        F.when(F.bool_or(touches_stage(stage)), stage) for stage in funnel.open
    ]
    visits = (
        get_stage_moves(warehouse.history, funnel)
        .groupBy("opportunity_id")
        .agg(F.array(*visited_ordinals).alias("visited"))
        .join(closed_deals, "opportunity_id")
        .select(
            F.explode("visited").alias("ordinal"),
            funnel.is_won(current_ordinal).alias("won"),
        )
        .dropna(subset="ordinal")
    )
    key_grid = build_key_grid(spark, ordinal=funnel.open)
    counts = aggregate_with_all_keys(
        key_grid, visits, n_closed=F.count("won"), n_won=F.count_if("won")
    )
    probability = funnel.probability_of("ordinal")
    return counts.select(
        *alias_columns(stage=funnel.name_of("ordinal"), probability=probability),
        "n_closed",
        "n_won",
        safe_ratio("n_won", "n_closed").alias("win_rate"),
        (F.col("n_closed") * probability / 100).alias("expected_wins"),
    )


def reopened_deals(spark: SparkSession, source: str) -> DataFrame:
    """Count the deals reopened or won after their first loss, with the average days to reopen."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    stage_entries = get_stage_entries(warehouse.history, funnel)
    first_losses = (
        stage_entries.filter(funnel.is_lost("ordinal"))
        .groupBy("opportunity_id")
        .agg(F.min(arrival()).alias("loss"))
    )
    post_loss_aggs = alias_columns(
        reopened_ts=F.min(F.when(funnel.is_open("ordinal"), F.col("edit_ts"))),
        won=F.bool_or(funnel.is_won("ordinal")),
    )
    group_keys = alias_columns(
        fiscal_year=fiscal_year("loss.edit_ts"),
        lost_stage=funnel.name_of("loss.ordinal"),
    )
    measures = alias_columns(
        n_deals=F.count("*"),
        n_reopened=F.count("reopened_ts"),
        n_won=F.count_if("won"),
        avg_days_to_reopen=F.avg(days_between("loss.edit_ts", "reopened_ts")),
    )
    return (
        join_deals(stage_entries, first_losses, sample=warehouse.history_sample())
        .filter(arrival() >= F.col("loss"))
        .groupBy("opportunity_id", "loss")
        .agg(*post_loss_aggs)
        .groupBy(*group_keys)
        .agg(*measures)
    )


def _get_first_wins(warehouse: Warehouse) -> DataFrame:
    wins = get_stage_entries(warehouse.history, warehouse.funnel).filter(
        warehouse.funnel.is_won("ordinal")
    )
    return wins.groupBy("opportunity_id").agg(F.min("edit_ts").alias("won_ts"))
