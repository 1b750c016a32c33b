"""Forecasts that model a deal's stage transitions as a Markov chain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.functions.dates import timestamp_literal, ceil_to_day
from funnelscope.models.chains import compute_expected_rewards, project_forward
from funnelscope.operators.moves import arrival, get_stage_entries, get_stage_moves
from funnelscope.operators.periods import Anchors
from funnelscope.plans.defaults import ANCHOR, BACKFILL_WEEKS
from funnelscope.plans.scopes import stays_in_open_stages
from funnelscope.sources.warehouse import Warehouse


def markov_win_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute each rep's win probability per stage, including stage skips and backward moves.

    Each transition is weighted by the number of the rep's distinct deals that made it.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    transitions = (
        get_stage_moves(warehouse.history, funnel)
        .select(
            "opportunity_id",
            *alias_columns(ordinal="old_ordinal", next_ordinal="new_ordinal"),
        )
        .filter(funnel.is_open("ordinal") & (F.col("next_ordinal") != F.col("ordinal")))
        .distinct()
        .join(warehouse.deals, "opportunity_id")
        .groupBy("owner_id", "ordinal", "next_ordinal")
        .agg(
            *alias_columns(
                weight=F.count("*"), reward=F.count_if(funnel.is_won("next_ordinal"))
            )
        )
        .join(warehouse.owners, "owner_id", "left_semi")
    )
    return compute_expected_rewards(transitions, "owner_id", funnel).select(
        "owner_id",
        funnel.name_of("ordinal").alias("stage"),
        "weight",
        F.least("expected", F.lit(1.0)).alias("win_probability"),
    )


def expected_days_to_close(spark: SparkSession, source: str) -> DataFrame:
    """Compute the expected days from stage entry to close, per country, including cycles.

    The estimate is null where the country's deals can reach a cycle with no observed exit.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    transitions = (
        stays_in_open_stages(warehouse)
        .dropna(subset="next_ordinal")
        .groupBy("account_country", "ordinal", "next_ordinal")
        .agg(*alias_columns(weight=F.count("*"), reward=F.sum("days")))
    )
    columns = alias_columns(
        stage=funnel.name_of("ordinal"),
        n_stays="weight",
        expected_days=F.when(~F.col("may_never_end"), F.col("expected")),
    )
    return compute_expected_rewards(transitions, "account_country", funnel).select(
        "account_country", *columns
    )


def funnel_forecast(
    spark: SparkSession,
    source: str,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
    weeks_ahead: int = 26,
) -> DataFrame:
    """Project the deals that are open at `anchor` through the funnel, week by week.

    Transition probabilities are estimated from the week-over-week stage changes of open deals
    across the `weeks` weekly dates up to the anchor.
    """
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor, weeks)
    funnel = warehouse.funnel
    # Rows are aggregated per deal and week, so each window partition has at most `weeks` rows.
    deal_window = Window.partitionBy("opportunity_id").orderBy("week")
    weekly_stages = (
        get_stage_entries(warehouse.history, funnel)
        .filter(F.col("edit_ts") <= timestamp_literal(anchor))
        .groupBy(
            "opportunity_id", anchors.number_from(ceil_to_day("edit_ts")).alias("week")
        )
        .agg(F.max(arrival())["ordinal"].alias("ordinal"))
        .withColumn("until", F.lead("week", default=weeks).over(deal_window))
        .withColumn("then", F.lead("ordinal").over(deal_window))
        .filter(funnel.is_open("ordinal"))
    )
    self_transition = record(
        next_ordinal="ordinal",
        weight=F.col("until") - F.col("week") - 1,
        starters=F.col("then").isNull().cast("int"),
    )
    next_transition = record(next_ordinal="then", weight=F.lit(1), starters=F.lit(0))
    transitions = (
        weekly_stages.select(
            "ordinal", F.inline(F.array(self_transition, next_transition))
        )
        .dropna(subset="next_ordinal")
        .groupBy("ordinal", "next_ordinal")
        .agg(*alias_columns(weight=F.sum("weight"), starters=F.sum("starters")))
    )
    columns = alias_columns(
        week="step", stage=funnel.name_of("ordinal"), expected_deals="expected"
    )
    return project_forward(transitions, funnel, weeks_ahead).select(*columns)
