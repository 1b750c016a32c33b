"""Snapshot rate breakdowns: by segment, by channel, with skipped stages filled, and by lag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, total
from funnelscope.functions.dates import days_between
from funnelscope.functions.numbers import safe_ratio
from funnelscope.operators import cohorts
from funnelscope.operators.cohorts import (
    RATE_COLUMNS,
    member_count_aggregates,
    with_conversion_rate,
)
from funnelscope.operators.extract import with_owner
from funnelscope.operators.moves import fill_skipped_stages
from funnelscope.operators.partners import get_partner_deal_ids
from funnelscope.operators.periods import RateWindow
from funnelscope.operators.tallies import aggregate_with_all_keys, build_key_grid
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.scopes import (
    reported_deals,
    get_snapshot_members,
    get_tracked_moves,
    window_members,
)
from funnelscope.sources.warehouse import Warehouse


def rates_by_segment(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Compute stage rates of owned deals by type and country, with subtotals and a grand total.

    `level` distinguishes the nulls in subtotal rows from a missing deal type or country.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    segment_keys = ["deal_type", "account_country"]
    members = window_members(warehouse, RateWindow.trailing(anchor))
    members = members.join(
        with_owner(warehouse.deals, warehouse.owners), "opportunity_id"
    )
    grouping_sets = {
        "both": segment_keys,
        "type": segment_keys[:1],
        "country": segment_keys[1:],
        "all": [],
    }
    level = F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int"))
    counts = (
        cohorts.compute_rates_by_group(members, funnel, segment_keys)
        .groupingSets(
            [["ordinal", *keys] for keys in grouping_sets.values()],
            "ordinal",
            *segment_keys,
        )
        .agg(
            *alias_columns(
                level=level,
                numerator=F.sum("numerator"),
                denominator=F.sum("denominator"),
            )
        )
    )
    return with_conversion_rate(counts, funnel).select(
        "level", *segment_keys, "stage", *RATE_COLUMNS
    )


def rates_partner_vs_direct(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Compute stage rates separately for partner and direct deals."""
    warehouse = Warehouse(spark, source)
    partner_deals = get_partner_deal_ids(warehouse.table("partner_report"))
    members = (
        get_snapshot_members(warehouse, anchor)
        .join(
            partner_deals.withColumn("channel", F.lit("partner")),
            "opportunity_id",
            "left",
        )
        .fillna({"channel": "direct"})
    )
    keys = build_key_grid(
        spark, channel=["partner", "direct"], ordinal=warehouse.funnel.rated
    )
    counts = aggregate_with_all_keys(keys, members, **member_count_aggregates())
    return with_conversion_rate(counts, warehouse.funnel).select(
        "channel", "stage", *RATE_COLUMNS
    )


def rates_with_skips_filled(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Compare the snapshot rates with and without imputing the stages that deals skipped.

    The filled cohorts are a superset of the logged ones, so both are counted in one pass.
    """
    warehouse = Warehouse(spark, source)
    window = RateWindow.trailing(anchor)
    is_logged = F.col("step") == 0
    in_cohort_window = window.admits("edit_ts")
    members = cohorts.build_cohort_members(
        fill_skipped_stages(get_tracked_moves(warehouse, window)),
        warehouse.funnel,
        window,
        logged_touch_ts=lambda stage: is_logged
        & in_cohort_window
        & cohorts.touches_stage(stage),
        logged_advance_ts=lambda stage: is_logged & cohorts.advances(stage),
    )
    in_logged_cohort = F.col("logged_touch_ts").isNotNull()
    rates = cohorts.compute_stage_rates(
        members.join(reported_deals(warehouse), "opportunity_id"),
        warehouse.funnel,
        logged_numerator=F.count(F.when(in_logged_cohort, F.col("logged_advance_ts"))),
        logged_denominator=F.count("logged_touch_ts"),
    )
    metrics = alias_columns(
        conversion_rate=safe_ratio("logged_numerator", "logged_denominator"),
        numerator="logged_numerator",
        denominator="logged_denominator",
        filled_rate="conversion_rate",
        filled_numerator="numerator",
        filled_denominator="denominator",
    )
    return rates.select("stage", *metrics)


def rate_maturity_curve(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Compute the snapshot's cumulative rates at weekly lags after the cohort end date."""
    warehouse = Warehouse(spark, source)
    window = RateWindow.trailing(anchor)
    lags = list(range(0, (anchor - window.cohort_end).days + 1, 7))
    conversion_lag = days_between(F.lit(window.cohort_end), "converted_ts")
    counts_by_lag = (
        get_snapshot_members(warehouse, anchor)
        .groupBy("ordinal", conversion_lag.alias("days_needed"))
        .count()
        .withColumn("lag_days", F.explode(F.lit(lags)))
    )
    counts = aggregate_with_all_keys(
        build_key_grid(spark, ordinal=warehouse.funnel.rated, lag_days=lags),
        counts_by_lag,
        numerator=total("count", where=F.col("days_needed") <= F.col("lag_days")),
        denominator=total("count"),
    )
    return with_conversion_rate(counts, warehouse.funnel).select(
        "stage", "lag_days", *RATE_COLUMNS
    )
