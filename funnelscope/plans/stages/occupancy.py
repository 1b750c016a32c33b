"""Deal counts per open stage over time.

A stage interval spans a contiguous range of weeks or quarters. Intervals are pre-aggregated by
range, so the result size is bounded by the calendar, and only that result is exploded by period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, total
from funnelscope.functions.dates import (
    truncate_to_day,
    fiscal_period,
    truncate_to_month,
    ceil_to_day,
)
from funnelscope.operators.periods import Anchors
from funnelscope.operators.tallies import aggregate_with_all_keys, build_key_grid
from funnelscope.plans.defaults import ANCHOR, BACKFILL_WEEKS, FISCAL_YEARS
from funnelscope.plans.scopes import stays_in_open_stages
from funnelscope.sources.warehouse import Warehouse


def open_deals_by_week(
    spark: SparkSession,
    source: str,
    *,
    anchor: date = ANCHOR,
    weeks: int = BACKFILL_WEEKS,
) -> DataFrame:
    """Compute the weekly deal count, average days in stage and expected wins per open stage."""
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor, weeks)
    funnel = warehouse.funnel
    week_range_cols = alias_columns(
        first=anchors.number_from(ceil_to_day("valid_from")),
        last=anchors.number_from(ceil_to_day("valid_to")) - 1,
    )
    weekly_counts = (
        stays_in_open_stages(warehouse)
        .groupBy("ordinal", *week_range_cols)
        .agg(
            *alias_columns(
                n=F.count("*"),
                start_days=F.sum(F.unix_date(truncate_to_day("valid_from"))),
            )
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("week", F.explode(F.sequence("first", "last")))
    )
    key_grid = build_key_grid(spark, week=range(weeks), ordinal=funnel.open)
    totals = aggregate_with_all_keys(
        key_grid, weekly_counts, n_deals=total("n"), start_days=total("start_days")
    )
    as_of = anchors.date_of("week")
    n_deals = F.col("n_deals")
    output_cols = alias_columns(
        as_of=as_of,
        stage=funnel.name_of("ordinal"),
        n_deals=n_deals,
        avg_days=F.try_divide(
            n_deals * F.unix_date(as_of) - F.col("start_days"), n_deals
        ),
        expected_wins=n_deals * funnel.probability_of("ordinal") / 100,
    )
    return totals.select(*output_cols)


def funnel_waterfall(
    spark: SparkSession, source: str, *, fiscal_years: Sequence[int] = FISCAL_YEARS
) -> DataFrame:
    """Reconcile the opening and closing deal counts of each open stage per fiscal quarter.

    The counts satisfy: closing = opening + entered - advanced - lost - other.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    quarters = [
        f"{year}Q{number}"
        for year in sorted(set(fiscal_years))
        for number in range(1, 5)
    ]
    interval_cols = alias_columns(
        began=truncate_to_month("valid_from"),
        ended=truncate_to_month("valid_to"),
        way_out=F.when(F.col("next_ordinal") > F.col("ordinal"), "advanced")
        .when(funnel.is_lost("next_ordinal"), "lost")
        .otherwise("other"),
    )
    interval_counts = (
        stays_in_open_stages(warehouse).groupBy("ordinal", *interval_cols).count()
    )
    quarter = F.col("fiscal_period")
    start_quarter = fiscal_period("began")
    end_quarter = fiscal_period("ended")

    def count_exits(exit_type: str) -> Column:
        return total(
            "count", (end_quarter == quarter) & (F.col("way_out") == exit_type)
        )

    agg_exprs = {
        "n_opening": total(
            "count",
            (start_quarter < quarter)
            & (end_quarter.isNull() | (end_quarter >= quarter)),
        ),
        "n_entered": total("count", start_quarter == quarter),
        "n_advanced": count_exits("advanced"),
        "n_lost": count_exits("lost"),
        "n_other": count_exits("other"),
        "n_closing": total(
            "count",
            (start_quarter <= quarter)
            & (end_quarter.isNull() | (end_quarter > quarter)),
        ),
    }
    key_grid = build_key_grid(spark, fiscal_period=quarters, ordinal=funnel.open)
    per_quarter = interval_counts.withColumn(
        "fiscal_period", F.explode(F.lit(quarters))
    )
    return aggregate_with_all_keys(key_grid, per_quarter, **agg_exprs).select(
        quarter, funnel.name_of("ordinal").alias("stage"), *agg_exprs
    )
