"""Stage rates over custom date ranges, for deals of any type and owner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.operators import cohorts
from funnelscope.operators.cohorts import RATE_COLUMNS
from funnelscope.operators.losses import BACKWARD_TRANSITIONS
from funnelscope.operators.moves import with_stage_ordinals
from funnelscope.operators.periods import RateWindow
from funnelscope.operators.tallies import aggregate_with_all_keys, build_key_grid
from funnelscope.plans.defaults import (
    RANGE_COHORT_END,
    RANGE_CONVERSION_END,
    RANGE_REPORT_DAY,
    RANGE_START,
)
from funnelscope.plans.history.tables import CLEAN_CSV_DIR, export_clean_history
from funnelscope.plans.scopes import window_members
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.files import write_csv, write_table
from funnelscope.sources.csv_files import read_clean_csv
from funnelscope.sources.warehouse import Warehouse


def rate_table_from_csv(
    spark: SparkSession,
    source: str,
    *,
    clean_csv: str,
    from_months_ago: int,
    to_months_ago: int,
    today: date,
    stage: str | None = None,
) -> DataFrame:
    """Compute stage rates between two "months ago" offsets from a cleaned history CSV.

    A month is 30 days. `clean_csv` is a file or directory written by a cleaning job, and `stage`
    filters the result to one stage. Only the funnel configuration is read from `source`.
    """
    window = RateWindow.months_ago(today, from_months_ago, to_months_ago)
    funnel = Warehouse(spark, source).funnel
    moves = with_stage_ordinals(read_clean_csv(spark, clean_csv), funnel)
    rates = cohorts.compute_stage_rates(
        cohorts.build_cohort_members(moves, funnel, window), funnel
    )
    if stage is not None:
        rates = rates.filter(F.col("ordinal") == funnel.stage(stage).ordinal)
    date_columns = alias_columns(
        from_date=F.lit(window.start), to_date=F.lit(window.end.date())
    )
    return rates.select("stage", *RATE_COLUMNS, *date_columns)


def rate_table_for_range(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    from_months_ago: int = 9,
    to_months_ago: int = 1,
    today: date = RANGE_REPORT_DAY,
    stage: str | None = None,
) -> DataFrame:
    """Export the warehouse's cleaned history as CSV and run `rate_table_from_csv` on it."""
    RateWindow.months_ago(
        today, from_months_ago, to_months_ago
    )  # Fail fast on invalid offsets.
    target = resolve_output_dir(spark, target)
    export_clean_history(spark, source, target)
    return rate_table_from_csv(
        spark,
        source,
        clean_csv=f"{target}/{CLEAN_CSV_DIR}",
        from_months_ago=from_months_ago,
        to_months_ago=to_months_ago,
        today=today,
        stage=stage,
    )


def stage_conversion_rate(
    spark: SparkSession,
    source: str,
    *,
    start: date = RANGE_START,
    cohort_end: date = RANGE_COHORT_END,
    conversion_end: date = RANGE_CONVERSION_END,
) -> DataFrame:
    """Compute stage rates for the given start, cohort end and conversion end, as whole days.

    `n_entered` and `n_left` count the deals that qualified for the cohort by entering and by
    leaving the stage, respectively.
    """
    warehouse = Warehouse(spark, source)
    window = RateWindow.whole_days(start, cohort_end, conversion_end)
    in_cohort_window = window.admits("edit_ts")
    members = window_members(
        warehouse,
        window,
        entered_ts=lambda stage: in_cohort_window & cohorts.enters_stage(stage),
        left_ts=lambda stage: in_cohort_window & cohorts.leaves(stage),
    )
    rates = cohorts.compute_stage_rates(
        members,
        warehouse.funnel,
        n_entered=F.count("entered_ts"),
        n_left=F.count("left_ts"),
    )
    return rates.select("stage", "n_entered", "n_left", *RATE_COLUMNS)


def cohort_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    start: date = RANGE_START,
    cohort_end: date = RANGE_COHORT_END,
    conversion_end: date = RANGE_CONVERSION_END,
) -> DataFrame:
    """Classify each deal in the `stage_conversion_rate` cohorts and write direct win rates.

    A deal's outcome is the first of `won`, `advanced`, `lost` and `other` that matches any of its
    exits from the stage. `outcome_ts` is the time of the earliest matching exit. Deals with no
    exit are `waiting`.
    """
    warehouse = Warehouse(spark, source)
    target = resolve_output_dir(spark, target)
    funnel = warehouse.funnel

    def is_lost(stage: int) -> Column:
        lost = funnel.is_lost("new_ordinal")
        for old, new in BACKWARD_TRANSITIONS:
            lost |= (funnel.name_of("old_ordinal") == old) & (
                funnel.name_of("new_ordinal") == new
            )
        return cohorts.leaves(stage) & lost

    exit_predicates = {
        "won": lambda stage: cohorts.leaves(stage) & cohorts.enters_stage(funnel.won),
        "advanced": cohorts.advances,
        "lost": is_lost,
        "other": cohorts.leaves,
    }
    window = RateWindow.whole_days(start, cohort_end, conversion_end)
    outcome_labels = [F.when(F.col(name).isNotNull(), name) for name in exit_predicates]
    classified = window_members(warehouse, window, **exit_predicates).select(
        funnel.name_of("ordinal").alias("stage"),
        "opportunity_id",
        *alias_columns(
            outcome=F.coalesce(*outcome_labels, F.lit("waiting")),
            outcome_ts=F.coalesce(*exit_predicates),
        ),
    )
    outcomes = write_table(classified, f"{target}/cohort_outcomes")

    counts = aggregate_with_all_keys(
        build_key_grid(spark, ordinal=funnel.rated),
        outcomes.withColumn("ordinal", funnel.ordinal_of("stage")),
        numerator=F.count_if(F.col("outcome") == "won"),
        denominator=F.count("outcome"),
    )
    rates = (
        cohorts.with_conversion_rate(counts, funnel)
        .orderBy("ordinal")
        .select("stage", *RATE_COLUMNS)
    )
    write_csv(
        rates.withColumnRenamed("conversion_rate", "win_rate"),
        f"{target}/direct_win_rates",
    )
    return outcomes
