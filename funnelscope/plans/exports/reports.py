"""Reports computed directly from exported files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.operators.cleaning import clean_values, drop_staff_edits
from funnelscope.operators.dwell import get_last_edits_before, with_days_in_stage
from funnelscope.operators.losses import (
    loss_aggregates,
    filter_by_fiscal_years,
    get_reported_losses,
)
from funnelscope.operators.periods import FiscalYears, RateWindow
from funnelscope.operators.tallies import number_by_period
from funnelscope.plans.defaults import FISCAL_YEARS, RANGE_REPORT_DAY
from funnelscope.plans.exports import inputs
from funnelscope.plans.exports.loading import clean_workbook_exports
from funnelscope.plans.history.tables import CLEAN_CSV_DIR
from funnelscope.plans.rates.ranges import rate_table_from_csv
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import write_csv
from funnelscope.sinks.markers import MarkerStore
from funnelscope.sources.csv_exports import parse_export_lines
from funnelscope.sources.exports import filter_accepted
from funnelscope.sources.warehouse import Warehouse

_NON_NULL_COUNT_COLUMNS = {
    "n_field_event": "field_event",
    "n_stage_name": "current_stage",
    "n_created_date": "created_date_text",
    "n_owner_name": "owner_name",
    "n_probability": "probability_text",
    "n_account_country": "account_country",
    "n_stage_change_date": "stage_change_date_text",
    "n_stage_duration": "stage_duration_text",
    "n_age": "age_text",
}


def workbook_rate_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    workbook_folder: str | None = None,
    partner_report: str | None = None,
    from_months_ago: int = 9,
    to_months_ago: int = 1,
    today: date = RANGE_REPORT_DAY,
) -> DataFrame:
    """Build the clean CSV and a month range's rate table from workbooks and the partner report.

    A run interrupted after the cleaning step resumes from the completed CSV. Once a report has
    completed, the next run starts from scratch and so picks up new workbooks.
    """
    RateWindow.months_ago(
        today, from_months_ago, to_months_ago
    )  # Fail fast on invalid offsets.
    target = resolve_output_dir(spark, target)
    # The markers are stored in the CSV directory, so overwriting it also clears them.
    progress = MarkerStore(spark, f"{target}/{CLEAN_CSV_DIR}/_progress")
    if progress.names() != ["cleaned"]:
        clean_workbook_exports(
            spark,
            source,
            target,
            workbook_folder=workbook_folder,
            partner_report=partner_report,
        )
        progress.add("cleaned")
    rates = rate_table_from_csv(
        spark,
        source,
        clean_csv=f"{target}/{CLEAN_CSV_DIR}",
        from_months_ago=from_months_ago,
        to_months_ago=to_months_ago,
        today=today,
    )
    report = write_csv(rates, f"{target}/rate_table")
    progress.add("reported")
    return report


def loss_analysis_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    csv_folder: str | None = None,
    fiscal_years: Sequence[int] = FISCAL_YEARS,
    narrow: bool = False,
) -> DataFrame:
    """Report at which stage, and after how many days, deals are lost or pushed back.

    Writes two sorted CSV reports, by fiscal year and by quarter, and returns their union with a
    `period` such as `2016` or `2016Q1`. Exports have no edit id, so duplicate records are all
    counted. `narrow` counts only transitions from a funnel stage to a lost stage.
    """
    warehouse, target = Warehouse(spark, source), resolve_output_dir(spark, target)
    order_cols = ["edit_ts", "file_name", "line_no"]
    transition_cols = ["old_value", "new_value"]
    required_cols = ["opportunity_id", "edit_ts", "field_event", *transition_cols]
    records = inputs.load_export_lines(
        inputs.export_lines(warehouse, csv_folder), target, required_cols
    )
    edits = drop_staff_edits(records).select(
        "opportunity_id", *order_cols, *transition_cols
    )
    years = FiscalYears(fiscal_years)
    prior_edits = get_last_edits_before(edits, years)
    edits_with_days = with_days_in_stage(
        edits.filter(years.hold("edit_ts")), order_cols, carried_in=prior_edits
    )
    cleaned = clean_values(edits_with_days, warehouse.funnel, warehouse.noise_values)
    losses = get_reported_losses(cleaned, warehouse.funnel, fiscal_years, narrow)
    losses_by_quarter = losses.groupBy("fiscal_year", "fiscal_period", *transition_cols)
    quarterly_totals = materialize(losses_by_quarter.agg(*loss_aggregates()))

    def write_report(period_col: str, name: str) -> DataFrame:
        totals = quarterly_totals.groupBy(
            F.col(period_col).cast("string").alias("period"), *transition_cols
        ).agg(
            *alias_columns(n_events=F.sum("n_events"), total_days=F.sum("total_days"))
        )
        return write_csv(
            totals, f"{target}/{name}", order_by=["period", *transition_cols]
        )

    yearly_report = write_report("fiscal_year", "losses_by_year")
    return yearly_report.unionByName(write_report("fiscal_period", "losses_by_quarter"))


def column_completeness_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    csv_folder: str | None = None,
    fiscal_years: Sequence[int] = FISCAL_YEARS,
) -> DataFrame:
    """Count non-null values per column in the exported edits, by fiscal quarter and exited stage."""
    warehouse = Warehouse(spark, source)
    records = filter_accepted(
        parse_export_lines(inputs.export_lines(warehouse, csv_folder))
    )
    cleaned = clean_values(
        drop_staff_edits(records), warehouse.funnel, warehouse.noise_values
    )
    non_null_counts = {
        name: F.count(column) for name, column in _NON_NULL_COUNT_COLUMNS.items()
    }
    counts = materialize(
        filter_by_fiscal_years(cleaned, fiscal_years)
        .groupBy("fiscal_period", "old_value")
        .agg(*alias_columns(n_events=F.count("*"), **non_null_counts))
    )
    report = number_by_period(counts, "fiscal_period", ["old_value"])
    return write_csv(
        report, f"{resolve_output_dir(spark, target)}/column_completeness", ["position"]
    )
