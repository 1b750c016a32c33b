"""Tables and exports derived from the edit log for analysts and downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import truncate_to_day, days_between
from funnelscope.operators import cleaning, extract, moves, partners
from funnelscope.operators.extract import EDIT_COLUMNS
from funnelscope.operators.losses import with_fiscal_calendar
from funnelscope.operators.periods import RateWindow
from funnelscope.operators.timeline import EDIT_ORDER
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.scopes import distinct_history, timed_history
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.files import (
    write_clean_csv,
    write_csv,
    write_counts,
    write_table,
)
from funnelscope.sources.schemas import SCHEMAS
from funnelscope.sources.warehouse import Warehouse

CLEAN_CSV_DIR = "clean_history_csv"


def extract_history(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Return a snapshot's raw extract: one year of tracked edits joined to their deal and owner."""
    warehouse = Warehouse(spark, source)
    window = RateWindow.trailing(anchor)

    def filter_and_join_owners(deals: DataFrame) -> DataFrame:
        return extract.with_owner(extract.filter_by_deal_type(deals), warehouse.owners)

    joined = warehouse.edits_with_deals(
        window, extract.tracked_edits, filter_and_join_owners
    )
    return extract.select_extract_columns(joined, window)


def clean_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the full edit log and write it as a table, along with its `cleaning_report`.

    No rows are dropped.
    """
    return _store_clean_history(
        Warehouse(spark, source), resolve_output_dir(spark, target)
    )[0]


def cleaning_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run `clean_history` and return the counts of scrubbed, filled and renamed values.

    The metrics are collected during the table write. A spike between runs indicates a change in
    the CRM data or the noise list.
    """
    return _store_clean_history(
        Warehouse(spark, source), resolve_output_dir(spark, target)
    )[1]


def _store_clean_history(
    warehouse: Warehouse, target: str
) -> tuple[DataFrame, DataFrame]:
    metrics = Observation()
    noise_values = warehouse.noise_values
    clean_df = cleaning.clean_history(
        warehouse.history, warehouse.funnel, noise_values, metrics
    )
    output_df = clean_df.select(
        "event_seq",
        "opportunity_id",
        "edit_ts",
        "field_event",
        "event",
        "old_value",
        "new_value",
        "modified_date",
        "edit_year",
        "edit_month",
    )
    table = write_table(output_df, f"{target}/clean_history")
    return table, write_counts(
        warehouse.spark, metrics.get, f"{target}/cleaning_report"
    )


def export_clean_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the cleaned tracked edits as CSV in the range report's input schema.

    Each row includes the deal's current stage, creation date and owner name, where available.
    """
    warehouse = Warehouse(spark, source)
    edits = warehouse.edits_with_deals(
        edits=extract.tracked_edits,
        deals=lambda deals: extract.with_owner(deals, warehouse.owners, "left"),
        how="left",
    )
    clean_df = _clean_and_join_deals(edits, warehouse)
    return write_clean_csv(
        clean_df, f"{resolve_output_dir(spark, target)}/{CLEAN_CSV_DIR}"
    )


def export_clean_extract(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
) -> DataFrame:
    """Export a snapshot's cleaned extract as CSV input for the range report."""
    edits = extract_history(spark, source, anchor=anchor)
    output_df = _clean_and_join_deals(edits, Warehouse(spark, source)).select(
        *(name for name in SCHEMAS["clean_csv"] if name not in ("file_name", "row_no")),
        "start_date",
        "end_date",
    )
    return write_csv(
        output_df, f"{resolve_output_dir(spark, target)}/clean_extract_csv"
    )


def wide_clean_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each cleaned event with its time in stage, win probability, fiscal period and country.

    This is the analysts' base table, partitioned by fiscal year.
    """
    wide_df = compute_wide_history(Warehouse(spark, source))
    return write_table(
        wide_df,
        f"{resolve_output_dir(spark, target)}/wide_clean_history",
        ["fiscal_year"],
    )


def compute_wide_history(
    warehouse: Warehouse, fiscal_years: Sequence[int] | None = None
) -> DataFrame:
    """Compute the rows of `wide_clean_history`, optionally limited to the given fiscal years."""
    funnel = warehouse.funnel
    return with_fiscal_calendar(
        timed_history(warehouse, fiscal_years, with_deals=True)
    ).select(
        "event_seq",
        "opportunity_id",
        "edit_ts",
        "old_value",
        "new_value",
        "days_in_stage",
        funnel.probability_of(funnel.ordinal_of("new_value")).alias("probability"),
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_period",
        "account_country",
        days_between("created_ts", "edit_ts").alias("age_days"),
    )


def exclude_partner_deals(spark: SparkSession, source: str) -> DataFrame:
    """Return the edit history of direct deals only."""
    warehouse = Warehouse(spark, source)
    edits = warehouse.history.select(*EDIT_COLUMNS)
    return partners.exclude_partner_deals(edits, warehouse.table("partner_report"))


def expand_skipped_stages(
    spark: SparkSession, source: str, *, keep_skips: bool = True, dated: bool = True
) -> DataFrame:
    """Add synthetic rows to the clean history for the adjacent-stage moves that deals skipped.

    Synthetic rows inherit the original move's timestamp, so date filters treat them the same way.
    If `dated` is false, their timestamp is null and no date filter matches them.
    """
    warehouse = Warehouse(spark, source)
    deduped_df = distinct_history(
        warehouse,
        _select_tracked_edits,
        lambda deals: deals.select("opportunity_id", "account_country"),
    )
    clean_df = cleaning.clean_history(
        deduped_df, warehouse.funnel, warehouse.noise_values
    )
    expanded_df = moves.expand_skipped_stages(
        clean_df,
        warehouse.funnel,
        keep_skips=keep_skips,
        leave_null=[] if dated else ["edit_ts"],
    )
    return expanded_df.select(
        "event_seq",
        "step",
        "opportunity_id",
        "edit_ts",
        "event",
        "field_event",
        "old_value",
        "new_value",
        "days_in_stage",
        "account_country",
    )


def first_event_per_deal(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's first tracked edit and tracked edit count, to show how deals enter the log."""
    first_edit = F.min(F.struct(*EDIT_ORDER, "field_event", "old_value", "new_value"))
    return (
        distinct_history(Warehouse(spark, source), _select_tracked_edits)
        .groupBy("opportunity_id")
        .agg(*alias_columns(first=first_edit, n_events=F.count("*")))
        .select("opportunity_id", "first.*", "n_events")
        .select("opportunity_id", "event_seq", *EDIT_COLUMNS[2:], "n_events")
    )


def _select_tracked_edits(log: DataFrame) -> DataFrame:
    return extract.tracked_edits(log).select(*EDIT_COLUMNS)


def _clean_and_join_deals(edits: DataFrame, warehouse: Warehouse) -> DataFrame:
    clean_df = cleaning.clean_history(edits, warehouse.funnel, warehouse.noise_values)
    return clean_df.withColumn("created_date", truncate_to_day("created_ts"))
