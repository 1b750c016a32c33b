"""Steps that filter and join edits and deals."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import extract
from funnelscope.operators.extract import EDIT_COLUMNS, NEW_BUSINESS
from funnelscope.operators.periods import RateWindow
from funnelscope.plans.defaults import ANCHOR
from funnelscope.sources.csv_exports import parse_export_lines
from funnelscope.sources.exports import filter_accepted
from funnelscope.sources.warehouse import Warehouse


def filter_tracked_fields(spark: SparkSession, source: str) -> DataFrame:
    """Filter the edit log to stage changes and creation events."""
    return extract.tracked_edits(Warehouse(spark, source).history)


def filter_deal_type(
    spark: SparkSession, source: str, *, deal_type: str = NEW_BUSINESS
) -> DataFrame:
    """Return the deals whose type exactly matches `deal_type`."""
    return extract.filter_by_deal_type(Warehouse(spark, source).deals, deal_type)


def filter_trailing_window(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Return edits to any field in the twelve months ending at midnight on the anchor date."""
    return Warehouse(spark, source).history_in(RateWindow.trailing(anchor))


def join_opportunities(spark: SparkSession, source: str) -> DataFrame:
    """Join each edit to its deal. Edits of deleted deals are dropped."""
    return Warehouse(spark, source).edits_with_deals()


def join_owners(spark: SparkSession, source: str) -> DataFrame:
    """Add the current owner's name to each deal. Deals without a matching owner are dropped."""
    warehouse = Warehouse(spark, source)
    return extract.with_owner(warehouse.deals, warehouse.owners)


def unfiltered_extract(
    spark: SparkSession, source: str, *, anchor: date = ANCHOR
) -> DataFrame:
    """Return the window's edits in the extract schema, before filtering by field and deal type."""
    warehouse = Warehouse(spark, source)
    window = RateWindow.trailing(anchor)
    add_owner = partial(extract.with_owner, owners=warehouse.owners)
    return extract.select_extract_columns(
        warehouse.edits_with_deals(window, deals=add_owner), window
    )


def logged_deal_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct deal IDs in the edit log, including those with no matching deal."""
    return Warehouse(spark, source).history.select("opportunity_id").distinct()


def log_with_exports(spark: SparkSession, source: str) -> DataFrame:
    """Union the edit log with the exported CSV records, filling missing columns with null."""
    warehouse = Warehouse(spark, source)
    accepted_records = filter_accepted(
        parse_export_lines(warehouse.table("export_lines"))
    )
    exported_edits = accepted_records.select(*EDIT_COLUMNS[1:], "file_name", "line_no")
    return warehouse.history.unionByName(exported_edits, allowMissingColumns=True)
