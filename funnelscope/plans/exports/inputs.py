"""Inputs for the file-based jobs, read from a given path or else from the warehouse archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelscope.session import materialize
from funnelscope.sinks.files import write_table
from funnelscope.sources.csv_exports import parse_export_lines, read_export_lines
from funnelscope.sources.csv_files import read_partner_report
from funnelscope.sources.exports import filter_accepted, filter_rejected
from funnelscope.sources.warehouse import Warehouse
from funnelscope.sources.workbooks import parse_workbooks, read_workbooks

REJECTED_LINE_COLUMNS = ("file_name", "line_no", "reason", "line")
REJECTED_SHEET_ROW_COLUMNS = (
    "file_name",
    "row_no",
    "reason",
    "error",
    "opportunity_id",
    "edit_date_text",
)


def export_lines(warehouse: Warehouse, folder: str | None) -> DataFrame:
    return (
        read_export_lines(warehouse.spark, folder)
        if folder
        else warehouse.table("export_lines")
    )


def get_workbook_files(warehouse: Warehouse, folder: str | None) -> DataFrame:
    return (
        read_workbooks(warehouse.spark, folder)
        if folder
        else warehouse.table("workbooks")
    )


def partner_rows(warehouse: Warehouse, path: str | None) -> DataFrame:
    return (
        read_partner_report(warehouse.spark, path)
        if path
        else warehouse.table("partner_report")
    )


def load_export_lines(
    lines: DataFrame, target: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid records from CSV exports and quarantine rejected lines under `target`.

    If `columns` is given, other fields are neither parsed nor materialized.
    """
    parsed = parse_export_lines(lines)
    parsed = materialize(
        parsed.select(*REJECTED_LINE_COLUMNS, *columns) if columns else parsed
    )
    write_table(
        filter_rejected(parsed).select(*REJECTED_LINE_COLUMNS),
        f"{target}/rejected_lines",
    )
    return filter_accepted(parsed)


def load_workbooks(files: DataFrame, target: str) -> DataFrame:
    """Return the valid workbook rows and quarantine rejected rows and files under `target`."""
    parsed = materialize(parse_workbooks(files))
    write_table(
        filter_rejected(parsed).select(*REJECTED_SHEET_ROW_COLUMNS),
        f"{target}/rejected_sheet_rows",
    )
    return filter_accepted(parsed)
