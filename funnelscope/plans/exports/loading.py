"""Jobs that ingest exported files into tables.

`csv_folder`, `workbook_folder` and `partner_report` are the input paths. Each defaults to the
corresponding archive table in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import truncate_to_day
from funnelscope.operators.cleaning import clean_history, drop_incomplete_rows
from funnelscope.operators.partners import exclude_partner_deals
from funnelscope.plans.exports import inputs
from funnelscope.plans.history.tables import CLEAN_CSV_DIR
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.files import write_clean_csv, write_counts, write_table
from funnelscope.sources.csv_exports import parse_export_lines
from funnelscope.sources.exports import RECORD_COLUMNS, filter_accepted
from funnelscope.sources.warehouse import Warehouse
from funnelscope.sources.workbooks import parse_workbooks


def scan_history_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load CSV exports into one typed table, handling header drift and mixed date formats."""
    target = resolve_output_dir(spark, target)
    lines = inputs.export_lines(Warehouse(spark, source), csv_folder)
    records = inputs.load_export_lines(lines, target)
    history = records.select("file_name", "line_no", *RECORD_COLUMNS)
    return write_table(history, f"{target}/csv_history")


def scan_workbooks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Load the first sheet of each workbook into one typed table, tagged with file and sheet."""
    target = resolve_output_dir(spark, target)
    files = inputs.get_workbook_files(Warehouse(spark, source), workbook_folder)
    records = inputs.load_workbooks(files, target)
    history = records.select("file_name", "sheet_name", "row_no", *RECORD_COLUMNS)
    return write_table(history, f"{target}/workbook_history")


def scan_partner_ids(
    spark: SparkSession, source: str, *, partner_report: str | None = None
) -> DataFrame:
    """List the partner deals, excluding the report's footer and incomplete rows."""
    report = drop_incomplete_rows(
        inputs.partner_rows(Warehouse(spark, source), partner_report)
    )
    return report.groupBy("opportunity_id").agg(
        F.count_distinct("partner").alias("n_partners")
    )


def clean_workbook_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    workbook_folder: str | None = None,
    partner_report: str | None = None,
) -> DataFrame:
    """Clean the history workbooks, exclude partner deals, and write the result as CSV.

    `workbook_cleaning_report` records how many values were scrubbed, filled in and renamed.
    """
    warehouse = Warehouse(spark, source)
    target = resolve_output_dir(spark, target)
    records = inputs.load_workbooks(
        inputs.get_workbook_files(warehouse, workbook_folder), target
    )
    partner_deals = inputs.partner_rows(warehouse, partner_report)
    non_partner_edits = exclude_partner_deals(records, partner_deals, edit_id="row_no")
    metrics = Observation()
    cleaned = clean_history(
        non_partner_edits, warehouse.funnel, warehouse.noise_values, metrics
    )
    output = write_clean_csv(cleaned, f"{target}/{CLEAN_CSV_DIR}")
    write_counts(spark, metrics.get, f"{target}/workbook_cleaning_report")
    return output


def consolidate_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    csv_folder: str | None = None,
    workbook_folder: str | None = None,
) -> DataFrame:
    """Merge overlapping CSV and workbook exports and write one deduplicated history table.

    Timestamp precision varies between files, so the deduplication key uses the edit date.
    """
    warehouse = Warehouse(spark, source)
    csv_rows = parse_export_lines(inputs.export_lines(warehouse, csv_folder))
    workbook_rows = parse_workbooks(
        inputs.get_workbook_files(warehouse, workbook_folder)
    )
    dedup_key = ["opportunity_id", "edit_date", "field_event", "old_value", "new_value"]
    merged = (
        filter_accepted(csv_rows.unionByName(workbook_rows, allowMissingColumns=True))
        .withColumn("edit_date", truncate_to_day("edit_ts"))
        .groupBy(*dedup_key, "file_name")
        .count()
        .groupBy(*dedup_key)
        .agg(
            *alias_columns(
                n_copies=F.sum("count"),
                n_files=F.count("*"),
                first_file=F.min("file_name"),
            )
        )
    )
    return write_table(
        merged, f"{resolve_output_dir(spark, target)}/consolidated_history"
    )
