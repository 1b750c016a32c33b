"""Data quality checks on exported files: rejected records, header drift and missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, null_if_empty
from funnelscope.functions.dates import truncate_to_day
from funnelscope.functions.parsing import column_name
from funnelscope.operators.extract import STAGE_FIELD, filter_by_field, join_deals
from funnelscope.plans.exports import inputs
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import write_table
from funnelscope.sources.csv_exports import headers, parse_export_lines
from funnelscope.sources.exports import filter_accepted, filter_rejected
from funnelscope.sources.warehouse import Warehouse
from funnelscope.sources.workbooks import OK, parse_workbooks


def export_rejects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Quarantine every exported line that cannot be loaded, with the first reason that applies.

    The reasons are `bad_header`, `blank`, `malformed`, `no_id` and `bad_date`.
    """
    parsed = parse_export_lines(
        inputs.export_lines(Warehouse(spark, source), csv_folder)
    )
    rejected = filter_rejected(parsed).select(*inputs.REJECTED_LINE_COLUMNS)
    return write_table(rejected, f"{resolve_output_dir(spark, target)}/rejected_lines")


def normalize_headers(
    spark: SparkSession, source: str, *, csv_folder: str | None = None
) -> DataFrame:
    """List each raw header in the CSV exports with its normalized column name and position range.

    `n_clashes` counts the files in which another header cell normalizes to the same column name.
    """
    file_headers = headers(inputs.export_lines(Warehouse(spark, source), csv_folder))
    cells = file_headers.select(
        "*", F.posexplode("header").alias("place", "raw_header")
    )
    normalized_name = column_name("raw_header")
    position = F.col("place") + 1
    is_first_occurrence = F.array_position("header", F.col("raw_header")) == position
    matching_cells = F.filter(
        "header", lambda cell: (cell != "") & (column_name(cell) == normalized_name)
    )
    measures = alias_columns(
        n_files=F.count_if(is_first_occurrence),
        min_position=F.min(position),
        max_position=F.max(position),
        n_clashes=F.count_if(is_first_occurrence & (F.size(matching_cells) > 1)),
    )
    non_empty_cells = cells.filter(F.col("raw_header") != "")
    return non_empty_cells.groupBy(
        "raw_header", normalized_name.alias("column_name")
    ).agg(*measures)


def workbook_sheet_audit(
    spark: SparkSession, source: str, *, workbook_folder: str | None = None
) -> DataFrame:
    """Report each workbook's sheets, load status, and total and usable row counts."""
    parsed = parse_workbooks(
        inputs.get_workbook_files(Warehouse(spark, source), workbook_folder)
    )
    sheet_cols = alias_columns(
        n_sheets=F.array_size("sheet_names"),
        sheet_names=F.array_join("sheet_names", "/"),
    )
    is_ok = F.col("status") == OK
    row_counts = alias_columns(
        n_rows=F.when(is_ok, F.count("row_no")),
        n_usable=F.when(is_ok, F.count_if(F.col("reason").isNull())),
    )
    return parsed.groupBy("file_name", "status", "n_bytes", *sheet_cols).agg(
        *row_counts
    )


def reconcile_exports(
    spark: SparkSession, source: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Find stage edits that appear only in the CSV exports or only in the database.

    Exports cover a subset of deals up to some date, so a database edit counts as missing only if
    its deal has an exported edit on the same day or later.
    """
    warehouse = Warehouse(spark, source)
    edit_key = alias_columns(
        opportunity_id="opportunity_id",
        edit_date=truncate_to_day("edit_ts"),
        old_value=null_if_empty("old_value"),
        new_value=null_if_empty("new_value"),
    )
    records = filter_accepted(
        parse_export_lines(inputs.export_lines(warehouse, csv_folder))
    )
    export_edits = materialize(filter_by_field(records, STAGE_FIELD).select(*edit_key))
    coverage = export_edits.groupBy("opportunity_id").agg(
        F.max("edit_date").alias("covered_until")
    )
    stage_edits = filter_by_field(warehouse.history, STAGE_FIELD)
    database_edits = (
        join_deals(stage_edits, coverage, sample=warehouse.history_sample())
        .filter(truncate_to_day("edit_ts") <= F.col("covered_until"))
        .select(*edit_key)
    )
    mismatch_side = F.when(F.every("in_export"), "export_only").when(
        ~F.some("in_export"), "database_only"
    )
    return (
        export_edits.withColumn("in_export", F.lit(True))
        .unionByName(database_edits.withColumn("in_export", F.lit(False)))
        .groupBy(*export_edits.columns)
        .agg(mismatch_side.alias("side"))
        .dropna(subset="side")
    )
