"""Parsing logic shared by the CSV and workbook exports of the edit history.

Header spelling, column order and the set of columns vary by file. Each file's header is therefore
parsed into a *layout*, which maps every known column to its index and is used to look up cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import evaluate_once, alias_columns, record
from funnelscope.functions.dates import truncate_to_day
from funnelscope.functions.parsing import column_name, parse_percent

REQUIRED_HEADERS = ("OpportunityID", "FieldEvent", "OldValue", "NewValue", "EditDate")

# Maps the export's normalized headers to the columns that hold the raw cell text.
TEXT_COLUMNS = {
    "OpportunityID": "opportunity_id",
    "FieldEvent": "field_event",
    "OldValue": "old_value",
    "NewValue": "new_value",
    "EditDate": "edit_date_text",
    "StageName": "current_stage",
    "CreatedDate": "created_date_text",
    "Name": "owner_name",
    "Probability(%)": "probability_text",
    "AccountCountry": "account_country",
    "StageChangeDate": "stage_change_date_text",
    "StageDuration": "stage_duration_text",
    "Age": "age_text",
}

RECORD_COLUMNS = (
    "opportunity_id",
    "field_event",
    "old_value",
    "new_value",
    "edit_ts",
    "current_stage",
    "created_date",
    "owner_name",
    "probability",
    "account_country",
    "stage_change_date",
)


def with_header_layout(df: DataFrame) -> DataFrame:
    """Replace the `header` string array with a `layout` struct, or null if the header is invalid."""
    names = F.col("_names")
    non_empty_names = F.filter(names, lambda name: name != "")
    has_required = F.size(F.array_except(F.lit(list(REQUIRED_HEADERS)), names)) == 0
    has_no_duplicates = F.size(F.array_distinct(non_empty_names)) == F.size(
        non_empty_names
    )
    column_indexes = {
        column: (F.array_position(names, name) - 1).cast("int")
        for name, column in TEXT_COLUMNS.items()
    }
    layout = F.when(
        has_required & has_no_duplicates, record(width=F.size(names), **column_indexes)
    )
    return (
        df.withColumn("_names", F.transform("header", lambda cell: column_name(cell)))
        .withColumn("layout", layout)
        .drop("header", "_names")
    )


def parse_and_validate_rows(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    get_cell_text: Callable[[Column], Column],
    timestamp_parser: Callable[[str], Column],
    format_error: Column,
) -> DataFrame:
    """Extract and parse the known columns, and add a rejection `reason` (null for valid rows).

    `get_cell_text` reads the cell at an index, and `timestamp_parser` parses a text column.
    `format_error` is a format-specific reason that takes precedence over a missing ID or bad date.
    """
    text_columns = {
        column: get_cell_text(F.col("layout")[column])
        for column in TEXT_COLUMNS.values()
    }
    no_id = F.when(F.col("opportunity_id").isNull(), "no_id")
    bad_date = F.when(F.col("edit_ts").isNull(), "bad_date")
    parsed_columns = alias_columns(
        created_date=truncate_to_day(timestamp_parser("created_date_text")),
        stage_change_date=truncate_to_day(timestamp_parser("stage_change_date_text")),
        probability=parse_percent("probability_text"),
        reason=F.coalesce(format_error, no_id, bad_date),
    )
    return (
        df.withColumns(text_columns)
        .select("*", evaluate_once(edit_ts=timestamp_parser("edit_date_text")))
        .select(*passthrough_columns, *text_columns, "edit_ts", *parsed_columns)
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNull())


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull())
