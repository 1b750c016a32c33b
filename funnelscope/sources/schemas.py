"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

SCHEMAS: dict[str, dict[str, str]] = {
    "field_history": {
        "event_seq": "bigint",
        "opportunity_id": "string",
        "edit_ts": "timestamp_ntz",
        "field_event": "string",
        "old_value": "string",
        "new_value": "string",
        "loaded_ts": "timestamp_ntz",
    },
    "opportunities": {
        "opportunity_id": "string",
        "opp_name": "string",
        "owner_id": "string",
        "deal_type": "string",
        "current_stage": "string",
        "created_ts": "timestamp_ntz",
        "last_modified_ts": "timestamp_ntz",
        "account_country": "string",
    },
    "owners": {"owner_id": "string", "owner_name": "string"},
    "funnel_stages": {
        "stage": "string",
        "ordinal": "int",
        "status": "string",
        "probability": "int",
        "to_stage": "string",
        "former_name": "string",
    },
    "noise_values": {"noise_value": "string"},
    "partner_report": {
        "opportunity_id": "string",
        "opportunity_name": "string",
        "partner": "string",
        "partner_role": "string",
        "account_name": "string",
        "billing_country": "string",
        "created_date": "string",
    },
    "export_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "workbooks": {"file_name": "string", "content": "binary"},
    "clean_csv": {
        "file_name": "string",
        "row_no": "bigint",
        "opportunity_id": "string",
        "event": "string",
        "field_event": "string",
        "old_value": "string",
        "new_value": "string",
        "current_stage": "string",
        "created_date": "date",
        "modified_date": "date",
        "edit_year": "int",
        "edit_month": "int",
        "owner_name": "string",
    },
    "published_rates": {
        "record_id": "string",
        "owner_id": "string",
        "from_date": "date",
        "to_date": "date",
        "report_date": "date",
        "from_stage": "string",
        "to_stage": "string",
        "conversion_rate": "double",
        "numerator": "bigint",
        "denominator": "bigint",
    },
    "write_results": {
        "attempt_id": "bigint",
        "record_id": "string",
        "operation": "string",
        "attempt_ts": "timestamp_ntz",
        "response": "string",
    },
}


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def get_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    present = set(actual)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns, raising `SchemaError` if any is missing.

    Applying the schema on read alone would fill a missing column with nulls and silently produce
    zero rates.
    """
    schema = SCHEMAS[table]
    require_columns(df.columns, schema, table)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
