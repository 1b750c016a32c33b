"""Readers for CSV files with a known schema: this library's output and the partner report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelscope.operators.cleaning import normalize_headers
from funnelscope.sources.schemas import SCHEMAS, require_columns

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# With a non-default `nullValue`, an unquoted empty field reads as null and `""` as an empty string.
_UNUSED_NULL_MARKER = "\uffff\ufffe"

# Maps the partner report's normalized headers to output column names.
PARTNER_HEADERS = {
    "OpportunityID": "opportunity_id",
    "OpportunityName": "opportunity_name",
    "Partner": "partner",
    "PartnerRole": "partner_role",
    "AccountName": "account_name",
    "BillingCountry": "billing_country",
    "CreatedDate": "created_date",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed value."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned history or extract, resolving columns by name.

    The data has dates rather than timestamps, so `edit_ts` is midnight on `modified_date`.
    """
    column_names = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns
    require_columns(
        column_names,
        ["opportunity_id", "old_value", "new_value", "modified_date"],
        path,
    )
    ddl_fields = (
        f"`{name}` {SCHEMAS['clean_csv'].get(name, 'string')}" for name in column_names
    )
    clean_df = read_csv(spark, path, ", ".join(ddl_fields))
    return clean_df.withColumn("edit_ts", F.col("modified_date").cast("timestamp_ntz"))


def read_partner_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the CRM's partner deals report, resolving columns by name. Footer rows are kept."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
    report = normalize_headers(reader.csv(path))
    require_columns(report.columns, PARTNER_HEADERS, "the partner report")
    return report.select(
        *(F.col(header).alias(name) for header, name in PARTNER_HEADERS.items())
    )
