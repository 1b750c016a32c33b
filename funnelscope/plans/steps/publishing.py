"""Steps that format, store and repair rate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions import numbers
from funnelscope.functions.columns import alias_columns
from funnelscope.operators import published
from funnelscope.operators.cohorts import RATE_COLUMNS
from funnelscope.operators.tallies import rank_within_group
from funnelscope.plans.published.maintenance import (
    open_published_store,
    resolve_stored_records,
)
from funnelscope.plans.rates.snapshot import RATES_TABLE
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.crm import REP_FIELD, build_create_payloads
from funnelscope.sinks.files import add_missing_snapshots, write_json_lines
from funnelscope.sources.warehouse import Warehouse

_COUNT_COLUMNS = ["numerator", "denominator"]


def scan_published_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the ID and conversion rate of every published record."""
    return (
        Warehouse(spark, source)
        .table("published_rates")
        .select("record_id", "conversion_rate")
    )


def truncation_preview(
    spark: SparkSession, source: str, *, decimals: int = 4
) -> DataFrame:
    """Preview each published rate truncated to `decimals` places, without modifying stored data."""
    truncated_rate = numbers.truncate_rate("conversion_rate", decimals)
    return scan_published_rates(spark, source).withColumn(
        "truncated_rate", truncated_rate
    )


def implied_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return each published rate alongside the rate recomputed from the record's counts."""
    records = (
        Warehouse(spark, source).table("published_rates").dropna(subset=_COUNT_COLUMNS)
    )
    return records.select(
        "record_id", *RATE_COLUMNS, numbers.safe_ratio(*_COUNT_COLUMNS).alias("implied")
    )


def figures_as_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each published record's counts and their exact ratio as strings, preserving nulls."""
    has_counts = F.col("numerator").isNotNull() & F.col("denominator").isNotNull()
    string_cols = alias_columns(
        conversion_rate=F.when(has_counts, numbers.ratio_text(*_COUNT_COLUMNS)),
        **{name: F.col(name).cast("string") for name in _COUNT_COLUMNS},
    )
    return (
        Warehouse(spark, source)
        .table("published_rates")
        .select("record_id", *string_cols)
    )


def attach_stage_label(spark: SparkSession, source: str) -> DataFrame:
    """Return each published record's label alongside the funnel's label for its stage."""
    warehouse = Warehouse(spark, source)
    label = warehouse.funnel.label_of(warehouse.funnel.ordinal_of("from_stage")).alias(
        "label"
    )
    return warehouse.table("published_rates").select(
        "record_id", "from_stage", "to_stage", label
    )


def records_in_report_order(spark: SparkSession, source: str) -> DataFrame:
    """Rank each owner's current records in report order: by date descending, then by stage."""
    warehouse = Warehouse(spark, source)
    current_rates = published.current_records(warehouse.table("published_rates"))
    stage_order = warehouse.funnel.ordinal_of("from_stage").asc_nulls_last()
    ranked = rank_within_group(
        current_rates, ["owner_id"], [F.desc("to_date"), stage_order, "from_stage"]
    )
    return ranked.select("record_id", *published.RATE_KEY, "position")


def crm_payload(spark: SparkSession, source: str) -> DataFrame:
    """Map the published records that have both counts to the CRM's field names."""
    records = (
        Warehouse(spark, source).table("published_rates").dropna(subset=_COUNT_COLUMNS)
    )
    id_field_mapping = {"record_id": "Id", "owner_id": REP_FIELD}
    return build_create_payloads(
        records.withColumnsRenamed(id_field_mapping), *id_field_mapping.values()
    )


def export_crm_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write `crm_payload` to the outbox for bulk loading all records into another CRM."""
    outbox_path = f"{resolve_output_dir(spark, target)}/outbox/all-records"
    return write_json_lines(crm_payload(spark, source), outbox_path)


def import_published_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Seed the stored rates table with the all-owner snapshots that are already in the CRM.

    Dates already in the table, such as those of computed snapshots, are not overwritten.
    """
    records = Warehouse(spark, source).table("published_rates")
    all_owner_records = published.current_records(
        records.filter(F.col("owner_id").isNull())
    )
    snapshots = all_owner_records.select(records.columns).drop("record_id", "owner_id")
    return add_missing_snapshots(
        snapshots, f"{resolve_output_dir(spark, target)}/{RATES_TABLE}"
    )


def repair_published_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each stored record's rate to the truncated ratio of its counts, if they are valid."""
    store = open_published_store(spark, resolve_output_dir(spark, target))
    records = resolve_stored_records(Warehouse(spark, source), store)
    expected_rate = numbers.truncate_rate(numbers.safe_ratio(*_COUNT_COLUMNS))
    has_valid_counts = F.col("numerator").between(0, F.col("denominator"))
    mismatched_records = records.filter(
        has_valid_counts & ~expected_rate.eqNullSafe(F.col("conversion_rate"))
    )
    updates = mismatched_records.withColumn("conversion_rate", expected_rate)
    store.replace(published.update_rates_by_id(records, updates))
    return store.read()
