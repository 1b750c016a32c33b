"""Maintenance jobs for the published rate records.

Jobs operate on a working copy under `target`, so jobs that share a target see each other's
changes. Every run first applies the inserts, updates and deletes made in the warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.numbers import truncate_rate
from funnelscope.operators.published import (
    RATE_KEY,
    RECORD_COLUMNS,
    to_snapshot_records,
    current_records,
    upsert_records,
)
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.rates.owners import compute_owner_rates
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.copies import MirrorTable, WorkingCopy
from funnelscope.sinks.crm import build_update_payloads
from funnelscope.sinks.files import write_json_lines, write_table
from funnelscope.sources.schemas import get_ddl
from funnelscope.sources.warehouse import Warehouse


def open_published_store(spark: SparkSession, target: str) -> WorkingCopy:
    return WorkingCopy(
        spark, f"{target}/published_rates", get_ddl("published_rates"), "record_id"
    )


def truncate_published_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Truncate published rates to four decimals in the working copy and write outbox updates.

    The outbox includes unchanged records too. Otherwise a rerun would empty it before the CRM
    had loaded it. Records without an id are omitted from the outbox until a later run.
    """
    target = resolve_output_dir(spark, target)
    store = open_published_store(spark, target)
    published = resolve_stored_records(Warehouse(spark, source), store)
    old_rate = F.col("conversion_rate")
    new_rate = truncate_rate("conversion_rate")
    truncated = published.dropna(subset="record_id").select(
        "record_id",
        *alias_columns(
            old_rate=old_rate,
            conversion_rate=new_rate,
            changed=~new_rate.eqNullSafe(old_rate),
        ),
    )
    write_json_lines(
        build_update_payloads(truncated), f"{target}/outbox/truncated-rates"
    )
    store.replace(published.withColumn("conversion_rate", new_rate))
    return truncated


def upsert_owner_rates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
    report_date: date | None = None,
) -> DataFrame:
    """Recompute the week's rates per sales rep and upsert them into the working copy."""
    warehouse = Warehouse(spark, source)
    store = open_published_store(spark, resolve_output_dir(spark, target))
    rates = compute_owner_rates(warehouse, anchor).withColumn("to_date", F.lit(anchor))
    updates = to_snapshot_records(
        rates, warehouse.funnel, report_date or anchor, "owner_id"
    )
    merged = upsert_records(
        resolve_stored_records(warehouse, store), materialize(updates)
    )
    store.replace(merged)
    return merged.select(*RECORD_COLUMNS, "action")


def dedupe_published_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the latest record per rate and queue duplicates from reruns for deletion."""
    target = resolve_output_dir(spark, target)
    source_records = Warehouse(spark, source).table("published_rates")
    published = (
        open_published_store(spark, target)
        .following(source_records)
        .select(source_records.columns)
    )
    latest = write_table(current_records(published), f"{target}/current_rates")
    superseded = published.join(latest, "record_id", "left_anti")
    write_json_lines(
        superseded.select(F.col("record_id").alias("Id")), f"{target}/outbox/deletes"
    )
    return latest.select(*RECORD_COLUMNS, "n_versions")


def mirror_published_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync the mirror table with the published records and return its change log."""
    records = Warehouse(spark, source).table("published_rates")
    return sync_mirror(records, resolve_output_dir(spark, target))


def sync_mirror(
    records: DataFrame, target: str, read_no: int | None = None
) -> DataFrame:
    """Apply a full CRM extract to the mirror table under `target` and return its change log."""
    path = f"{target}/rate_mirror"
    mirror = MirrorTable(
        records.sparkSession, path, get_ddl("published_rates"), "record_id"
    )
    mirror.apply(records, read_no)
    rate_columns = alias_columns(
        old_rate="before.conversion_rate", new_rate="after.conversion_rate"
    )
    return mirror.changes().select("read_no", "record_id", "action", *rate_columns)


def resolve_stored_records(warehouse: Warehouse, store: WorkingCopy) -> DataFrame:
    """Return the warehouse records with working-copy edits applied, plus inserts awaiting an id.

    The joined result is materialized so that reusing it does not rerun the joins.
    """
    source_records = warehouse.table("published_rates")
    if not store.exists():
        return store.following(source_records)
    inserted = store.read().filter(F.col("record_id").isNull())
    pending = inserted.join(
        source_records.select(*RATE_KEY).distinct(), list(RATE_KEY), "left_anti"
    )
    return materialize(
        store.following(source_records).unionByName(pending, allowMissingColumns=True)
    )
