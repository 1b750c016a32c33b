"""Jobs that send records to the CRM and audit the write results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.numbers import truncate_rate
from funnelscope.functions.parsing import SUCCESS
from funnelscope.operators.published import get_latest_attempts, with_outcome
from funnelscope.plans.published.maintenance import (
    open_published_store,
    resolve_stored_records,
)
from funnelscope.plans.rates.snapshot import RATES_TABLE, rate_snapshot
from funnelscope.session import list_file_names, materialize, resolve_output_dir
from funnelscope.sinks import crm
from funnelscope.sinks.files import write_json_lines
from funnelscope.sources.warehouse import Warehouse


def write_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize CRM write attempts: successes, unparseable responses, and failures by first error."""
    attempts = with_outcome(Warehouse(spark, source).table("write_results")).distinct()
    agg_exprs = alias_columns(
        n_attempts=F.count("*"),
        n_records=F.count_distinct("record_id"),
        last_ts=F.max("attempt_ts"),
    )
    return attempts.groupBy("operation", "outcome", "status_code").agg(*agg_exprs)


def crm_retry_outbox(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resume the rate truncation job by requeuing records whose latest update did not succeed."""
    warehouse = Warehouse(spark, source)
    truncated_rate = truncate_rate("conversion_rate").alias("conversion_rate")
    retries = materialize(
        warehouse.table("published_rates")
        .join(_get_failed_updates(warehouse.table("write_results")), "record_id")
        .select("record_id", truncated_rate, "outcome", "n_attempts")
    )
    write_json_lines(
        crm.build_update_payloads(retries),
        f"{resolve_output_dir(spark, target)}/outbox/retries",
    )
    return retries


def crm_record_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    connect: Callable[[], crm.CrmClient],
    anchor: date | None = None,
    connections: int = 8,
    max_passes: int = 3,
    pause_seconds: float = 5.0,
) -> DataFrame:
    """Send new and corrected rate records to the CRM API, and log each response.

    A record with a CRM id is never reinserted. It is updated if its rate is not truncated to four
    decimals, its latest update did not succeed, or a job has changed it in the stored copy under
    `target`. Rates under `target` that are missing from the CRM are inserted: stored snapshots and
    rows added by `upsert_owner_rates`. If `anchor` is set, that date's snapshot is computed and
    stored first.

    `connect` runs on the executors and returns an authenticated client. A rerun with the same
    target sends only the requests that are still pending.
    """
    warehouse = Warehouse(spark, source)
    target = resolve_output_dir(spark, target)
    if anchor:
        rate_snapshot(spark, source, target, anchor=anchor)
    published_df = warehouse.table("published_rates")
    truncated_rate = truncate_rate("conversion_rate")
    stored_df = resolve_stored_records(
        warehouse, open_published_store(spark, target)
    ).select(published_df.columns)
    inserts_df = stored_df.filter(F.col("record_id").isNull()).union(
        _get_unpublished_snapshots(published_df, target)
    )

    rate_details = F.struct("report_date", "numerator", "denominator")
    crm_df = published_df.select(
        "record_id",
        *alias_columns(crm_rate="conversion_rate", crm_figures=rate_details),
    )
    matched_df = (
        stored_df.withColumn("conversion_rate", truncated_rate)
        .join(crm_df, "record_id")
        .join(
            _get_failed_updates(warehouse.table("write_results")), "record_id", "left"
        )
    )
    is_recomputed = rate_details != F.col("crm_figures")
    needs_correction = (
        ~F.col("conversion_rate").eqNullSafe(F.col("crm_rate"))
        | F.col("outcome").isNotNull()
    )
    updates_df = materialize(matched_df.filter(is_recomputed | needs_correction))
    requests_df = crm.build_requests(
        inserts_df.withColumn("conversion_rate", truncated_rate),
        corrected=updates_df.filter(~is_recomputed),
        recomputed=updates_df.filter(is_recomputed),
    )
    return crm.send_requests(
        materialize(requests_df),
        connect,
        crm.delivery_log(spark, f"{target}/delivery_log"),
        connections=connections,
        max_passes=max_passes,
        pause_seconds=pause_seconds,
    )


def _get_unpublished_snapshots(published_df: DataFrame, target: str) -> DataFrame:
    """Return the stored all-owner rates missing from the CRM, in the published record schema."""
    spark = published_df.sparkSession
    path = f"{target}/{RATES_TABLE}"
    if not list_file_names(spark, path):
        return published_df.limit(0)
    join_keys = ["to_date", "from_stage"]
    published_keys = (
        published_df.filter(F.col("owner_id").isNull()).select(join_keys).distinct()
    )
    snapshots = spark.read.schema(published_df.schema).parquet(path)
    return snapshots.join(published_keys, join_keys, "left_anti").select(
        published_df.columns
    )


def _get_failed_updates(attempts: DataFrame) -> DataFrame:
    updates = attempts.filter(F.col("operation") == crm.UPDATE)
    return get_latest_attempts(updates).filter(F.col("outcome") != SUCCESS)
