"""Incremental loads and merges for the stored copies of the edit log and the deal table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import timestamp_literal, truncate_to_month
from funnelscope.operators.moves import arrival, get_stage_entries
from funnelscope.operators.sizing import compute_task_count
from funnelscope.operators.skew import deduplicate_hot_keys
from funnelscope.operators.tallies import aggregate_by_deal
from funnelscope.session import materialize, resolve_output_dir, temporary_steps
from funnelscope.sinks.copies import WorkingCopy
from funnelscope.sinks.tables import VersionedTable
from funnelscope.sources.schemas import get_ddl
from funnelscope.sources.warehouse import Warehouse

INITIAL_BATCH = "initial"


def open_history_store(spark: SparkSession, target: str) -> VersionedTable:
    """Open the stored edit log, which is partitioned by edit month."""
    schema = f"{get_ddl('field_history')}, batch string, edit_month date"
    return VersionedTable(spark, f"{target}/stored_history", schema, ["edit_month"])


def load_batch(
    store: VersionedTable, batch_df: DataFrame, batch: str, label: str
) -> None:
    """Append the batch's edits that are not already stored, and mark `label` as committed.

    Duplicates of an edit share its edit month, so only the partitions for the batch's months are
    read from the store. Both join sides are shuffled once, with the task count based on row count.
    """
    edits = batch_df.withColumn("edit_month", truncate_to_month("edit_ts"))
    n_rows, months = edits.agg(F.count("*"), F.collect_set("edit_month")).first()
    existing_keys = (
        store.read().filter(F.col("edit_month").isin(months)).select("event_seq")
    )
    n_tasks = compute_task_count(batch_df.sparkSession, n_rows + existing_keys.count())
    partially_deduped = deduplicate_hot_keys(edits, "event_seq", n_rows)
    new_edits = partially_deduped.repartition(n_tasks, "event_seq").distinct()
    if store.exists():
        copartitioned_keys = existing_keys.repartition(n_tasks, "event_seq").hint(
            "shuffle_hash"
        )
        new_edits = new_edits.join(copartitioned_keys, "event_seq", "left_anti")
    store.append(
        new_edits.withColumn("batch", F.lit(batch)).hint("rebalance", "edit_month"),
        label,
    )


def incremental_history_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    monthly_from: date = date(2016, 7, 1),
) -> DataFrame:
    """Incrementally load the edit log into a stored copy, and summarize it by batch and edit month.

    Rows loaded before `monthly_from` form the `initial` batch, and each later load month is a
    separate batch. A restart resumes after the last committed batch. If a batch has grown since
    the last run, its new rows are appended.
    """
    history = Warehouse(spark, source).history
    loaded_ts = F.col("loaded_ts")
    store = open_history_store(spark, resolve_output_dir(spark, target))
    load_month = F.substring(
        truncate_to_month(loaded_ts).cast("string"), 1, len("yyyy-MM")
    )
    is_initial = loaded_ts < timestamp_literal(monthly_from)
    batch = F.when(is_initial, INITIAL_BATCH).otherwise(load_month)
    labels = {
        name: f"{name}.{n_rows}"
        for name, n_rows in history.groupBy(batch).count().collect()
    }
    pending = {
        name: label for name, label in sorted(labels.items()) if not store.has(label)
    }
    if INITIAL_BATCH in pending:
        load_batch(
            store, history.filter(is_initial), INITIAL_BATCH, pending.pop(INITIAL_BATCH)
        )
    with temporary_steps(spark):
        pending_df = history.withColumn("batch", batch).filter(
            F.col("batch").isin(list(pending))
        )
        pending_df = materialize(pending_df, partition_by=["batch"])
        for name, label in pending.items():
            load_batch(store, pending_df.filter(F.col("batch") == name), name, label)
    return _summarize_history(store.read())


def _summarize_history(history: DataFrame) -> DataFrame:
    group_cols = ["batch", "edit_month"]
    partial_aggs = alias_columns(
        n_events=F.count("*"), last_loaded_ts=F.max("loaded_ts")
    )
    n_events, last_loaded_ts = alias_columns(
        n_events=F.sum("n_events"), last_loaded_ts=F.max("last_loaded_ts")
    )
    deal_stats = aggregate_by_deal(
        history,
        group_cols,
        history.count(),
        per_part=partial_aggs,
        combined=[n_events, last_loaded_ts],
    )
    return deal_stats.groupBy(group_cols).agg(
        n_events, F.count("opportunity_id").alias("n_deals"), last_loaded_ts
    )


def merge_current_stage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge each deal's latest stage from the edit log into a stored copy of the deal table.

    Inserts, updates and deletes from the warehouse are applied to the copy first. A legacy name
    for the correct stage is left unchanged.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    path = f"{resolve_output_dir(spark, target)}/opportunities"
    store = WorkingCopy(spark, path, get_ddl("opportunities"), "opportunity_id")
    deals = store.following(warehouse.deals)
    latest_entries = (
        get_stage_entries(warehouse.history, funnel)
        .groupBy("opportunity_id")
        .agg(F.max(arrival()).alias("last"))
    )
    ordinal = F.col("last.ordinal")
    is_updated = F.col("updated")
    is_stale = ordinal.isNotNull() & ~ordinal.eqNullSafe(
        funnel.ordinal_of("current_stage")
    )
    updates = {
        "previous_stage": F.col("current_stage"),
        "current_stage": F.when(is_updated, funnel.name_of(ordinal)).otherwise(
            F.col("current_stage")
        ),
        "last_modified_ts": F.greatest(
            "last_modified_ts", F.when(is_updated, F.col("last.edit_ts"))
        ),
    }
    joined = deals.join(latest_entries, "opportunity_id", "left").withColumn(
        "updated", is_stale
    )
    merged = materialize(joined.withColumns(updates).drop("last"))
    store.replace(merged)
    return merged.select("opportunity_id", *updates, "updated")
