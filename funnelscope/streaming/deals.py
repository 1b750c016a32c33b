"""Streaming jobs that maintain one up-to-date row per deal, or per deal and stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import days_between
from funnelscope.operators.buckets import hash_bucket, build_bucket_filter
from funnelscope.operators.moves import (
    arrival,
    get_stage_entries,
    max_reached_ordinal,
    get_stage_moves,
    explode_stage_touches,
)
from funnelscope.operators.skew import salted_join
from funnelscope.session import cached, resolve_output_dir
from funnelscope.sinks.tables import KeyedTable, VersionedTable
from funnelscope.sources.warehouse import Warehouse
from funnelscope.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    upsert_stream,
)

_DEAL_STATE_SCHEMA = (
    "opportunity_id string, stage string, status string, since_ts timestamp_ntz, "
    "furthest_stage string, n_arrivals bigint"
)
_CONVERSION_PAIRS_SCHEMA = (
    "opportunity_id string, stage string, entered_ts timestamp_ntz, converted_ts timestamp_ntz, "
    "next_stage string, days_to_convert int"
)
_STAGE_EVENTS_SCHEMA = (
    "opportunity_id string, stage string, advances boolean, edit_ts timestamp_ntz, "
    "event_seq bigint, new_ordinal int"
)


def stream_deal_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of each deal's current and furthest stage.

    The current stage is chosen by event time, so a late-arriving edit never overwrites a newer one.
    """
    warehouse = Warehouse(spark, source)
    output_dir = f"{resolve_output_dir(spark, target)}/live_deals"
    funnel = warehouse.funnel
    state_table = KeyedTable(
        spark, f"{output_dir}/deals", _DEAL_STATE_SCHEMA, ["opportunity_id"]
    )
    latest_entry = F.max(arrival())
    state_aggs = alias_columns(
        stage=funnel.name_of(latest_entry["ordinal"]),
        status=funnel.status_of(latest_entry["ordinal"]),
        since_ts=latest_entry["edit_ts"],
        furthest_stage=funnel.name_of(max_reached_ordinal()),
        n_arrivals=F.count("*"),
    )
    entries_df = get_stage_entries(
        warehouse.stream("field_history", files_per_batch), funnel
    )
    updates_df = (
        deduplicate_stream(entries_df, ["event_seq"])
        .groupBy("opportunity_id")
        .agg(*state_aggs)
    )
    upsert_stream(updates_df, state_table, output_dir, poll_seconds)
    return state_table.read()


def stream_stage_conversions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Pair each deal's first entry into a rated stage with its first subsequent forward move.

    A late-arriving edit can only move the entry or the conversion earlier, so only the entry and
    the forward moves up to the conversion are retained as state for later batches.
    """
    warehouse = Warehouse(spark, source)
    output_dir = f"{resolve_output_dir(spark, target)}/live_conversions"
    funnel = warehouse.funnel
    keys = ["opportunity_id", "stage"]
    pairs_table = KeyedTable(
        spark, f"{output_dir}/pairs", _CONVERSION_PAIRS_SCHEMA, keys
    )
    events_table = VersionedTable(
        spark,
        f"{output_dir}/evidence",
        _STAGE_EVENTS_SCHEMA,
        bucket=hash_bucket(keys[0]),
    )
    edit_ts = F.col("edit_ts")
    advances = F.col("advances")
    entered_ts = F.col("entered_ts")
    converted_ts = F.col("converted_ts")

    def build_conversion_pairs(events_df: DataFrame) -> DataFrame:
        entries_df = (
            events_df.filter(~advances)
            .groupBy(keys)
            .agg(F.min(edit_ts).alias("entered_ts"))
        )
        move = F.struct(edit_ts, "event_seq", "new_ordinal")
        first_advance = F.min(F.when(advances & (edit_ts >= entered_ts), move))
        return (
            salted_join(events_df, entries_df, keys, "inner", spread_by="event_seq")
            .groupBy(*keys, entered_ts)
            .agg(
                *alias_columns(
                    converted_ts=first_advance["edit_ts"],
                    next_ordinal=first_advance["new_ordinal"],
                )
            )
            .withColumn("next_stage", funnel.name_of("next_ordinal"))
            .withColumn("days_to_convert", days_between(entered_ts, converted_ts))
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_keys_df = batch_df.select(keys).distinct()
        candidates_df = events_table.read(
            batch_label, buckets=build_bucket_filter(batch_df, keys[0])
        )
        prior_df = salted_join(
            candidates_df, batch_keys_df, keys, "left_semi", spread_by="event_seq"
        )
        with cached(batch_df.unionByName(prior_df)) as combined_df, cached(
            build_conversion_pairs(combined_df)
        ) as pairs_df:
            pairs_table.upsert(pairs_df, batch_label)
            cutoff_ts = F.when(advances, converted_ts).otherwise(entered_ts)
            joined_df = salted_join(
                batch_df, pairs_df, keys, "left", spread_by="event_seq"
            )
            events_table.append(
                joined_df.filter(edit_ts <= F.coalesce(cutoff_ts, edit_ts)), batch_label
            )

    moves_df = get_stage_moves(
        warehouse.stream("field_history", files_per_batch), funnel
    )
    stage_events_df = (
        explode_stage_touches(moves_df, funnel.rated)
        .filter(advances | (F.col("side") == "entered"))
        .withColumn("stage", funnel.name_of("ordinal"))
        .select(events_table.columns)
    )
    run_stream(stage_events_df, process_batch, output_dir, poll_seconds)
    return pairs_table.read()
