"""Streaming alerts for deals that move through stages too slowly or too quickly."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, alias_columns
from funnelscope.functions.dates import (
    truncate_to_day,
    interval_literal,
    timestamp_literal,
)
from funnelscope.operators.buckets import BUCKET_COLUMN
from funnelscope.operators.bursts import aggregate_into_bursts, merge_bursts
from funnelscope.operators.extract import STAGE_FIELD, filter_by_field
from funnelscope.operators.moves import arrival
from funnelscope.operators.skew import salted_join
from funnelscope.session import cached, resolve_output_dir
from funnelscope.sinks.tables import KeyedTable, VersionedTable
from funnelscope.sources.warehouse import Warehouse
from funnelscope.streaming.runner import FILES_PER_BATCH, deduplicate_stream, run_stream

_ALERTS_SCHEMA = (
    "event_seq bigint, opportunity_id string, stage string, entered_ts timestamp_ntz, "
    "due_ts timestamp_ntz, resolved_ts timestamp_ntz"
)
_SEGMENTS_SCHEMA = (
    "opportunity_id string, stretch bigint, first_ts timestamp_ntz, edit_ts timestamp_ntz, "
    "event_seq bigint, ordinal int, next_ts timestamp_ntz"
)
_CALENDAR_SCHEMA = "opportunity_id string, edit_ts timestamp_ntz"
_CLOCK_SCHEMA = "log string, now timestamp_ntz"
_BURSTS_SCHEMA = "opportunity_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, n_moves bigint"


def stream_stalled_deal_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    patience_days: int = 90,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Emit an alert when a deal has spent `patience_days` in an open stage.

    The clock is the maximum event time seen, so a deal can become overdue without any edit of its
    own. A late-arriving edit can resolve an alert earlier or retract it.

    Event time is split into segments of `patience_days`. Only a deal's last stage entry in a
    segment can become overdue and only its first can end the previous stay, so only those two are
    stored. This bounds state to a few rows a year even for hot deals. Entries that are not yet due
    also go into a timer table bucketed by day, from which each batch reads only the days that
    expire as the clock advances.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    folder = f"{resolve_output_dir(spark, target)}/live_stalls/{patience_days}-days"
    alerts = KeyedTable(
        spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["opportunity_id", "event_seq"]
    )
    segments = KeyedTable(
        spark, f"{folder}/stretches", _SEGMENTS_SCHEMA, ["opportunity_id", "stretch"]
    )
    timers = VersionedTable(
        spark, f"{folder}/calendar", _CALENDAR_SCHEMA, bucket=_epoch_day("edit_ts")
    )
    clock = KeyedTable(spark, f"{folder}/clock", _CLOCK_SCHEMA, ["log"])
    due_ts = F.col("edit_ts") + interval_literal(timedelta(days=patience_days))
    next_ts = F.col("next_ts")

    def build_alerts(df: DataFrame, as_of_ts: Column) -> DataFrame:
        is_overdue = (due_ts <= as_of_ts) & (next_ts.isNull() | (next_ts > due_ts))
        columns = alias_columns(
            stage=funnel.name_of("ordinal"),
            entered_ts="edit_ts",
            due_ts=due_ts,
            resolved_ts=next_ts,
        )
        stalled = df.filter(funnel.is_open("ordinal") & is_overdue)
        return stalled.select("event_seq", "opportunity_id", *columns)

    def process_batch(edits: DataFrame, batch_label: str) -> None:
        batch_max_ts = edits.agg(F.max("edit_ts")).first()[0]
        if batch_max_ts is None:
            return
        clock_row = clock.read(batch_label).first()
        previous_ts = timestamp_literal(clock_row.now if clock_row else batch_max_ts)
        current_ts = F.greatest(previous_ts, timestamp_literal(batch_max_ts))

        stage_entries = edits.filter(F.col("arrival").isNotNull()).select(
            "edit_ts", "arrival.*"
        )
        new_entries = _assign_time_buckets(stage_entries, patience_days)
        day_filter = F.col(BUCKET_COLUMN).between(
            *(_epoch_day(ts) - patience_days for ts in (previous_ts, current_ts))
        )
        expired_timers = timers.read(batch_label, buckets=day_filter).filter(
            (previous_ts < due_ts) & (due_ts <= current_ts)
        )
        affected_deals = new_entries.select("opportunity_id").union(
            expired_timers.select("opportunity_id")
        )
        with (
            cached(segments.read(batch_label, affected_deals.distinct())) as old_state,
            cached(
                _merge_time_buckets(old_state.drop("next_ts").unionByName(new_entries))
            ) as new_state,
        ):
            alerts.upsert(
                build_alerts(new_state, current_ts),
                batch_label,
                replacing=build_alerts(old_state, previous_ts),
            )
            segments.upsert(new_state, batch_label)
            timers.append(new_state.filter(due_ts > current_ts), batch_label)
        clock.upsert(
            spark.range(1).select(
                *alias_columns(log=F.lit("field_history"), now=current_ts)
            ),
            batch_label,
        )

    # Every edit advances the clock, but only stage entries need more than the timestamp.
    ordinal = F.when(
        F.col("field_event") == STAGE_FIELD, funnel.ordinal_of("new_value")
    )
    entry_struct = F.struct("opportunity_id", "event_seq", ordinal.alias("ordinal"))
    history_stream = warehouse.stream("field_history", files_per_batch)
    edits = history_stream.select(
        "edit_ts", F.when(ordinal.isNotNull(), entry_struct).alias("arrival")
    )
    run_stream(edits, process_batch, folder, poll_seconds)
    return alerts.read()


def stream_click_through_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    gap_minutes: int = 10,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Detect deals that were clicked through several stages in minutes, which inflates the rates.

    Stage edits less than `gap_minutes` apart are sessionized into a burst. Single edits are stored
    too, since a late-arriving edit may merge them. Each batch recomputes only the stored bursts
    that overlap its time range for the deal, padded by the gap.
    """
    gap = timedelta(minutes=gap_minutes)
    folder = f"{resolve_output_dir(spark, target)}/live_bursts/{gap_minutes}-minutes"
    table = KeyedTable(
        spark, f"{folder}/bursts", _BURSTS_SCHEMA, ["opportunity_id", "start_ts"]
    )

    def process_batch(edits: DataFrame, batch_label: str) -> None:
        time_bounds = edits.groupBy("opportunity_id").agg(
            *alias_columns(
                low=F.min("edit_ts") - interval_literal(gap),
                high=F.max("edit_ts") + interval_literal(gap),
            )
        )
        with cached(
            table.read(batch_label, time_bounds.select("opportunity_id"))
        ) as stored:
            overlapping = (
                salted_join(
                    stored,
                    time_bounds,
                    ["opportunity_id"],
                    "inner",
                    spread_by="start_ts",
                )
                .filter(
                    (F.col("end_ts") > F.col("low"))
                    & (F.col("start_ts") < F.col("high"))
                )
                .drop("low", "high")
            )
            merged = merge_bursts(
                aggregate_into_bursts(edits, gap).unionByName(overlapping), gap
            )
            table.upsert(merged, batch_label, replacing=overlapping)

    history_stream = Warehouse(spark, source).stream("field_history", files_per_batch)
    edits = filter_by_field(history_stream, STAGE_FIELD).select(
        "event_seq", "opportunity_id", "edit_ts"
    )
    run_stream(
        deduplicate_stream(edits, ["event_seq"]), process_batch, folder, poll_seconds
    )
    return table.read().filter(F.col("n_moves") >= 2)


def _epoch_day(ts: ColumnLike) -> Column:
    return F.unix_date(truncate_to_day(ts))


def _assign_time_buckets(stage_entries: DataFrame, segment_days: int) -> DataFrame:
    segment_id = F.floor(_epoch_day("edit_ts") / segment_days)
    return stage_entries.withColumns(
        {"stretch": segment_id, "first_ts": F.col("edit_ts")}
    )


def _merge_time_buckets(df: DataFrame) -> DataFrame:
    """Aggregate stage entries to one row per deal and time segment.

    Each row has `first_ts`, the segment's last entry, and `next_ts`, the time of the next entry.
    """
    deal_window = Window.partitionBy("opportunity_id").orderBy("stretch")
    next_ts = F.lead("first_ts").over(deal_window).alias("next_ts")
    return (
        df.groupBy("opportunity_id", "stretch")
        .agg(*alias_columns(first_ts=F.min("first_ts"), last=F.max(arrival())))
        .select("opportunity_id", "stretch", "first_ts", "last.*", next_ts)
    )
