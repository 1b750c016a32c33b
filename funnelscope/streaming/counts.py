"""Streaming jobs that incrementally maintain small aggregate tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record, total
from funnelscope.functions.dates import (
    truncate_to_day,
    interval_literal,
    truncate_to_week,
)
from funnelscope.functions.parsing import SUCCESS
from funnelscope.funnel import Funnel
from funnelscope.operators.backfill import (
    compute_count_deltas,
    accumulate_counts_by_anchor,
    merge_intervals,
    build_touch_intervals,
)
from funnelscope.operators.buckets import (
    BucketedLookup,
    hash_bucket,
    build_bucket_filter,
)
from funnelscope.operators.cohorts import with_conversion_rate
from funnelscope.operators.extract import tracked_edits, join_deals
from funnelscope.operators.moves import get_stage_entries, with_stage_ordinals
from funnelscope.operators.periods import Anchors
from funnelscope.operators.published import with_outcome
from funnelscope.operators.skew import salted_join
from funnelscope.operators.tallies import build_key_grid
from funnelscope.plans.defaults import ANCHOR
from funnelscope.plans.scopes import reported_deals
from funnelscope.session import cached, materialize, resolve_output_dir
from funnelscope.sinks.tables import KeyedTable, VersionedTable
from funnelscope.sources.warehouse import Warehouse
from funnelscope.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    upsert_stream,
)

_TRANSITIONS_SCHEMA = (
    "opportunity_id string, edit_ts timestamp_ntz, old_ordinal int, new_ordinal int"
)
_RATES_SCHEMA = "to_date date, stage string, conversion_rate double, numerator bigint, denominator bigint"
_ENTRIES_SCHEMA = (
    "week_start date, stage string, n_entries bigint, n_deals bigint, n_late bigint"
)
_LATE_ARRIVALS_SCHEMA = (
    "event_seq bigint, opportunity_id string, stage string, edit_ts timestamp_ntz, "
    "loaded_ts timestamp_ntz"
)
_FAILURES_SCHEMA = (
    "window_start timestamp_ntz, operation string, n_attempts bigint, n_bad bigint, "
    "failure_rate double, alert boolean"
)


def stream_rate_snapshots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    anchor: date = ANCHOR,
    weeks: int = 13,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the weekly rate snapshots up to `anchor`, however late edits arrive.

    Each batch recomputes only the affected deals: their previous contribution is subtracted from
    the stored counts and their new contribution is added. Whether a deal is in the reporting scope
    is decided when its edit arrives, using the deal table as of the start of that run.

    The stored transitions and the checkpoint are independent of the anchor. A run with a different
    anchor recomputes its counts from those transitions without rereading any input files.
    """
    warehouse = Warehouse(spark, source)
    anchors = Anchors(anchor, weeks)
    funnel = warehouse.funnel
    deal_key = "opportunity_id"
    folder = f"{resolve_output_dir(spark, target)}/live_rates"
    transitions = VersionedTable(
        spark, f"{folder}/moves", _TRANSITIONS_SCHEMA, bucket=hash_bucket(deal_key)
    )
    rates = KeyedTable(
        spark,
        f"{folder}/{weeks}-weeks-to-{anchor}",
        _RATES_SCHEMA,
        ["to_date", "stage"],
    )
    reported_lookup = BucketedLookup(
        reported_deals(warehouse).select(deal_key), deal_key
    )
    count_columns = ("numerator", "denominator")

    def accumulate_deltas(deltas: DataFrame) -> DataFrame:
        return accumulate_counts_by_anchor(
            deltas, anchors, always=build_key_grid(spark, ordinal=funnel.rated)
        )

    def recompute_rates(batch_label: str) -> None:
        counts = accumulate_deltas(
            compute_count_deltas(
                build_touch_intervals(transitions.read(), funnel, anchors)
            )
        )
        rates.upsert(with_conversion_rate(counts, funnel), batch_label)

    def process_batch(edits: DataFrame, batch_label: str) -> None:
        reported_edits = join_deals(edits, reported_lookup.matching(edits))
        new_transitions = materialize(
            reported_edits.select(transitions.columns).distinct()
        )
        bucket_transitions = transitions.read(
            batch_label, buckets=build_bucket_filter(new_transitions, deal_key)
        )
        affected_deals = new_transitions.select(deal_key).distinct()
        old_transitions = salted_join(
            bucket_transitions,
            affected_deals,
            [deal_key],
            "left_semi",
            spread_by="edit_ts",
        )
        with cached(
            build_touch_intervals(old_transitions, funnel, anchors)
        ) as old_intervals:
            new_intervals = merge_intervals(
                old_intervals.unionByName(
                    build_touch_intervals(new_transitions, funnel, anchors)
                )
            )
            retractions = compute_count_deltas(old_intervals).withColumns(
                {name: -F.col(name) for name in count_columns}
            )
            increments = accumulate_deltas(
                compute_count_deltas(new_intervals).unionByName(retractions)
            )
            stored = rates.read(batch_label).withColumn(
                "ordinal", funnel.ordinal_of("stage")
            )
            counts = _merge_counts(
                stored, increments, ["to_date", "ordinal"], count_columns
            )
            transitions.append(new_transitions, batch_label)
            rates.upsert(with_conversion_rate(counts, funnel), batch_label)

    if transitions.exists() and not rates.has(transitions.last_label()):
        recompute_rates(transitions.last_label())
    tracked_stream = tracked_edits(warehouse.stream("field_history", files_per_batch))
    edits = _get_daily_transitions(
        with_stage_ordinals(tracked_stream, funnel, warehouse.noise_values), funnel
    )
    run_stream(
        edits.select("event_seq", *transitions.columns),
        process_batch,
        folder,
        poll_seconds,
    )
    if not rates.exists():
        recompute_rates("no-edits-yet")
    return rates.read()


def stream_weekly_stage_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    late_after_hours: int = 168,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain weekly counts of the deals entering each stage. Late entries go to a side table.

    Lateness is based on each entry's own load time rather than a watermark, so the counts do not
    depend on how files are split into micro-batches.
    """
    warehouse = Warehouse(spark, source)
    folder = f"{resolve_output_dir(spark, target)}/live_entries"
    funnel = warehouse.funnel
    keys = ["week_start", "stage"]
    weekly_counts = KeyedTable(spark, f"{folder}/weeks", _ENTRIES_SCHEMA, keys)
    late_arrivals = VersionedTable(
        spark, f"{folder}/late_arrivals", _LATE_ARRIVALS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        count_columns = ("n_entries", "n_deals", "n_late")
        metric = F.col("tally")
        increments = batch_df.groupBy(keys).agg(
            *(F.count_if(metric == c).alias(c) for c in count_columns)
        )
        late_arrivals.append(batch_df.filter(metric == "n_late"), batch_label)
        weekly_counts.upsert(
            _merge_counts(
                weekly_counts.read(batch_label, increments.select(keys)),
                increments,
                keys,
                count_columns,
            ),
            batch_label,
        )

    # Explode each stage entry into one metric row for its edit and, unless late, one for its deal.
    # Deduplicating these rows makes each metric a distinct count.
    is_late = F.col("loaded_ts") > F.col("edit_ts") + interval_literal(
        timedelta(hours=late_after_hours)
    )
    metric_items = F.array(
        record(
            tally=F.when(is_late, "n_late").otherwise("n_entries"),
            item=F.col("event_seq").cast("string"),
        ),
        record(tally=F.when(~is_late, "n_deals"), item="opportunity_id"),
    )
    metric_rows = (
        get_stage_entries(
            warehouse.stream("field_history", files_per_batch), funnel, "loaded_ts"
        )
        .withColumns(
            {
                "week_start": truncate_to_week("edit_ts"),
                "stage": funnel.name_of("ordinal"),
            }
        )
        .select("*", F.inline(metric_items))
        .dropna(subset="tally")
    )
    deduplicated = deduplicate_stream(
        metric_rows, ["week_start", "ordinal", "tally", "item"]
    )
    run_stream(deduplicated, process_batch, folder, poll_seconds)
    return weekly_counts.read()


def stream_write_failure_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_attempts: int = 5,
    alert_rate: float = 0.5,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Flag high CRM write failure rates over 24-hour windows that slide every six hours."""
    folder = f"{resolve_output_dir(spark, target)}/live_write_failures"
    table = KeyedTable(
        spark, f"{folder}/windows", _FAILURES_SCHEMA, ["window_start", "operation"]
    )
    attempts = with_outcome(
        Warehouse(spark, source).stream("write_results", files_per_batch)
    )
    failure_rate = F.col("n_bad") / F.col("n_attempts")
    alert_columns = {
        "window_start": F.col("window.start"),
        "failure_rate": failure_rate,
        "alert": (F.col("n_attempts") >= min_attempts) & (failure_rate >= alert_rate),
    }
    window_stats = (
        deduplicate_stream(attempts.drop("record_id", "status_code"), ["attempt_id"])
        .groupBy(F.window("attempt_ts", "24 hours", "6 hours"), "operation")
        .agg(
            *alias_columns(
                n_attempts=F.count("*"), n_bad=F.count_if(F.col("outcome") != SUCCESS)
            )
        )
        .withColumns(alert_columns)
    )
    upsert_stream(window_stats, table, folder, poll_seconds)
    return table.read()


def _get_daily_transitions(transitions: DataFrame, funnel: Funnel) -> DataFrame:
    """Return the transitions into or out of a rated stage, with timestamps coarsened by day.

    Snapshots only distinguish edits at midnight from edits after it, so `edit_ts` is capped at one
    microsecond past midnight.
    """
    just_after_midnight = truncate_to_day("edit_ts").cast(
        "timestamp_ntz"
    ) + interval_literal(timedelta.resolution)
    rated = transitions.filter(
        funnel.is_rated("old_ordinal") | funnel.is_rated("new_ordinal")
    )
    return rated.withColumn("edit_ts", F.least("edit_ts", just_after_midnight))


def _merge_counts(
    stored: DataFrame,
    increments: DataFrame,
    keys: list[str],
    count_columns: tuple[str, ...],
) -> DataFrame:
    combined = stored.select(*keys, *count_columns).unionByName(
        increments.select(*keys, *count_columns)
    )
    return combined.groupBy(keys).agg(
        *(total(name).alias(name) for name in count_columns)
    )
