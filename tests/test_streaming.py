"""Test that streaming results are independent of batch size, arrival order and restarts."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path

import pytest

from funnelscope.catalog import jobs
from funnelscope.definitions import list_defined_jobs
from funnelscope.sinks.tables import read_current_rows
from funnelscope.streaming import alerts, counts, deals
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    query_with_definitions,
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    BUYING,
    LOST,
    PROSPECT,
    QUALIFIED,
    WON,
    append_rows,
    edit,
    write_rows,
    write_warehouse,
)

STREAMING_JOBS = [name for name in list_defined_jobs() if name.startswith("stream_")]
LOG_TIMESTAMP_COLUMNS = {"field_history": "edit_ts", "write_results": "attempt_ts"}


def split_into_batches(rows):
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :] + rows[:20],
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_failure_between_commits_with_out_of_order_input(
    spark, tmp_path, target, name
):
    tables = generate_edge_case_tables(seed=2)
    batches = {log: split_into_batches(tables[log]) for log in LOG_TIMESTAMP_COLUMNS}
    source = write_warehouse(
        tmp_path / "in",
        **{**tables, **{log: batches[log][0] for log in LOG_TIMESTAMP_COLUMNS}},
    )

    def run_job():
        return jobs()[name](spark, source, target, files_per_batch=1)

    assert_matches_sql_definition(run_job(), source, name)
    for log in LOG_TIMESTAMP_COLUMNS:
        for batch in batches[log][1:]:
            append_rows(source, log, batch)
    with stopped_at_commit(2):
        run_job()
    assert_matches_sql_definition(run_job(), source, name)


@pytest.mark.parametrize("newest_first", [False, True])
def test_handles_ascending_and_descending_event_time_order(
    shuffling, tmp_path, newest_first
):
    tables = generate_edge_case_tables(seed=3)
    source = write_warehouse(
        tmp_path, **{**tables, **dict.fromkeys(LOG_TIMESTAMP_COLUMNS, [])}
    )
    for log, ts_column in LOG_TIMESTAMP_COLUMNS.items():
        for batch in split_into_batches(
            sorted(tables[log], key=itemgetter(ts_column), reverse=newest_first)
        ):
            append_rows(source, log, batch)

    def check_job(name):
        assert_matches_sql_definition(
            jobs()[name](shuffling, source, files_per_batch=1), source, name
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(check_job, STREAMING_JOBS))


def test_stalled_alert_fires_on_event_time_and_is_revised_by_late_edits(
    spark, tmp_path, target
):
    source = write_warehouse(tmp_path / "in")

    def append_and_run(*edits):
        append_rows(source, "field_history", list(edits))
        alerts_df = alerts.stream_stalled_deal_alerts(spark, source, target)
        return collect_sorted_tuples(alerts_df, "opportunity_id", "resolved_ts")

    assert append_and_run(edit("quiet", "2016-01-01", PROSPECT, QUALIFIED)) == []
    assert append_and_run(edit("other", "2016-03-31", "1", "2", "Amount")) == [
        ("quiet", None)
    ]
    assert append_and_run(edit("quiet", "2016-05-01", QUALIFIED, WON)) == [
        ("quiet", datetime(2016, 5, 1))
    ]
    assert append_and_run(edit("quiet", "2016-03-31", QUALIFIED, LOST)) == []


def test_late_edit_merges_bursts_across_midnight(spark, tmp_path, target):
    source = write_warehouse(tmp_path / "in")

    def append_and_run(*edit_times):
        append_rows(
            source,
            "field_history",
            [edit("a", f"2016-01-{t}", None, None) for t in edit_times],
        )
        bursts = collect_sorted_tuples(
            alerts.stream_click_through_bursts(spark, source, target)
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", n_moves)
            for _, start, end, n_moves in bursts
        ]

    separate_bursts = [("23:45", "23:50", 2), ("00:08", "00:26", 3)]
    assert (
        append_and_run(
            "01 23:45", "01 23:50", "02 00:08", "02 00:17", "02 00:26", "02 00:36"
        )
        == separate_bursts
    )
    assert append_and_run("01 23:59") == [("23:45", "00:26", 6)]
    assert append_and_run("02 00:20") == [("23:45", "00:26", 7)]


def test_late_stage_entry_updates_result_to_earlier_conversion(spark, tmp_path, target):
    source = write_warehouse(tmp_path / "in")

    def append_and_run(*edits):
        append_rows(source, "field_history", list(edits))
        conversions_df = deals.stream_stage_conversions(spark, source, target)
        return collect_sorted_tuples(
            conversions_df.filter(f"stage = '{QUALIFIED}'"),
            "next_stage",
            "days_to_convert",
        )

    assert append_and_run(edit("a", "2016-01-05", QUALIFIED, BUYING)) == []
    reentry_edits = [
        edit("a", "2016-02-01", BUYING, QUALIFIED),
        edit("a", "2016-02-10", QUALIFIED, WON),
    ]
    assert append_and_run(*reentry_edits) == [(WON, 9)]
    assert append_and_run(edit("a", "2016-01-01", PROSPECT, QUALIFIED)) == [(BUYING, 4)]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, target):
    source = write_warehouse(
        tmp_path / "in", field_history=[edit("a", "2016-01-01", BUYING, WON)]
    )
    (input_file,) = (tmp_path / "in" / "field_history.parquet").iterdir()
    staged_file = input_file.rename(tmp_path / "waiting.parquet")
    initial_df = counts.stream_rate_snapshots(spark, source, target)
    assert collect_sorted_tuples(initial_df, "denominator") == [(0,)] * 78
    staged_file.rename(input_file)
    result_df = counts.stream_rate_snapshots(spark, source, target)
    assert_matches_sql_definition(result_df, source, "stream_rate_snapshots")


def test_new_anchor_date_does_not_reread_processed_files(spark, tmp_path, target):
    source = write_warehouse(
        tmp_path / "in", field_history=[edit("a", "2016-06-05", None, BUYING)]
    )

    def get_snapshot_counts(anchor):
        snapshots_df = counts.stream_rate_snapshots(
            spark, source, target, anchor=anchor, weeks=1
        )
        return collect_sorted_tuples(
            snapshots_df.filter(f"stage = '{BUYING}'"), "numerator", "denominator"
        )

    assert get_snapshot_counts(date(2016, 9, 1)) == [(0, 0)]
    # Empty the first input file so that rereading it would return no rows.
    write_rows(
        next((tmp_path / "in" / "field_history.parquet").iterdir()), "field_history", []
    )
    assert get_snapshot_counts(date(2016, 9, 8)) == [(0, 1)]
    append_rows(source, "field_history", [edit("a", "2016-09-08", BUYING, WON)])
    assert (
        get_snapshot_counts(date(2016, 9, 15))
        == get_snapshot_counts(date(2016, 9, 8))
        == [(1, 1)]
    )


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path, target):
    source = write_warehouse(
        tmp_path / "in", field_history=[edit("a", "2016-01-01", None, BUYING)]
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            deals.stream_deal_state, spark, source, target, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_rows(source, "field_history", [edit("a", "2016-01-02", BUYING, WON)])
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    deal_state_df = read_current_rows(spark, f"{target}/live_deals/deals")
    assert collect_sorted_tuples(deal_state_df, "stage", "n_arrivals") == [(WON, 2)]


def test_state_store_writes_changelog_and_session_conf_is_restored(
    spark, awkward, target
):
    original_conf = spark.conf.getAll
    deals.stream_deal_state(spark, awkward, target)
    assert any(Path(target).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_late_arrivals_are_written_to_side_table(spark, awkward, target):
    counts.stream_weekly_stage_entries(spark, awkward, target)
    late_arrivals_df = read_current_rows(spark, f"{target}/live_entries/late_arrivals")
    expected = query_with_definitions(
        awkward,
        "SELECT event_seq FROM arrivals WHERE loaded_ts > edit_ts + INTERVAL 7 DAY",
    )
    assert_same_rows(late_arrivals_df.select("event_seq"), expected)
