"""Test archiving old fiscal years of the edit log."""

from pathlib import Path

import pytest

from funnelscope.catalog import jobs
from funnelscope.plans.history.retention import archive_old_history, open_archived_log
from funnelscope.sinks.archive import ArchivedLog
from funnelscope.sinks.tables import read_current_rows
from tests.support.compare import assert_matches_sql_definition, collect_sorted_tuples
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    BUYING,
    LOST,
    PROSPECT,
    QUALIFIED,
    append_rows,
    edit,
    read_rows,
    write_warehouse,
)

FIRST = [
    edit("a", "2012-09-30", None, None, field="created"),
    edit("a", "2012-10-01", PROSPECT, QUALIFIED),
    edit("a", "2013-01-01", "1", "2", field=None),
    edit("a", "2013-01-01", "2", "3", field=None),
    edit("a", "2013-10-01", BUYING, LOST),
]
LATE_EDITS = [
    edit("a", "2013-09-30 23:59:59", QUALIFIED, BUYING),
    edit("A", "2014-10-01", None, PROSPECT),
]
LIVE_COLUMNS = "opportunity_id", "field_event", "new_value", "n_archived"


@pytest.fixture
def deliveries(tmp_path):
    batches = {
        "first": FIRST * 2,
        "late": LATE_EDITS + FIRST[1:3],
        "all": FIRST + LATE_EDITS,
    }
    return {
        name: write_warehouse(tmp_path / name, field_history=batches[name])
        for name in batches
    }


def list_files(directory):
    return sorted(Path(directory).rglob("*"))


def test_late_arriving_edit_replaces_carried_forward_edit(spark, deliveries, target):
    archive_old_history(spark, deliveries["first"], target)
    assert collect_sorted_tuples(
        archive_old_history(spark, deliveries["late"], target), *LIVE_COLUMNS
    ) == [
        ("A", "StageName", PROSPECT, 0),
        ("a", None, "3", 2),
        ("a", "StageName", BUYING, 2),
        ("a", "StageName", LOST, 0),
        ("a", "created", None, 1),
    ]
    archive_df = read_current_rows(spark, f"{target}/archived_history")
    assert collect_sorted_tuples(archive_df.groupBy("fiscal_year").count()) == [
        (2012, 1),
        (2013, 4),
    ]
    assert len(list(Path(target).glob("archived_history/*/fiscal_year=2012"))) == 1

    files_before = list_files(target)
    for name in ("late", "all"):
        archive_old_history(spark, deliveries[name], target)
    assert list_files(target) == files_before


def test_cutoff_can_only_move_forward(spark, deliveries, empty, target):
    archive_old_history(spark, deliveries["all"], target)
    live_df = archive_old_history(spark, empty, target, first_fiscal_year=2015)
    assert collect_sorted_tuples(
        live_df.filter("field_event = 'StageName'"), *LIVE_COLUMNS[2:]
    ) == [(LOST, 3), (PROSPECT, 0)]
    with pytest.raises(ValueError, match="already archived"):
        archive_old_history(spark, empty, target, first_fiscal_year=2014)


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_commit_loses_no_edits(spark, deliveries, target, commit):
    rows_before = collect_sorted_tuples(
        archive_old_history(spark, deliveries["first"], target)
    )
    with stopped_at_commit(commit):
        archive_old_history(spark, deliveries["late"], target)
    assert (
        collect_sorted_tuples(open_archived_log(spark, target).live.read())
        == rows_before
    )
    live_df = archive_old_history(spark, deliveries["late"], target)
    assert_matches_sql_definition(live_df, deliveries["all"], "archive_old_history")
    assert open_archived_log(spark, target).archive.read().count() == 5


def test_live_log_is_unchanged_if_archive_is_missing_edits(
    spark, deliveries, target, monkeypatch
):
    rows_before = collect_sorted_tuples(
        archive_old_history(spark, deliveries["all"], target, first_fiscal_year=2000)
    )
    monkeypatch.setattr(ArchivedLog, "_archive", lambda self, expired_df: None)
    with pytest.raises(RuntimeError, match="5 edits would be in neither store"):
        archive_old_history(spark, deliveries["all"], target)
    assert (
        collect_sorted_tuples(open_archived_log(spark, target).live.read())
        == rows_before
    )


def test_reports_on_live_log_match_full_history_for_retained_years(
    spark, sample, tmp_path, target
):
    live_source = str(tmp_path / "recent")
    for table in ("funnel_stages", "noise_values"):
        append_rows(live_source, table, read_rows(sample, table))
    live_df = archive_old_history(
        spark, sample, target, live=f"{live_source}/field_history.parquet"
    )
    archived_counts = [
        n
        for (n,) in collect_sorted_tuples(
            live_df.filter("n_archived > 0"), "n_archived"
        )
    ]
    assert (
        len(archived_counts)
        < sum(archived_counts)
        == open_archived_log(spark, target).archive.read().count()
    )
    for job in ("exits_by_fiscal_quarter", "loss_share"):
        assert_matches_sql_definition(jobs()[job](spark, live_source), sample, job)
