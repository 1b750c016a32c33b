"""Check jobs against hand-computed results on small field histories."""

from datetime import date, datetime

import pytest

from funnelscope.catalog import jobs
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import (
    BUYING,
    DEFERRED,
    LOST,
    PROSPECT,
    QUALIFIED,
    SHORT_LIST,
    WON,
    make_deal,
    edit,
    write_warehouse,
)

QUALIFIED_FILTER = f"stage = '{QUALIFIED}'"


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name, history, deals=None, **options):
        tables = {"field_history": history} | (
            {"opportunities": deals} if deals else {}
        )
        source = write_warehouse(tmp_path_factory.mktemp("in"), **tables)
        return jobs()[name](spark, source, **options)

    return run_job


def qualified(deal_id, entry_ts, exit_ts=None, next_stage=None):
    """Build the edits for a deal that enters Qualified and optionally exits to `next_stage`."""
    entry_edit = edit(deal_id, entry_ts, PROSPECT, QUALIFIED)
    return (
        [entry_edit, edit(deal_id, exit_ts, QUALIFIED, next_stage)]
        if exit_ts
        else [entry_edit]
    )


def test_waterfall_carries_open_intervals_into_next_quarter(run):
    history = [
        *qualified("advances", "2015-02-01", "2015-04-01", BUYING),
        *qualified("is lost", "2015-02-01", "2015-03-31 23:59", DEFERRED),
        *qualified("goes back", "2015-04-01", "2015-05-01", PROSPECT),
        *qualified("waits", "2015-06-30"),
    ]
    waterfall_df = (
        run("funnel_waterfall", history).filter(QUALIFIED_FILTER).drop("stage")
    )
    assert collect_sorted_tuples(waterfall_df.filter("fiscal_period LIKE '2015%'")) == [
        ("2015Q1", 0, 0, 0, 0, 0, 0),
        ("2015Q2", 0, 2, 0, 1, 0, 1),
        ("2015Q3", 1, 2, 1, 0, 1, 1),
        ("2015Q4", 1, 0, 0, 0, 0, 1),
    ]


def test_survival_curve_treats_open_intervals_as_censored(run):
    history = [
        *qualified("two days", "2016-01-01 23:00", "2016-01-03 01:00", WON),
        *qualified("five days so far", "2016-09-26"),
        *qualified("ten days", "2016-01-01", "2016-01-11", LOST),
        *qualified("thirty days so far", "2016-09-01"),
    ]
    curve_df = (
        run("stage_survival_curves", history).filter(QUALIFIED_FILTER).drop("stage")
    )
    assert_same_rows(curve_df, [(2, 4, 1, 3 / 4), (10, 2, 1, 3 / 4 * 1 / 2)])


def test_reopened_deals_are_tracked_from_first_loss(run):
    history = [
        edit("returns", "2015-10-01", QUALIFIED, DEFERRED),
        edit("returns", "2015-10-11", DEFERRED, "Qualification"),
        edit("returns", "2015-11-01", QUALIFIED, LOST),
        edit("returns", "2015-12-01", LOST, BUYING),
        edit("won outright", "2016-09-01", QUALIFIED, DEFERRED),
        edit("won outright", "2016-09-02", DEFERRED, WON),
        edit("stays lost", "2015-09-01", QUALIFIED, WON),
        edit("stays lost", "2015-09-30", WON, LOST),
    ]
    expected = [(2015, LOST, 1, 0, 0, None), (2016, DEFERRED, 2, 1, 1, 10.0)]
    assert (
        collect_sorted_tuples(run("reopened_deals", history + history[:2])) == expected
    )


def test_sensitivity_sweep_offsets_cohort_end_by_dwell_time(run):
    history = [
        *qualified("ten days", "2016-05-25", "2016-06-04", BUYING),
        *qualified("twenty days", "2016-02-10", "2016-03-01", LOST),
        *qualified("thirty days", "2015-01-01", "2015-01-31", WON),
    ]
    sweep_df = (
        run("rate_sensitivity_sweep", history).filter(QUALIFIED_FILTER).drop("stage")
    )
    assert_same_rows(
        sweep_df.filter("window_days IN (90, 720)"),
        [
            (90, 1, 20, 10, date(2016, 3, 2), date(2016, 5, 31), 1.0, 1, 1),
            (90, 2, 20, 10, date(2016, 2, 21), date(2016, 5, 21), 0.0, 0, 1),
            (720, 1, 20, 10, date(2014, 6, 11), date(2016, 5, 31), 2 / 3, 2, 3),
            (720, 2, 20, 10, date(2014, 6, 1), date(2016, 5, 21), 1 / 2, 1, 2),
        ],
    )


def test_stages_are_attributed_to_point_in_time_owner(run):
    history = [
        *qualified("handed over", "2016-01-01", "2016-02-01", BUYING),
        edit("handed over", "2016-02-01", "first", "second", "Owner"),
        edit("handed over", "2016-03-01", "second", "u1", "Owner"),
        *qualified("never handed over", "2016-01-01"),
    ]
    assert collect_sorted_tuples(run("rate_by_owner_at_the_time", history)) == [
        ("first", QUALIFIED, 1.0, 1, 1),
        ("second", BUYING, 0.0, 0, 1),
        ("u1", QUALIFIED, 0.0, 0, 1),
    ]


def test_late_edit_restates_weeks_between_event_time_and_load_time(run):
    late_edit = edit("a", "2016-08-05", QUALIFIED, WON, loaded="2016-08-25")
    restatement_df = run(
        "late_event_restatement", [*qualified("a", "2016-01-01"), late_edit]
    )
    assert collect_sorted_tuples(restatement_df.filter("restated")) == [
        (date(2016, 8, 11), QUALIFIED, 0, 1, 1, 1, True),
        (date(2016, 8, 18), QUALIFIED, 0, 1, 1, 1, True),
    ]


def test_cohort_outcome_uses_highest_ranked_exit(spark, run, target):
    history = [
        *qualified("won", "2015-01-01", "2015-02-01", LOST),
        edit("won", "2016-03-31 23:00", QUALIFIED, WON),
        *qualified("other", "2015-01-01", "2015-03-01", None),
        *qualified("too late", "2015-09-30 12:00", "2016-04-01", WON),
        edit("set back", "2015-05-01", BUYING, QUALIFIED),
        edit("set back", "2015-11-01", QUALIFIED, SHORT_LIST),
    ]
    assert collect_sorted_tuples(run("cohort_outcomes", history, target=target)) == [
        (BUYING, "set back", "lost", datetime(2015, 5, 1)),
        (QUALIFIED, "other", "other", datetime(2015, 3, 1)),
        (QUALIFIED, "set back", "advanced", datetime(2015, 11, 1)),
        (QUALIFIED, "too late", "waiting", None),
        (QUALIFIED, "won", "won", datetime(2016, 3, 31, 23)),
    ]
    report_rows = collect_sorted_tuples(
        spark.read.csv(f"{target}/direct_win_rates", header=True)
    )
    assert len(report_rows) == 6
    assert {(QUALIFIED, "0.25", "1", "4"), (SHORT_LIST, "0.0", "0", "0")} < set(
        report_rows
    )


@pytest.mark.parametrize("job", ["losses_by_fiscal_year", "loss_share"])
def test_narrow_losses_exclude_backward_transitions_and_already_lost_deals(run, job):
    transitions = [(BUYING, QUALIFIED), (DEFERRED, LOST), (QUALIFIED, DEFERRED)]
    history = [edit("a", "2015-01-01", *transition) for transition in transitions]
    assert (
        collect_sorted_tuples(run(job, history), "old_value", "new_value")
        == transitions
    )
    assert (
        collect_sorted_tuples(run(job, history, narrow=True), "old_value", "new_value")
        == transitions[2:]
    )


def test_deal_snapshots_are_stored_by_as_of_date(spark, run, target):
    history = [
        edit("a", "2015-02-01", "Prospecting", "Qualification"),
        edit("a", "2015-02-01 00:01", "10", "20", "Amount"),
        edit("a", "2015-02-01 00:01", "20", None, "Amount"),
    ]
    deals = [
        make_deal("a"),
        make_deal("b", created_ts=datetime(2015, 2, 1, 9), current_stage=WON),
    ]
    as_of_dates = [date(2015, month, 1) for month in (1, 2, 3)]
    run("deal_table_as_of", history, deals, target=target, dates=as_of_dates[:2])
    assert (
        run(
            "deal_table_as_of", history, deals, target=target, dates=as_of_dates[1:]
        ).count()
        == 3
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{target}/deals_as_of")) == [
        ("a", PROSPECT, "u1", "10", None, as_of_dates[0]),
        ("a", QUALIFIED, "u1", None, None, as_of_dates[2]),
        ("a", QUALIFIED, "u1", "10", None, as_of_dates[1]),
        ("b", WON, "u1", None, None, as_of_dates[2]),
    ]


def test_rate_table_reads_exported_clean_extract(run, target):
    history = qualified("a", "2016-01-01", "2016-02-01", WON)
    for job in ("export_clean_history", "export_clean_extract"):
        deal_attributes = collect_sorted_tuples(
            run(job, history, target=target), "created_date", "owner_name"
        )
        assert deal_attributes == [(date(2015, 1, 1), "Owner One")] * 2
    options = dict(
        from_months_ago=9, to_months_ago=1, today=date(2016, 7, 1), stage=QUALIFIED
    )
    rates_df = run(
        "rate_table_from_csv", [], clean_csv=f"{target}/clean_extract_csv", **options
    )
    assert collect_sorted_tuples(rates_df, "numerator", "denominator") == [(1, 1)]
