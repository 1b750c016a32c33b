"""Check breakdown, audit and review jobs against hand-computed results on small tables."""

import math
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
    make_rate_record,
    write_warehouse,
)

QUALIFIED_FILTER = f"stage = '{QUALIFIED}'"


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name, options=None, **tables):
        source = write_warehouse(tmp_path_factory.mktemp("in"), **tables)
        return jobs()[name](spark, source, **options or {})

    return run_job


def test_null_country_segment_is_distinct_from_subtotal(run):
    history = [edit(deal_id, "2016-01-01", PROSPECT, QUALIFIED) for deal_id in "abcd"]
    history.append(edit("a", "2016-08-01", QUALIFIED, WON))
    deals = [
        make_deal("a", account_country="FR"),
        make_deal("b"),
        make_deal("c", account_country="FR", deal_type="Renewal"),
        make_deal("d", account_country="FR", owner_id="gone"),
    ]
    rates_df = run("rates_by_segment", field_history=history, opportunities=deals)
    assert collect_sorted_tuples(
        rates_df, "level", "deal_type", "account_country", "numerator", "denominator"
    ) == [
        ("all", None, None, 1, 3),
        ("both", "New Business", None, 0, 1),
        ("both", "New Business", "FR", 1, 1),
        ("both", "Renewal", "FR", 0, 1),
        ("country", None, None, 0, 1),
        ("country", None, "FR", 1, 2),
        ("type", "New Business", None, 1, 2),
        ("type", "Renewal", None, 0, 1),
    ]


def test_maturity_curve_uses_whole_day_lags_and_excludes_anchor_date(run):
    win_times = [
        "2016-06-01 23:59",
        "2016-06-02",
        "2016-06-08 23:59",
        "2016-08-31 12:00",
        "2016-09-01",
    ]
    history = [edit(ts, "2016-01-01", PROSPECT, QUALIFIED) for ts in win_times]
    history += [edit(ts, ts, QUALIFIED, WON) for ts in win_times]
    history.append(edit("not in the cohort", "2016-06-02", QUALIFIED, WON))
    curve_df = run("rate_maturity_curve", field_history=history)
    expected = [(0, 1, 5), *((lag, 3, 5) for lag in range(7, 91, 7)), (91, 4, 5)]
    assert (
        collect_sorted_tuples(
            curve_df.filter(QUALIFIED_FILTER), "lag_days", "numerator", "denominator"
        )
        == expected
    )
    assert curve_df.count() == 84


def test_chain_breaks_flag_missing_edits_and_nulls_but_not_legacy_stage_names(run):
    stage_edits = [
        edit("d", "2016-01-01", BUYING, "Qualification"),
        edit("d", "2016-01-01", QUALIFIED, BUYING),
        edit("d", "2016-01-03", SHORT_LIST, None),
        edit("d", "2016-01-04", None, WON),
        edit("d", "2016-01-05", None, LOST),
    ]
    amount_edit = edit("d", "2016-01-02", "1", "2", field="Amount")
    breaks_df = run(
        "history_chain_breaks",
        field_history=[*reversed(stage_edits), amount_edit, stage_edits[1]],
    )
    event_seqs = [stage_edit["event_seq"] for stage_edit in stage_edits]
    assert collect_sorted_tuples(
        breaks_df, "event_seq", "previous_seq", "expected_value", "found_value"
    ) == [
        (event_seqs[2], event_seqs[1], BUYING, SHORT_LIST),
        (event_seqs[4], event_seqs[3], WON, None),
    ]


def test_reconciliation_is_limited_to_exported_deals_and_dates(run):
    lines = [
        "Opportunity ID,Field / Event,Old Value,New Value,Edit Date",
        "d,StageName,,Prospect,1/1/2016",
        *["d,StageName,Prospect,Qualification,1/5/2016 9:00 AM"] * 2,
        "d,Amount,1,2,3/1/2016",
    ]
    history = [
        edit("d", "2016-01-01 17:00", "", PROSPECT),
        edit("d", "2016-01-05 23:00", PROSPECT, QUALIFIED),
        edit("d", "2016-01-06", QUALIFIED, WON),
        edit("never exported", "2016-01-01", PROSPECT, QUALIFIED),
    ]
    export_rows = [
        {"file_name": "a", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    assert collect_sorted_tuples(
        run("reconcile_exports", field_history=history, export_lines=export_rows)
    ) == [
        ("d", date(2016, 1, 5), PROSPECT, "Qualification", "export_only"),
        ("d", date(2016, 1, 5), PROSPECT, QUALIFIED, "database_only"),
    ]


def test_deal_is_stalled_above_mean_plus_two_stddev(run):
    # Completed intervals of 2, 4 and 7 days (mean 4.3, stddev 2.5) give a threshold of 8 days.
    history = [edit(f"left {n}", "2016-01-01", PROSPECT, QUALIFIED) for n in (3, 5, 8)]
    history += [
        edit(f"left {n}", f"2016-01-0{n}", QUALIFIED, BUYING) for n in (3, 5, 8)
    ]
    history += [
        edit("left 3", "2016-01-04", BUYING, WON),
        edit("at the limit", "2016-09-23", PROSPECT, QUALIFIED),
        edit("beyond it", "2016-09-22 23:59", PROSPECT, "Qualification"),
    ]
    stalled_df = run("stalled_deals", field_history=history)
    assert collect_sorted_tuples(stalled_df) == [("beyond it", "u1", QUALIFIED, 9, 8)]


def test_open_deals_are_counted_as_of_midnight(run):
    history = [
        edit("a", "2016-08-18", PROSPECT, QUALIFIED),
        edit("a", "2016-09-01", QUALIFIED, WON),
        edit("b", "2016-08-18 00:00:01", PROSPECT, QUALIFIED),
    ]
    unedited_deal = make_deal(
        "c", current_stage="Qualification", created_ts=datetime(2016, 8, 24)
    )
    deals = [make_deal("a"), make_deal("b"), unedited_deal]
    weekly_df = run("open_deals_by_week", field_history=history, opportunities=deals)
    assert_same_rows(
        weekly_df.filter(f"{QUALIFIED_FILTER} AND as_of >= '2016-08-11'").drop("stage"),
        [
            (date(2016, 8, 11), 0, None, 0.0),
            (date(2016, 8, 18), 1, 0.0, 0.2),
            (date(2016, 8, 25), 3, 5.0, 0.6),
            (date(2016, 9, 1), 2, 11.0, 0.4),
        ],
    )
    assert weekly_df.count() == 371


def test_transition_matrix_computes_shares_from_distinct_deals(run):
    transitions = [
        ("a", BUYING),
        ("a", BUYING),
        ("a", PROSPECT),
        ("b", WON),
        ("c", "Qualification"),
    ]
    history = [
        edit(deal_id, "2015-09-30 23:59", QUALIFIED, new_value)
        for deal_id, new_value in transitions
    ]
    history += [
        edit("a", "2015-10-01", LOST, new_value)
        for new_value in (DEFERRED, PROSPECT, "Rep A", None)
    ]
    assert collect_sorted_tuples(
        run("stage_transition_matrix", field_history=history * 2)
    ) == [
        (2015, QUALIFIED, BUYING, "next", 2, 1, 0.25),
        (2015, QUALIFIED, WON, "skip", 1, 1, 0.25),
        (2015, QUALIFIED, PROSPECT, "back", 1, 1, 0.25),
        (2015, QUALIFIED, QUALIFIED, "same", 1, 1, 0.25),
        (2016, LOST, DEFERRED, "lost", 1, 1, 0.5),
        (2016, LOST, PROSPECT, "reopened", 1, 1, 0.5),
    ]


def test_published_rates_audit_reports_every_violation(run):
    label = "Qualified to Buying Process Id."
    valid_fields = {
        "from_date": date(2015, 9, 1),
        "to_stage": label,
        "numerator": 1,
        "denominator": 3,
    }
    leap_day_window = {"from_date": date(2015, 2, 28), "to_date": date(2016, 2, 29)}
    cases = {
        "cut": (0.3333, {}, []),
        "leap day": (1 / 3, leap_day_window, []),
        "no deals": (0.0, {"numerator": 0, "denominator": 0}, []),
        "percent": (33.3, {}, ["bad_rate"]),
        "not a number": (math.nan, {}, ["bad_rate"]),
        "too far off": (0.3332, {}, ["rate_mismatch"]),
        "swapped": (
            1 / 3,
            {"numerator": 3, "denominator": 1},
            ["bad_counts", "rate_mismatch"],
        ),
        "no count": (0.9, {"denominator": None}, ["missing_figure"]),
        "no window": (1 / 3, {"from_date": None}, ["bad_window"]),
        "former name": (1 / 3, {"from_stage": "Qualification"}, ["bad_label"]),
    }
    records = [
        make_rate_record(record_id, rate, **valid_fields | overrides)
        for record_id, (rate, overrides, _) in cases.items()
    ]
    expected = [
        (record_id, violation)
        for record_id, (*_, violations) in cases.items()
        for violation in violations
    ]
    assert_same_rows(run("published_rates_audit", published_rates=records), expected)


def test_forecast_review_uses_owner_and_amount_as_of_quarter_start(run):
    def make_forecast_edits(deal_id, amount, close_date, *updates):
        initial_values = {
            "StageName": BUYING,
            "Amount": amount,
            "CloseDate": close_date,
        }
        edits = [
            edit(deal_id, "2016-01-01", None, value, field)
            for field, value in initial_values.items()
        ]
        return edits + [
            edit(deal_id, ts, "u1", value, field) for ts, field, value in updates
        ]

    at_cutoff = "2016-04-01"
    after_cutoff = "2016-04-01 00:00:01"
    changes = (
        (at_cutoff, "Amount", "7"),
        (at_cutoff, "Owner", "u2"),
        (at_cutoff, "StageName", WON),
    )
    history = [
        *make_forecast_edits("won", "1000.50", "2016-03-31", *changes),
        *make_forecast_edits(
            "lost", "200", "2016-01-01", (at_cutoff, "StageName", DEFERRED)
        ),
        *make_forecast_edits(
            "slipped", "1,000", "2016-02-29", (at_cutoff, "CloseDate", "2016-04-01")
        ),
        *make_forecast_edits(
            "overdue", "5\n", "2016-02-01", (after_cutoff, "StageName", WON)
        ),
        *make_forecast_edits("no real date", "9", "2016-02-30"),
        *make_forecast_edits("not trimmed", "9", " 2016-02-01"),
    ]
    assert_same_rows(
        run("quarter_forecast_review", field_history=history * 2),
        [
            ("2016Q2", "u1", 4, 2, 1200.5, 480.2, 1, 1, 1, 1000.5),
            ("2016Q3", "u1", 1, 1, 0.0, 0.0, 0, 0, 0, 0.0),
        ],
    )


def test_days_in_stage_before_loss_span_fiscal_years(run):
    history = [
        edit("d", "2011-05-01", None, None, field="created"),
        edit("d", "2012-09-30", PROSPECT, QUALIFIED),
        edit("d", "2013-09-30", "1", "2", field="Amount"),
        edit("d", "2013-10-01", QUALIFIED, DEFERRED),
        edit("d", "2015-09-30", DEFERRED, LOST),
        edit("d", "2016-09-30 23:59:59", LOST, DEFERRED),
        edit("d", "2016-10-01", DEFERRED, LOST),
    ]
    losses_df = run(
        "losses_by_fiscal_year",
        {"fiscal_years": [2016, 2014]},
        field_history=history * 2,
    )
    assert collect_sorted_tuples(losses_df) == [
        (2014, QUALIFIED, DEFERRED, 1, 366),
        (2016, LOST, DEFERRED, 1, 366),
    ]


def test_clean_history_collects_metrics_during_write(spark, tmp_path, target):
    history = [
        edit("scrubbed and filled", "2016-01-01", "Qualification", "Rep A"),
        edit("scrubbed, filled and renamed", "2016-01-01", "Rep B", "Prospecting"),
        edit("only filled", "2016-01-01", None, "Rep A"),
        edit("filled twice", "2016-01-01", None, None, field="created"),
        edit("renamed twice", "2016-01-01", "Prospecting", "Qualification"),
        edit("left alone", "2016-01-01", "Created", "rep a"),
    ]
    source = write_warehouse(tmp_path, field_history=history)
    spark_context = spark.sparkContext
    spark_context.setJobGroup("cleaning", "cleaning the log")
    try:
        jobs()["clean_history"](spark, source, target)
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    report = spark.read.json(f"{target}/cleaning_report").first().asDict()
    assert report == {"n_edits": 6, "n_scrubbed": 2, "n_filled": 5, "n_renamed": 3}
    # One Spark job each for the history schema, the two config tables, the write and the report.
    assert len(spark_context.statusTracker().getJobIdsForGroup("cleaning")) == 5
