"""Check many jobs against hand-computed results on one small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from funnelscope.catalog import jobs
from funnelscope.sources.schemas import SCHEMAS
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import (
    BUYING,
    CHOSEN,
    LOST,
    NEGOTIATION,
    PO,
    PROSPECT,
    QUALIFIED,
    SHORT_LIST,
    WON,
    make_deal,
    edit,
    make_rate_record,
    write_warehouse,
)

DECEMBER = date(2015, 12, 1)
JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)
DEAL_DEFAULTS = {"created_ts": datetime(2016, 1, 1)}

HISTORY = [
    edit("won", "2015-12-31", "x", "y", field=None),
    edit("won", "2016-01-01", None, None, field="created"),
    edit("won", "2016-01-03", PROSPECT, QUALIFIED),
    edit("won", "2016-01-13", QUALIFIED, SHORT_LIST),
    edit("won", "2016-02-02", SHORT_LIST, WON),
    *[edit("lost", "2016-01-05", "Prospecting", "Qualification", loaded="2016-01-07")]
    * 2,
    edit("lost", "2016-01-25", QUALIFIED, LOST),
    edit("gone", "2016-01-10", " qualified", "Rep C"),
    edit("gone", "2016-01-10", None, "Rep C", field="SDR Created By"),
]
DEALS = [
    make_deal("won", current_stage=WON, account_country="FR", **DEAL_DEFAULTS),
    make_deal("lost", current_stage=LOST, **DEAL_DEFAULTS),
    make_deal("idle", current_stage="Qualification", owner_id=None, **DEAL_DEFAULTS),
]
PARTNERS = [
    dict.fromkeys(SCHEMAS["partner_report"], "x") | overrides
    for overrides in (
        {"opportunity_id": "lost"},
        {"opportunity_id": "won", "partner": ""},
    )
]
RATE_RECORDS = [
    make_rate_record("four weeks old", 0.1, to_date=date(2016, 8, 4)),
    make_rate_record(
        "superseded", 0.9, to_date=date(2016, 8, 18), report_date=date(2016, 8, 18)
    ),
    make_rate_record("in percent", 90.0, to_date=date(2016, 8, 18)),
    make_rate_record("last week", 0.3, to_date=date(2016, 8, 25)),
    make_rate_record("this week", 0.5),
]
WRITE_RESULTS = [
    {"attempt_id": n, "operation": "update", "attempt_ts": datetime(2016, 1, 2, n + 1)}
    | {"record_id": "r", "response": response}
    for n, response in enumerate(
        [
            '{"success": true}',
            '{ "errors": [], "success": true }',
            '{"success": "true"}',
            '{"success": false, "errors": [{"statusCode": "FIRST"}, {"statusCode": "SECOND"}]}',
            '{"success": false, "errors": []}',
            '{"success": true}',
        ]
    )
]
EXPORT_LINES = [
    "Opportunity ID,Field / Event,Old Value,New Value,Edit Date,Age",
    "d,StageName,Qualification,Closed Won,10/1/2015,unreadable",
    "d,,Qualified,Closed Won,12/31/15,",
    "d,SDR Created By,Qualified,Rep C,10/1/2015,1",
    "d,StageName,Qualified,Rep A,9/30/2015,1",
]


class ExpectedResult(NamedTuple):
    """Expected rows of a job's output after filtering by `where` and selecting `columns`."""

    rows: list[tuple]
    columns: str = "*"
    where: str = "true"
    options: dict | None = None


CASES = {
    "approx_dwell_percentiles": ExpectedResult(
        [
            (2016, PROSPECT, 2, 0, 2, 2),
            (2016, QUALIFIED, 2, 10, 20, 20),
            (2016, SHORT_LIST, 1, 20, 20, 20),
        ]
    ),
    "column_completeness_report": ExpectedResult(
        [(1, "2015Q4", "Created", 1, 1, 1, 0), (2, "2016Q1", QUALIFIED, 2, 1, 1, 0)],
        "position fiscal_period old_value n_events n_field_event n_age n_owner_name",
    ),
    "creation_cohort_wins": ExpectedResult(
        [
            (JANUARY, 0, 3, 0, 0.0),
            *((JANUARY, months, 3, 1, 1 / 3) for months in range(1, 9)),
        ]
    ),
    "deal_milestones": ExpectedResult(
        [
            ("won", date(2016, 1, 3), None, date(2016, 2, 2), None, WON),
            ("lost", date(2016, 1, 5), None, None, date(2016, 1, 25), QUALIFIED),
            ("idle", None, None, None, None, None),
        ],
        "opportunity_id qualified_date buying_process_date won_date lost_date furthest_stage",
    ),
    "entries_by_month": ExpectedResult(
        list(enumerate([LOST, "Qualification", QUALIFIED, "Rep C", SHORT_LIST], 1)),
        "position new_value",
        "edit_month = 1 AND n_events = 1",
    ),
    "exclude_partner_deals": ExpectedResult(
        [("won",)] * 5 + [("gone",)] * 2, "opportunity_id"
    ),
    "extract_history": ExpectedResult(
        [
            (new_value,)
            for new_value in (
                None,
                QUALIFIED,
                SHORT_LIST,
                WON,
                *["Qualification"] * 2,
                LOST,
            )
        ],
        "new_value",
    ),
    "first_event_per_deal": ExpectedResult(
        [("won", None, 4), ("lost", "Prospecting", 2), ("gone", " qualified", 1)],
        "opportunity_id old_value n_events",
    ),
    "forward_transitions": ExpectedResult(
        [
            (PROSPECT, QUALIFIED, 0, 2, 2),
            (QUALIFIED, SHORT_LIST, 1, 1, 1),
            (SHORT_LIST, WON, 3, 1, 1),
        ],
        where="n_events > 0",
    ),
    "heavy_hitter_deals": ExpectedResult(
        [(DECEMBER, "won", 1, 1), (FEBRUARY, "won", 1, 1)]
        + [(JANUARY, "won", 3, 8), (JANUARY, "lost", 3, 8), (JANUARY, "gone", 2, 8)]
    ),
    "history_quality_audit": ExpectedResult(
        [
            (DECEMBER, 1, 1, 1, 0, 0, 0, 1),
            (JANUARY, 8, 7, 0, 1, 2, 0, 0),
            (FEBRUARY, 1, 1, 0, 0, 0, 0, 0),
        ]
    ),
    "loss_rate_by_stage": ExpectedResult(
        [
            ("2016Q2", PROSPECT, 2, 0, 0, 0, 0.0),
            ("2016Q2", QUALIFIED, 2, 0, 1, 20, 0.5),
            ("2016Q2", SHORT_LIST, 1, 0, 0, 0, 0.0),
        ]
    ),
    "owner_leaderboard": ExpectedResult(
        [(QUALIFIED, 1, "u1", "Owner One", 0.5, 1, 2)], options={"min_deals": 2}
    ),
    "probability_calibration": ExpectedResult(
        [
            (PROSPECT, 10, 2, 1, 0.5, 0.2),
            (QUALIFIED, 20, 2, 1, 0.5, 0.4),
            (SHORT_LIST, 50, 1, 1, 1.0, 0.5),
        ],
        where="n_closed > 0",
    ),
    "published_rate_trend": ExpectedResult(
        [(0.1, None, 0.1, 1), (0.3, None, 0.2, 2), (0.5, 0.2, 0.4, 2)],
        "conversion_rate weekly_change avg_4_weeks n_points",
    ),
    "rate_backfill_daily": ExpectedResult(
        [
            (date(2016, 4, day), *counts)
            for day, *counts in [(2, 0, 0), (3, 1, 1), (5, 1, 2)]
        ],
        "to_date numerator denominator",
        "stage = 'Qualified' AND string(to_date) IN ('2016-04-02', '2016-04-03', '2016-04-05')",
    ),
    "rates_partner_vs_direct": ExpectedResult(
        [
            ("direct", QUALIFIED, 1, 1),
            ("direct", SHORT_LIST, 1, 1),
            ("partner", QUALIFIED, 0, 1),
        ],
        "channel stage numerator denominator",
        "denominator > 0",
    ),
    "rates_with_skips_filled": ExpectedResult(
        [(QUALIFIED, 0.5, 1, 2, 0.5, 1, 2), (SHORT_LIST, 1.0, 1, 1, 1.0, 1, 1)]
        + [
            (skipped_stage, 0.0, 0, 0, 1.0, 1, 1)
            for skipped_stage in (BUYING, CHOSEN, NEGOTIATION, PO)
        ]
    ),
    "sales_cycle_length": ExpectedResult([(2016, "New Business", 1, 32.0, 32, 32)]),
    "stage_conversion_rate": ExpectedResult(
        [(QUALIFIED, 2, 0, 0.5, 1, 2)],
        where="denominator > 0",
        options={"cohort_end": date(2016, 1, 12), "conversion_end": date(2016, 1, 13)},
    ),
    "stage_intervals": ExpectedResult(
        [
            ("lost", 1, PROSPECT, QUALIFIED, 4),
            ("lost", 2, QUALIFIED, LOST, 20),
            ("lost", 3, LOST, None, None),
            ("idle", 1, QUALIFIED, None, None),
        ],
        "opportunity_id stay_no stage next_stage days",
        "opportunity_id <> 'won'",
    ),
    "stream_clean_history": ExpectedResult(
        [
            ("gone", " qualified", None),
            ("lost", PROSPECT, "u1"),
            ("lost", QUALIFIED, "u1"),
        ],
        "opportunity_id old_value owner_id",
        "opportunity_id <> 'won'",
    ),
    "stream_write_failure_rate": ExpectedResult(
        [(datetime(2016, 1, 1, 6), 5, 3, True), (datetime(2016, 1, 2, 6), 1, 0, False)]
        + [
            (datetime(2016, 1, *start), 6, 3, True)
            for start in [(1, 12), (1, 18), (2, 0)]
        ],
        "window_start n_attempts n_bad alert",
    ),
    "top_stage_paths": ExpectedResult(
        [
            ("won", 1, "Qualified > Short List > Closed Won", 1, 1.0),
            ("lost", 1, "Qualified > Closed Lost", 1, 1.0),
        ]
    ),
    "unknown_stage_values": ExpectedResult(
        [(" qualified", 1, 1, QUALIFIED, False), ("Rep C", 1, 1, None, True)]
    ),
    "wide_clean_history": ExpectedResult(
        [
            ("Created", 0, None, "FR", 0),
            (QUALIFIED, 2, 20, "FR", 2),
            (SHORT_LIST, 10, 50, "FR", 12),
        ]
        + [(WON, 20, 100, "FR", 32), ("Rep C", 0, None, None, None)],
        "new_value days_in_stage probability account_country age_days",
        "opportunity_id <> 'lost'",
    ),
    "write_outcomes": ExpectedResult(
        [("success", None, 3), ("unreadable", None, 1)]
        + [("failed", "FIRST", 1), ("failed", None, 1)],
        "outcome status_code n_attempts",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single small job leaves most cores idle."""
    source = write_warehouse(
        tmp_path_factory.mktemp("company"),
        field_history=HISTORY,
        opportunities=DEALS,
        partner_report=PARTNERS,
        published_rates=RATE_RECORDS,
        write_results=WRITE_RESULTS * 2,
        export_lines=[
            {"file_name": "a", "line_no": n, "line": line}
            for n, line in enumerate(EXPORT_LINES, 1)
        ],
    )
    catalog = jobs()

    def run_job(job, case):
        result_df = catalog[job](spark, source, **case.options or {})
        return collect_sorted_tuples(
            result_df.filter(case.where), *case.columns.split()
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {job: pool.submit(run_job, job, case) for job, case in CASES.items()}


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job].rows)
