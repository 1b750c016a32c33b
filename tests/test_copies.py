"""Test that target tables stay in sync with their source and jobs can safely share a target."""

import math
from datetime import date

import pytest

from funnelscope.catalog import jobs
from funnelscope.plans.published.maintenance import mirror_published_rates
from funnelscope.sinks.tables import read_current_rows
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    LOST,
    PROSPECT,
    QUALIFIED,
    make_deal,
    edit,
    make_rate_record,
    read_rows,
    write_warehouse,
)

HISTORY = [edit("a", "2016-01-01", PROSPECT, QUALIFIED)]
JULY_PARAMS = {"to_date": date(2016, 7, 7)}


@pytest.fixture
def weeks(tmp_path):
    """Return warehouse snapshots before and after updates, deletes and inserts of rates and deals."""
    unchanged = make_rate_record("same", math.nan, **JULY_PARAMS)
    rates_before = [
        unchanged,
        make_rate_record("changed", 0.23579, **JULY_PARAMS),
        make_rate_record("gone", 1 / 3, **JULY_PARAMS),
    ]
    rates_after = [
        unchanged,
        make_rate_record("changed", 0.123456, **JULY_PARAMS),
        make_rate_record("new", 2 / 3),
    ]
    deals_before = [make_deal("a"), make_deal("changed"), make_deal("gone")]
    deals_after = [
        make_deal("a", opp_name="renamed"),
        make_deal("changed", current_stage=LOST),
        make_deal("new"),
    ]
    return [
        write_warehouse(
            tmp_path / name,
            field_history=HISTORY,
            published_rates=rates,
            opportunities=deals,
        )
        for name, rates, deals in [
            ("before", rates_before, deals_before),
            ("after", rates_after, deals_after),
        ]
    ]


@pytest.mark.parametrize(
    "job",
    [
        "truncate_published_rates",
        "upsert_owner_rates",
        "dedupe_published_rates",
        "repair_published_rates",
        "merge_current_stage",
    ],
)
def test_rerun_applies_updates_deletes_and_inserts(spark, weeks, target, job):
    jobs()["upsert_owner_rates"](spark, weeks[0], target)
    jobs()[job](spark, weeks[0], target)
    assert_matches_sql_definition(jobs()[job](spark, weeks[1], target), weeks[1], job)


def test_outbox_contains_current_rates(spark, weeks, target):
    for source in weeks:
        jobs()["truncate_published_rates"](spark, source, target)
    schema = "Id string, ConversionRate__c double"
    outbox_df = spark.read.json(f"{target}/outbox/truncated-rates", schema)
    assert_same_rows(
        outbox_df, [("changed", 0.1234), ("new", 0.6666), ("same", math.nan)]
    )


def test_deduplication_excludes_records_without_id(spark, weeks, target):
    jobs()["upsert_owner_rates"](spark, weeks[0], target)
    result_df = jobs()["dedupe_published_rates"](spark, weeks[0], target)
    assert_matches_sql_definition(result_df, weeks[0], "dedupe_published_rates")


@pytest.mark.parametrize("commit", [1, 2])
def test_mirror_logs_changes_exactly_once_after_failed_commit(
    spark, weeks, target, commit
):
    mirror_published_rates(spark, weeks[0], target)
    with stopped_at_commit(commit):
        mirror_published_rates(spark, weeks[1], target)
    for _ in range(2):
        changelog_df = mirror_published_rates(spark, weeks[1], target)
        mirror_df = read_current_rows(spark, f"{target}/rate_mirror/table")
        assert_same_rows(mirror_df, read_rows(weeks[1], "published_rates"))
    assert collect_sorted_tuples(changelog_df.filter("read_no > 1")) == [
        (2, "changed", "updated", 0.23579, 0.123456),
        (2, "gone", "deleted", 1 / 3, None),
        (2, "new", "inserted", None, 2 / 3),
    ]
