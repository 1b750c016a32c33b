"""Test conversion rates against hand-computed cases, and test snapshot storage."""

import json
import math
from datetime import date
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from funnelscope.plans.rates import backfill, owners, ranges, uncertainty
from funnelscope.sinks.files import overwrite_snapshot_partitions
from funnelscope.sources.warehouse import Warehouse
from tests.support.compare import (
    query_with_definitions,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.tables import (
    BUYING,
    LOST,
    NEGOTIATION,
    PO,
    PROSPECT,
    QUALIFIED,
    SHORT_LIST,
    WON,
    edit,
    write_warehouse,
)

COUNT_COLUMNS = ("numerator", "denominator")


@pytest.fixture(scope="module")
def boundaries(tmp_path_factory):
    """Write boundary cases for anchor 2016-09-01 (window start 2015-09-01, cohort end 2016-06-01)."""
    history = [
        edit("former names", "2015-09-01 00:00", None, None, "created"),
        edit("former names", "2015-09-01 00:00", "Prospecting", "Qualification"),
        edit("former names", "2015-10-01 09:00", QUALIFIED, BUYING),
        edit("former names", "2015-11-01 09:00", BUYING, QUALIFIED),
        edit("former names", "2015-12-01 09:00", QUALIFIED, BUYING),
        edit("skips to a win", "2016-01-10 09:00", QUALIFIED, WON),
        edit("just in time", "2016-06-01 23:00", PROSPECT, QUALIFIED),
        edit("just in time", "2016-09-01 00:00", QUALIFIED, SHORT_LIST),
        edit("joins too late", "2016-06-02 00:00", PROSPECT, QUALIFIED),
        edit("joins too late", "2016-07-01 09:00", QUALIFIED, BUYING),
        edit("converts too late", "2016-03-01 09:00", PROSPECT, QUALIFIED),
        edit("converts too late", "2016-09-01 10:00", QUALIFIED, BUYING),
        edit("idle", "2015-08-31 23:59", PROSPECT, QUALIFIED),
        edit("lost", "2016-02-01 09:00", SHORT_LIST, LOST),
        edit("two cohorts", "2016-02-01 09:00", NEGOTIATION, PO),
        edit("two cohorts", "2016-08-01 09:00", PO, WON),
        edit("staff name", "2016-02-01 09:00", QUALIFIED, "Rep A"),
    ]
    return write_warehouse(tmp_path_factory.mktemp("boundaries"), field_history=history)


def test_failed_write_leaves_existing_snapshots_unchanged(spark, target):
    def build_weekly_snapshots(value_expr):
        to_date_expr = "DATE '2016-09-01' + 7 * CAST(id AS int) AS to_date"
        return spark.range(0, 4, numPartitions=1).selectExpr(
            to_date_expr, f"{value_expr} AS figure"
        )

    stored_rows = collect_sorted_tuples(
        overwrite_snapshot_partitions(build_weekly_snapshots("1"), target)
    )
    with pytest.raises(Exception, match="stopped by the test"):
        overwrite_snapshot_partitions(
            build_weekly_snapshots("IF(id < 3, 2, raise_error('stopped by the test'))"),
            target,
        )
    assert (
        collect_sorted_tuples(spark.read.parquet(target), "to_date", "figure")
        == stored_rows
    )


@pytest.mark.parametrize("job", [owners.rate_by_owner, backfill.rate_backfill_by_owner])
def test_rerun_on_empty_input_clears_stale_owner_rates(
    spark, boundaries, empty, target, job
):
    assert job(spark, boundaries, target).count() > 0
    assert job(spark, empty, target).count() == 0


@pytest.mark.parametrize(("start", "end"), [(None, 1), (9, "1"), (9.5, 1), (1, 9)])
def test_range_report_rejects_invalid_offsets(spark, empty, start, end):
    with pytest.raises(ValueError):
        ranges.rate_table_for_range(
            spark, empty, from_months_ago=start, to_months_ago=end
        )


def test_range_report_filters_by_stage(spark, boundaries):
    rates_df = ranges.rate_table_for_range(spark, boundaries, stage="Qualification")
    assert collect_sorted_tuples(rates_df, "stage", *COUNT_COLUMNS) == [
        (QUALIFIED, 2, 5)
    ]


def test_sample_is_deterministic_ten_percent_of_deals_with_full_history(
    spark, sample, target
):
    sampled_rates_df = uncertainty.sampled_rate_snapshot(spark, sample, target)
    full_rates = {
        row["stage"]: row for row in query_with_definitions(sample, "FROM latest_rates")
    }
    for row in collect_dicts(sampled_rates_df):
        for column in COUNT_COLUMNS:
            total = full_rates[row["stage"]][column]
            assert abs(row[column] - total / 10) <= 1.5 * math.sqrt(total) + 2
    sampled_history_df = spark.read.parquet(f"{target}/sampled_history")
    history_df = Warehouse(spark, sample).history
    assert (
        history_df.join(sampled_history_df, "opportunity_id", "left_semi").count()
        == sampled_history_df.count()
    )
    assert_same_rows(uncertainty.sampled_rate_snapshot(spark, sample), sampled_rates_df)


@pytest.mark.parametrize("warehouse", ["boundaries", "sample"])
def test_intervals_match_exact_binomial_quantiles(spark, request, warehouse):
    rows = collect_dicts(
        uncertainty.rate_bootstrap_intervals(spark, request.getfixturevalue(warehouse))
    )
    assert len(rows) == 6
    for row in rows:
        n = row["denominator"]
        p = Fraction(row["numerator"], n or 1)
        cdf = list(
            accumulate(
                math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
            )
        )
        for column, level in (("rate_low", 0.025), ("rate_high", 0.975)):
            assert row[column] == sum(prob < level for prob in cdf) / (n or 1)
