"""Tests for bitmap operations against Python sets, and for rates stored with their deal ID sets."""

from datetime import date
from random import Random

from pyspark.sql import functions as F

from funnelscope.catalog import jobs
from funnelscope.functions.columns import alias_columns
from funnelscope.operators import bitmaps
from funnelscope.plans.rates.id_sets import (
    open_id_set_store,
    store_rate_id_sets,
    weekly_rate_id_sets,
)
from tests.support.compare import (
    query_with_definitions,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.tables import BUYING, PROSPECT, QUALIFIED, edit, write_warehouse


def test_bitmap_cardinality_members_and_diff_match_python_sets(spark):
    rng = Random(1)
    boundary_ids = {1, 8, 9, 64, 65, 32_768, 32_769, 2**40, 2**63 - 1}
    left_ids = (
        boundary_ids | set(rng.sample(range(1, 100_000), 5_000)) | set(range(200, 400))
    )
    right_ids = set(rng.sample(sorted(left_ids), 2_000)) | {2, 10**12}
    rows = [(n, n in left_ids, n in right_ids) for n in left_ids | right_ids] * 2
    ids_df = spark.createDataFrame(rows, "number long, one boolean, other boolean")
    bitmap_aggs = {
        name: bitmaps.bitmap_agg("number", F.col(name)) for name in ("one", "other")
    }
    bitmaps_df = ids_df.groupBy(bitmaps.bitmap_bucket("number")).agg(
        *alias_columns(**bitmap_aggs)
    )
    assert tuple(bitmaps_df.agg(*map(bitmaps.set_size, bitmap_aggs)).first()) == (
        len(left_ids),
        len(right_ids),
    )
    assert collect_sorted_tuples(bitmaps.members(bitmaps_df, *bitmap_aggs)) == sorted(
        set(rows)
    )
    diff_df = bitmaps.diff_bitmaps(bitmaps_df, [("one", "other")])
    assert collect_sorted_tuples(diff_df) == [
        (n, n in left_ids, n in right_ids) for n in sorted(left_ids ^ right_ids)
    ]


def test_stored_id_sets_decode_to_cohort_members(spark, sample, target):
    rates_df = store_rate_id_sets(spark, sample, target, anchor=date(2016, 9, 1))
    rate_columns = "to_date, stage, conversion_rate, numerator, denominator"
    assert_same_rows(
        rates_df,
        query_with_definitions(sample, f"SELECT {rate_columns} FROM weekly_rates"),
    )
    members_query = (
        "SELECT to_date, stage, opportunity_id, converted_ts IS NOT NULL "
        "FROM weekly_members SEMI JOIN reported_deals USING (opportunity_id)"
    )
    assert_same_rows(
        open_id_set_store(spark, target).members(),
        query_with_definitions(sample, members_query),
    )
    latest_df = rates_df.filter("to_date = '2016-09-01'")
    assert_same_rows(
        latest_df.select("stage", "denominator"), jobs()["cohort_size"](spark, sample)
    )


def test_tracks_cohort_entry_conversion_reversal_and_exit(spark, tmp_path):
    history = [
        edit("d", "2015-01-01", PROSPECT, QUALIFIED),
        edit("d", "2015-04-09 00:00:01", QUALIFIED, BUYING),
        edit("d", "2015-05-01", BUYING, QUALIFIED),
    ]
    changes_df = weekly_rate_id_sets(
        spark, write_warehouse(tmp_path, field_history=history), weeks=80
    )
    assert collect_sorted_tuples(
        changes_df.filter(F.col("stage") == QUALIFIED).drop("stage", "opportunity_id")
    ) == [
        (date(2015, 4, 2), "out", "unconverted", 0.0, 0, 1),
        (date(2015, 4, 16), "unconverted", "converted", 1.0, 1, 1),
        (date(2016, 4, 14), "converted", "unconverted", 0.0, 0, 1),
        (date(2016, 5, 5), "unconverted", "out", 0.0, 0, 0),
    ]


def test_rerun_overwrites_its_dates_and_keeps_other_dates_decodable(
    spark, tmp_path, empty, target
):
    def run(deal_ids, day, weeks):
        history = [
            edit(deal_id, "2016-01-01", PROSPECT, QUALIFIED) for deal_id in deal_ids
        ]
        source = write_warehouse(tmp_path / deal_ids, field_history=history)
        store_rate_id_sets(
            spark, source, target, anchor=date(2016, 9, day), weeks=weeks
        )

    run("mn", 15, weeks=3)
    run("aMn", 22, weeks=2)
    store_rate_id_sets(spark, empty, target, anchor=date(2016, 9, 8), weeks=1)
    store = open_id_set_store(spark, target)
    assert collect_sorted_tuples(
        store.members().select(F.day("to_date"), "opportunity_id")
    ) == [
        (day, deal_id)
        for day, deal_ids in ((1, "mn"), (15, "Man"), (22, "Man"))
        for deal_id in deal_ids
    ]
    assert store.rates().count() == 4 * 6


def test_anchor_defaults_to_run_date(spark, empty):
    start_date = date.today()
    (row,) = set(
        collect_sorted_tuples(store_rate_id_sets(spark, empty, weeks=1), "to_date")
    )
    assert start_date <= row[0] <= date.today()
