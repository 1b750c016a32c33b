"""Test that hot keys and heavily duplicated rows are spread across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelscope.operators import sizing
from funnelscope.operators.estimates import input_bytes, is_broadcastable
from funnelscope.operators.skew import probe, salted_join
from funnelscope.operators.tallies import count_edits_and_deals
from funnelscope.operators.timeline import (
    deduplicate_edits,
    build_validity_intervals,
    with_previous_values,
)
from funnelscope.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.metrics import recorded_stages

N_ROWS = 30_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with 16 shuffle partitions and with AQE and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module", params=["over time", "at one instant", "copies"])
def edits(request, session):
    """Return a skewed edit log in which one hot deal has a third of the rows."""
    is_hot = "id % 3 = 0"
    seconds_expr, seq_expr = {
        "over time": ("id * 7919 % 5000", "id"),
        "at one instant": ("0", "id"),
        "copies": ("0", "0"),
    }[request.param]
    return session.range(0, N_ROWS, numPartitions=40).selectExpr(
        f"IF({is_hot}, 'hot', CAST(id % 4000 AS string)) AS opportunity_id",
        f"IF({is_hot}, {seq_expr}, id) AS event_seq",
        f"TIMESTAMP_NTZ '2016-01-01' + IF({is_hot}, {seconds_expr}, id % 7) * INTERVAL 1 SECOND AS edit_ts",
        "event_seq % 5 AS old_value",
        "event_seq % 11 AS new_value",
    )


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def deals_of(session):
    id_expr = "IF(id = 0, 'hot', CAST(id * 2 AS string)) AS opportunity_id"
    return session.range(2500).selectExpr(id_expr, "id AS current")


def test_previous_values_match_window_lag(edits):
    deal_window = Window.partitionBy("opportunity_id").orderBy("edit_ts", "event_seq")
    lag_cols = [
        F.lag(name).over(deal_window) for name in ("edit_ts", "event_seq", "new_value")
    ]
    assert_same_rows(
        with_previous_values(edits, ["new_value"]),
        edits.distinct().select("*", *lag_cols),
    )


def test_validity_intervals_are_numbered_across_slices(session, edits):
    deals_df = deals_of(session)
    intervals_df = build_validity_intervals(edits, deals_df, "current", numbered=True)
    deal_window = Window.partitionBy("opportunity_id").orderBy("edit_ts", "event_seq")
    matched_edits_df = edits.distinct().join(deals_df, "opportunity_id", "left_semi")
    expected_df = matched_edits_df.select(
        "opportunity_id",
        F.row_number().over(deal_window) + 1,
        "new_value",
        F.lead("edit_ts").over(deal_window),
    )
    actual_df = intervals_df.filter("span_no > 1").select(
        "opportunity_id", "span_no", "value", "valid_to"
    )
    assert_same_rows(actual_df, expected_df)
    assert intervals_df.filter("span_no = 1").count() == deals_df.count()


def test_deduplication_spreads_hot_deal_across_partitions(edits):
    assert largest_partition_share(deduplicate_edits(edits)) < 0.15


def test_distinct_counts_keep_rows_per_task_bounded(session, edits, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    # Inputs that are not file-backed are counted rather than estimated, so the row count is exact.
    counts_df = count_edits_and_deals(edits.checkpoint(), ["old_value"])
    with recorded_stages(session) as stages:
        counts = counts_df.collect()
    expected_aggs = map(F.count_distinct, ["event_seq", "opportunity_id"])
    assert_same_rows(counts, edits.groupBy("old_value").agg(*expected_aggs))
    assert max(stage.most_rows_held for stage in stages) < 2 * sizing.ROWS_PER_TASK


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(session, edits, how):
    deals_df = deals_of(session)
    salted_df = salted_join(
        edits, deals_df, ["opportunity_id"], how, spread_by="event_seq"
    )
    assert_same_rows(salted_df, edits.join(deals_df, "opportunity_id", how))
    assert largest_partition_share(salted_df) < 0.15


@pytest.mark.parametrize("operator", ["slices", "salts"])
def test_partitioning_is_deterministic_when_lost_shuffle_files_are_recomputed(
    session, edits, operator
):
    deals_df = deals_of(session)
    sc = session.sparkContext
    if operator == "slices":
        result_df = deduplicate_edits(edits, deals_df)
    else:
        result_df = salted_join(
            edits, deals_df, ["opportunity_id"], "left", spread_by="event_seq"
        )
    rows_before_loss = sc.runJob(result_df.rdd, list, list(range(8)))
    (executor,) = sc._jsc.sc().env().blockManager().master().getStorageStatus()
    tracker = sc._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(executor.blockManagerId().executorId())
    assert_same_rows(
        rows_before_loss + sc.runJob(result_df.rdd, list, list(range(8, 16))), result_df
    )


def test_salted_join_spreads_null_keys_across_partitions(session):
    facts_df = session.range(N_ROWS).selectExpr("IF(id % 2 = 0, NULL, id) AS key", "id")
    lookup_df = session.range(100).toDF("key")
    joined_df = salted_join(facts_df, lookup_df, ["key"], "left", spread_by="id")
    assert joined_df.count() == N_ROWS
    assert largest_partition_share(joined_df) < 0.15
    with pytest.raises(ValueError, match="cannot be"):
        salted_join(facts_df, lookup_df, ["key"], "full", spread_by="id")


def test_hot_deals_are_detected_in_single_scan(session, sample):
    history_df = Warehouse(session, sample).history
    sc = session.sparkContext
    sc.setJobGroup("cuts", "finding the cuts")
    try:
        deduplicate_edits(history_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("cuts")) == 1
    assert probe(history_df).count() == 16**3


def test_input_size_is_unknown_without_statistics(session):
    assert input_bytes(object()) is None and not is_broadcastable(object())
    assert input_bytes(session.createDataFrame([(1,)], "id int")) is None
