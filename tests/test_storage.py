"""Test that table writes are atomic and that jobs which modify tables are idempotent."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from funnelscope import session
from funnelscope.operators import sizing
from funnelscope.plans.history import loading
from funnelscope.plans.published import delivery, maintenance
from funnelscope.sinks import tables
from funnelscope.sinks.tables import KeyedTable, VersionedTable, read_current_rows
from funnelscope.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.metrics import recorded_stages
from tests.support.stops import stopped_at_commit
from tests.support.tables import WON, make_deal, append_rows, edit, write_warehouse

SCHEMA = "key bigint, value bigint"


def make_key_value_df(spark, first_key, last_key, value=0):
    keys_df = spark.range(first_key, last_key + 1, numPartitions=1)
    return keys_df.selectExpr("id AS key", f"{value} AS value")


def test_writes_are_atomic_and_idempotent(spark, target):
    VersionedTable(spark, target, SCHEMA).append(
        make_key_value_df(spark, 1, 1), "first"
    )
    with stopped_at_commit(1):
        VersionedTable(spark, target, SCHEMA).replace(make_key_value_df(spark, 8, 9))
    table = VersionedTable(spark, target, SCHEMA)
    table.append(make_key_value_df(spark, 1, 1), "first")
    table.append(make_key_value_df(spark, 2, 2), "second")
    assert collect_sorted_tuples(table.read(), "key") == [(1,), (2,)]
    assert collect_sorted_tuples(table.read(before="second"), "key") == [(1,)]
    with pytest.raises(ValueError, match="label"):
        table.append(make_key_value_df(spark, 3, 3), "../elsewhere")


def test_compaction_preserves_upserts_and_deletes(spark, target):
    table = KeyedTable(spark, target, SCHEMA, ["key"])
    expected = {}
    for step in range(20):
        first_key = step * 7 % 11
        updates_df = make_key_value_df(spark, first_key, first_key + 2, step)
        replaced_df = make_key_value_df(spark, first_key + 2, first_key + 3)
        table.upsert(updates_df, f"step-{step}", replacing=replaced_df)
        previous = expected
        expected = {**expected, **dict.fromkeys(range(first_key, first_key + 3), step)}
        expected.pop(first_key + 3, None)
    assert (
        dict(collect_sorted_tuples(table.read()))
        == dict(collect_sorted_tuples(read_current_rows(spark, target)))
        == expected
    )
    assert dict(collect_sorted_tuples(table.read(before="step-19"))) == previous
    assert len(table.read().inputFiles()) < 10


def test_tiered_compaction_does_not_rewrite_older_tiers(spark, target, monkeypatch):
    monkeypatch.setattr(tables, "_MERGED_AT_ONCE", 3)
    table = VersionedTable(spark, target, SCHEMA)
    for step in range(14):
        table.append(make_key_value_df(spark, step, step), f"step-{step}")
    assert (
        len(table.folders()) == 4 and table.folders()[0] == table.folders("step-10")[0]
    )
    assert collect_sorted_tuples(read_current_rows(spark, target), "key") == [
        (step,) for step in range(14)
    ]
    assert table.read(before="step-9").count() == 9


def test_point_lookup_avoids_full_table_scan(spark, target):
    non_adaptive_spark = spark.newSession()
    non_adaptive_spark.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(non_adaptive_spark, target, SCHEMA, ["key"])
    table.upsert(make_key_value_df(non_adaptive_spark, 1, 1_000_000), "all")
    matched_df = table.read(
        matching=make_key_value_df(non_adaptive_spark, 7, 7).select("key")
    )
    assert matched_df.collect() == [(7, 0)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 50_000
    )


def test_rate_truncation_is_idempotent_and_preserves_other_columns(
    spark, awkward, target
):
    with stopped_at_commit(1):
        maintenance.truncate_published_rates(spark, awkward, target)
    first_run_df = maintenance.truncate_published_rates(spark, awkward, target)
    assert (
        maintenance.truncate_published_rates(spark, awkward, target)
        .filter("changed")
        .isEmpty()
    )

    stored_df = maintenance.open_published_store(spark, target).read()
    original_df = Warehouse(spark, awkward).table("published_rates")
    assert_same_rows(
        stored_df.drop("conversion_rate"), original_df.drop("conversion_rate")
    )
    rates_df = first_run_df.select("record_id", "conversion_rate")
    assert_same_rows(stored_df.select(rates_df.columns), rates_df)
    outbox_schema = "Id string, ConversionRate__c double"
    assert_same_rows(
        spark.read.json(f"{target}/outbox/truncated-rates", outbox_schema), rates_df
    )


def test_upsert_owner_rates_is_idempotent(spark, awkward, target):
    maintenance.upsert_owner_rates(spark, awkward, target)
    snapshot_df = maintenance.open_published_store(spark, target).read()
    rerun_df = maintenance.upsert_owner_rates(spark, awkward, target)
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert_same_rows(
        maintenance.open_published_store(spark, target).read(), snapshot_df
    )


def test_dedupe_retains_or_deletes_every_record(spark, awkward, target):
    retained_df = maintenance.dedupe_published_rates(spark, awkward, target).select(
        "record_id"
    )
    deleted_df = spark.read.json(f"{target}/outbox/deletes")
    original_df = Warehouse(spark, awkward).table("published_rates").select("record_id")
    assert_same_rows(retained_df.union(deleted_df), original_df)


def test_retries_are_queued_once(spark, awkward, target):
    for _ in range(2):
        retries_df = delivery.crm_retry_outbox(spark, awkward, target)
    queued_df = spark.read.json(f"{target}/outbox/retries")
    assert_same_rows(queued_df.select("Id"), retries_df.select("record_id"))


def test_history_load_resumes_and_deduplicates_redelivered_rows(spark, awkward, target):
    with stopped_at_commit(3):
        loading.incremental_history_load(spark, awkward, target)
    committed_dirs = loading.open_history_store(spark, target).folders()
    loading.incremental_history_load(spark, awkward, target)
    store = loading.open_history_store(spark, target)
    assert len(committed_dirs) == 2 and store.folders()[:2] == committed_dirs
    history_df = Warehouse(spark, awkward).history
    loading.load_batch(store, history_df, batch="again", label="again")
    result_df = loading.incremental_history_load(spark, awkward, target)
    assert_matches_sql_definition(result_df, awkward, "incremental_history_load")
    stored_df = read_current_rows(spark, f"{target}/stored_history")
    assert_same_rows(stored_df.drop("batch", "edit_month"), history_df.distinct())


def test_history_load_completes_partially_loaded_month(spark, tmp_path, target):
    initial_edit = edit("a", "2016-01-01", None, None, loaded="2016-07-02")
    source = write_warehouse(tmp_path / "in", field_history=[initial_edit])
    loading.incremental_history_load(spark, source, target)
    append_rows(
        source, "field_history", [initial_edit, edit("b", "2016-07-30", None, None)]
    )
    result_df = loading.incremental_history_load(spark, source, target)
    assert_matches_sql_definition(result_df, source, "incremental_history_load")


def test_history_load_bounds_rows_per_task(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    two_partition_spark = spark.newSession()
    two_partition_spark.conf.set("spark.sql.shuffle.partitions", "2")
    skewed_edits = [
        edit(f"d{n}" if n % 3 else "hot", "2016-01-01", None, None)
        for n in range(3_000)
    ]
    late_edits = [
        edit(f"d{n}", "2016-01-02", None, None, loaded="2016-07-02")
        for n in range(1_000)
    ]
    source = write_warehouse(
        tmp_path / "in",
        field_history=skewed_edits + late_edits + skewed_edits[:1] * 2_000,
    )
    with recorded_stages(two_partition_spark) as stages:
        result_df = loading.incremental_history_load(
            two_partition_spark, source, target
        )
        result_df.collect()
    assert_matches_sql_definition(result_df, source, "incremental_history_load")
    # Check only shuffle stages: sample, count and write stages buffer few rows or spill to disk.
    shuffle_stages = [
        stage for stage in stages if stage.n_tasks > 1 and stage.shuffled_rows > 500
    ]
    assert (
        shuffle_stages and max(stage.most_rows_held for stage in shuffle_stages) < 400
    )


def test_merge_current_stage_is_idempotent(spark, awkward, target):
    assert (
        not loading.merge_current_stage(spark, awkward, target)
        .filter("updated")
        .isEmpty()
    )
    assert (
        loading.merge_current_stage(spark, awkward, target).filter("updated").isEmpty()
    )
    stored_df = read_current_rows(spark, f"{target}/opportunities")
    updated_columns = ["current_stage", "last_modified_ts"]
    assert_same_rows(
        stored_df.drop(*updated_columns),
        Warehouse(spark, awkward).deals.drop(*updated_columns),
    )


def test_merge_current_stage_inserts_new_deals(spark, tmp_path, target):
    source = write_warehouse(
        tmp_path / "in", field_history=[edit("old", "2016-01-01", None, WON)]
    )
    loading.merge_current_stage(spark, source, target)
    append_rows(source, "opportunities", [make_deal("new")])
    append_rows(source, "field_history", [edit("new", "2016-02-01", None, WON)])
    merged_df = loading.merge_current_stage(spark, source, target)
    assert collect_sorted_tuples(merged_df, "opportunity_id", "updated") == [
        ("new", True),
        ("old", False),
    ]


def test_temporary_steps_deletes_only_data_materialized_in_scope(spark):
    outer_df = session.materialize(spark.range(2))
    with session.temporary_steps(spark):
        inner_df = session.materialize(spark.range(3))
        temp_dir = Path(urlparse(inner_df.inputFiles()[0]).path).parent
        assert inner_df.count() == 3
    assert not temp_dir.exists()
    assert outer_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_temp_dir(configured_spark, "step").startswith(
        "hdfs:///shared/funnelscope/step-"
    )
