"""Test that an organized (bucketed) warehouse matches its source with fewer scans and shuffles."""

import re
import shutil
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from funnelscope.catalog import jobs
from funnelscope.operators import skew, timeline
from funnelscope.operators.estimates import input_bytes
from funnelscope.operators.skew import max_sample_size
from funnelscope.plans.history.organizing import deliver_edits, organize_warehouse
from funnelscope.sinks.layout import compute_bucket_count
from funnelscope.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.metrics import run_and_measure
from tests.support.tables import (
    PROSPECT,
    QUALIFIED,
    make_deal,
    append_rows,
    edit,
    read_rows,
    write_rows,
    write_warehouse,
)


def organize(spark, source, warehouse_dir):
    organize_warehouse(spark, source, str(warehouse_dir), n_buckets=4)
    return str(warehouse_dir)


def add(spark, warehouse_dir, edits, tmp_path):
    write_rows(tmp_path / "new.parquet", "field_history", edits)
    return deliver_edits(spark, warehouse_dir, edits=str(tmp_path / "new.parquet"))


def flood(deal_id, year, n_edits):
    timestamps = (datetime(year, 1 + n % 12, 1 + n % 28) for n in range(n_edits))
    return [edit(deal_id, ts, PROSPECT, QUALIFIED) for ts in timestamps]


@pytest.fixture(scope="module")
def organized(spark, sample, tmp_path_factory):
    return organize(
        spark, sample, tmp_path_factory.mktemp("organized") / "it's a folder"
    )


@pytest.fixture(scope="module")
def flooded_log():
    """Return a skewed edit log in which one hot deal has a third of the rows."""
    return flood("hot", 2015, 1_000) + [
        row for n in range(400) for row in flood(f"d{n}", 2015, 5)
    ]


@pytest.fixture(scope="module")
def flooded(spark, flooded_log, tmp_path_factory):
    source = write_warehouse(
        tmp_path_factory.mktemp("plain"), field_history=flooded_log
    )
    return organize(spark, source, tmp_path_factory.mktemp("flooded"))


@pytest.fixture(scope="module")
def calm(spark, sample, tmp_path_factory):
    """Organize the sample warehouse, excluding the edits of hot deals."""
    history = read_rows(sample, "field_history")
    edit_counts = Counter(row["opportunity_id"] for row in history)
    unskewed_history = [
        row for row in history if edit_counts[row["opportunity_id"]] < 50
    ]
    tables = {name: read_rows(sample, name) for name in ("opportunities", "owners")}
    source = write_warehouse(
        tmp_path_factory.mktemp("plain"), field_history=unskewed_history, **tables
    )
    return organize(spark, source, tmp_path_factory.mktemp("calm"))


@pytest.fixture(scope="module")
def delivered_late(spark, awkward, tmp_path_factory):
    """Organize every other edge-case edit, then append the rest along with a new hot deal."""
    base_dir = tmp_path_factory.mktemp("late")
    history = read_rows(awkward, "field_history")
    tables = {name: read_rows(awkward, name) for name in ("opportunities", "owners")}
    edit_counts = Counter(row["opportunity_id"] for row in history[::2])
    known_ids = sorted(
        edit_counts.keys() & {row["opportunity_id"] for row in tables["opportunities"]}
    )
    late_edits = (
        history[1::2]
        + history[::7]
        + flood(min(known_ids, key=edit_counts.get), 2016, 1_000)
    )
    initial_source = write_warehouse(
        base_dir / "first", field_history=history[::2], **tables
    )
    full_source = write_warehouse(
        base_dir / "whole", field_history=history[::2] + late_edits, **tables
    )
    add(
        spark,
        organize(spark, initial_source, base_dir / "organized"),
        late_edits,
        base_dir,
    )
    return full_source, str(base_dir / "organized")


@pytest.mark.parametrize(
    "job",
    [
        "filter_trailing_window",
        "join_opportunities",
        "extract_history",
        "export_clean_history",
        "stream_deal_state",
    ],
)
def test_results_match_source_warehouse(shuffling, sample, organized, job):
    assert_matches_sql_definition(jobs()[job](shuffling, organized), sample, job)


@pytest.mark.parametrize(
    "job",
    [
        "days_in_stage",
        "stage_intervals",
        "stalled_deals",
        "expand_skipped_stages",
        "first_event_per_deal",
        "column_completeness",
        "history_quality_audit",
        "history_chain_breaks",
        "rate_by_owner_at_the_time",
        "cohort_histories",
        "reopened_deals",
    ],
)
def test_stored_sample_avoids_sampling_scan(
    shuffling, sample, organized, monkeypatch, job
):
    def input_bytes_unless_history(df):
        assert not any("field_history" in path for path in df.inputFiles())
        return input_bytes(df)

    monkeypatch.setattr(skew, "input_bytes", input_bytes_unless_history)
    assert_matches_sql_definition(jobs()[job](shuffling, organized), sample, job)


@pytest.mark.parametrize(
    "job",
    [
        "rate_backfill_daily",
        "cohort_id_sets",
        "losses_by_fiscal_quarter",
        "column_completeness",
        "stage_intervals",
        "history_chain_breaks",
        "expand_skipped_stages",
        "quarter_forecast_review",
        "extract_history",
    ],
)
def test_incremental_load_matches_full_history(shuffling, delivered_late, job):
    full_source, warehouse_dir = delivered_late
    assert_matches_sql_definition(
        jobs()[job](shuffling, warehouse_dir), full_source, job
    )


def test_regular_and_hot_splits_contain_each_edit_and_deal_once(spark, delivered_late):
    full_source, warehouse_dir = delivered_late
    regular, hot = Warehouse(spark, warehouse_dir).shares
    assert_same_rows(
        regular.history.union(hot.history), read_rows(full_source, "field_history")
    )
    assert_same_rows(
        regular.deals.union(hot.deals), read_rows(full_source, "opportunities")
    )
    assert regular.history.join(hot.history, "opportunity_id", "left_semi").isEmpty()
    assert (
        max(
            collect_sorted_tuples(
                regular.history.groupBy("opportunity_id").count(), "count"
            )
        )[0]
        < 1_000
    )


@pytest.mark.parametrize(
    "job",
    [
        "losses_by_fiscal_year",
        "column_completeness",
        "days_in_stage",
        "first_event_per_deal",
        "stage_survival_curves",
        "unfiltered_cohorts",
        "quarter_forecast_review",
    ],
)
def test_bucketed_deals_are_not_shuffled(shuffling, calm, job):
    metrics = run_and_measure(jobs()[job](shuffling, calm))
    assert metrics.log_rows > 1_000 and metrics.shuffled_with("opportunity_id") == 0


@pytest.mark.parametrize("job", ["rate_backfill_daily"])
def test_rate_jobs_shuffle_deals_for_owner_join_but_not_edits(shuffling, calm, job):
    metrics = run_and_measure(jobs()[job](shuffling, calm))
    shuffled_columns = " ".join(
        columns for columns, _ in metrics.shuffles if "opportunity_id" in columns
    )
    assert metrics.log_rows > 1_000
    assert set(re.findall(r"(\w+):", shuffled_columns)) == {
        "opportunity_id",
        "owner_id",
        "_salt",
    }


def test_only_appended_edits_are_shuffled_into_buckets(shuffling, calm, tmp_path):
    warehouse_dir = str(shutil.copytree(calm, tmp_path / "grown"))
    deal_ids = [row["opportunity_id"] for row in read_rows(calm, "opportunities")[:30]]
    add(
        shuffling,
        warehouse_dir,
        [row for deal_id in deal_ids for row in flood(deal_id, 2016, 2)],
        tmp_path,
    )
    window_jobs = "days_in_stage", "column_completeness", "stage_survival_curves"
    for job in (
        "join_opportunities",
        "unfiltered_cohorts",
        "quarter_forecast_review",
        *window_jobs,
    ):
        assert (
            run_and_measure(jobs()[job](shuffling, warehouse_dir)).shuffled_with(
                "opportunity_id"
            )
            == 60
        )


def test_join_handles_mismatched_bucket_counts(shuffling, flooded, tmp_path):
    warehouse_dir = tmp_path / "mixed"
    rebucketed_dir = tmp_path / "other"
    organize_warehouse(shuffling, flooded, str(rebucketed_dir), n_buckets=3)
    shutil.copytree(
        flooded, warehouse_dir, ignore=shutil.ignore_patterns("opportunities.parquet")
    )
    shutil.copytree(
        rebucketed_dir / "opportunities.parquet",
        warehouse_dir / "opportunities.parquet",
    )
    assert jobs()["join_opportunities"](shuffling, str(warehouse_dir)).count() == 3_000


def test_only_hot_deal_is_shuffled_and_salted(spark, flooded, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = jobs()["join_opportunities"](session, flooded)
    joined_df.explain()
    bucketed_plan, hot_plan = re.split(
        r"^\+- ", capsys.readouterr().out, flags=re.MULTILINE
    )
    assert (
        bucketed_plan.count("Bucketed: true") == 2
        and "Exchange" not in bucketed_plan
        and "_salt" in hot_plan
    )
    assert run_and_measure(joined_df).shuffled_with("edit_ts") == 1_000
    hot_df = joined_df.withColumn("task", F.spark_partition_id()).filter(
        "opportunity_id = 'hot'"
    )
    assert max(collect_sorted_tuples(hot_df.groupBy("task").count(), "count"))[0] < 300


def test_window_job_scans_history_once_and_splits_hot_deal(spark, flooded, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        timeline, "probe", lambda df: pytest.fail("the log was sampled")
    )
    durations_df = jobs()["days_in_stage"](session, flooded)
    assert run_and_measure(durations_df).log_rows == 3_000
    assert (
        max(
            collect_sorted_tuples(
                durations_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        < 700
    )


def test_jobs_read_appended_edits_and_replaced_deal_table(
    shuffling, flooded, flooded_log, tmp_path
):
    warehouse_dir = str(tmp_path / "changed")
    shutil.copytree(
        flooded, warehouse_dir, ignore=shutil.ignore_patterns("opportunities.parquet")
    )
    delivered_edits = flood("new flood", 2016, 900) + flooded_log[::9]
    raw_edits = flood("d7", 2016, 30)
    deals = [
        make_deal(deal_id, deal_type="Renewal")
        for deal_id in ("hot", "new flood", "d7", "d8")
    ]
    add(shuffling, warehouse_dir, delivered_edits, tmp_path)
    append_rows(warehouse_dir, "field_history", raw_edits)
    append_rows(warehouse_dir, "opportunities", deals)
    history = flooded_log + delivered_edits + raw_edits
    reference_source = write_warehouse(
        tmp_path / "plain", field_history=history, opportunities=deals
    )
    for job in ("days_in_stage", "filter_trailing_window", "join_opportunities"):
        assert_matches_sql_definition(
            jobs()[job](shuffling, warehouse_dir), reference_source, job
        )


def test_stored_sample_includes_new_hot_deal_and_stays_bounded(
    spark, flooded, tmp_path
):
    warehouse_dir = str(shutil.copytree(flooded, tmp_path / "grown"))
    assert add(spark, warehouse_dir, flood("new", 2016, 9_000), tmp_path).count() == 12
    sample_df = Warehouse(spark, warehouse_dir).history_sample()
    counts = dict(collect_sorted_tuples(sample_df.groupBy("opportunity_id").count()))
    assert (
        sum(counts.values()) == max_sample_size(sample_df)
        and 6 < counts["new"] / counts["hot"] < 13
    )


def test_hot_deal_appended_without_sample_is_split(spark, flooded, tmp_path):
    session = spark.newSession()
    warehouse_dir = str(shutil.copytree(flooded, tmp_path / "grown"))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    append_rows(warehouse_dir, "field_history", flood("d7", 2016, 2_000))
    durations_df = jobs()["days_in_stage"](session, warehouse_dir).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = collect_sorted_tuples(
        durations_df.filter("opportunity_id = 'd7'").groupBy("task").count(), "count"
    )
    assert sum(n for (n,) in rows_per_task) == 2_005 and max(rows_per_task)[0] < 600


def test_stale_sample_does_not_reintroduce_deleted_edits(
    spark, flooded, flooded_log, tmp_path
):
    def ignore_hot_partition(directory, filenames):
        return filenames if directory.endswith("part=flooded") else []

    warehouse_dir = str(
        shutil.copytree(flooded, tmp_path / "purged", ignore=ignore_hot_partition)
    )
    append_rows(warehouse_dir, "field_history", new_edits := flood("hot", 2016, 3))
    reference_source = write_warehouse(
        tmp_path / "plain", field_history=flooded_log[1_000:] + new_edits
    )
    assert not Warehouse(spark, flooded).history_sample().isEmpty()
    assert_matches_sql_definition(
        jobs()["days_in_stage"](spark, warehouse_dir), reference_source, "days_in_stage"
    )


def test_organizing_preserves_rows_of_every_table(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, organize(spark, awkward, tmp_path))
    for table in ("field_history", "opportunities", "published_rates"):
        assert_same_rows(warehouse.table(table), read_rows(awkward, table))


def test_bucket_count_scales_with_history_size():
    assert [compute_bucket_count(n, 8) for n in (0, 10**9, 10**15)] == [8, 50, 100_000]
