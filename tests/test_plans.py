"""Test that the physical plans of the main jobs scale to large tables."""

import re
import shutil
import subprocess
import sys
from datetime import date

import pytest
from pyspark import cloudpickle

from funnelscope.catalog import jobs
from funnelscope.definitions import get_job_sql
from funnelscope.functions.dates import truncate_to_month
from funnelscope.plans.history.tables import compute_wide_history
from funnelscope.sources.warehouse import Warehouse
from funnelscope.sources.xlsx import unpack
from tests.support.compare import (
    query_with_definitions,
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql,
)
from tests.support.metrics import run_and_measure
from tests.support.tables import append_rows, read_rows


@pytest.fixture
def plan_of(shuffling, awkward, capsys):
    def explain(job):
        jobs()[job](shuffling, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_history_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "edit_ts" in node
    ]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("rate_backfill_daily", 7),
        ("days_in_stage", 1),
        ("expand_skipped_stages", 2),
        ("deal_milestones", 2),
        ("funnel_waterfall", 4),
    ],
)
def test_history_is_scanned_once_with_pushdown_and_no_python_udfs(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    (scan,) = find_history_scans(plan)
    assert re.search(r"PushedFilters: .*field_event", scan)
    assert "loaded_ts" not in scan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


@pytest.fixture(scope="module")
def unreadable_after_2015(spark, sample, tmp_path_factory):
    """Partition the sample by month and corrupt the files after fiscal 2015 so reading them fails."""
    source = tmp_path_factory.mktemp("by-month") / "warehouse"
    for table in ("opportunities", "funnel_stages", "noise_values"):
        append_rows(str(source), table, read_rows(sample, table))
    history_df = Warehouse(spark, sample).history.withColumn(
        "edit_month", truncate_to_month("edit_ts")
    )
    history_df.write.partitionBy("edit_month").parquet(
        f"{source}/field_history.parquet"
    )
    for path in source.glob("field_history.parquet/*/*.parquet"):
        if path.parent.name >= "edit_month=2015-10":
            path.write_bytes(b"no Parquet file")
    return str(source)


@pytest.mark.parametrize(
    "job",
    [
        "losses_by_fiscal_year",
        "losses_by_fiscal_quarter",
        "exits_by_fiscal_quarter",
        "loss_share",
        "column_completeness",
    ],
)
def test_fiscal_report_prunes_later_partitions(
    spark, sample, unreadable_after_2015, job
):
    pruned_df = jobs()[job](spark, unreadable_after_2015, fiscal_years=[2015])
    assert_same_rows(pruned_df, jobs()[job](spark, sample, fiscal_years=[2015]))


def test_earlier_years_are_shuffled_as_one_row_per_deal(spark, sample):
    count_exprs = "count(DISTINCT opportunity_id) AS n_deals, count(*) AS n_edits"
    (earlier,) = query_with_definitions(
        sample, f"SELECT {count_exprs} FROM clean_tracked WHERE fiscal_year < 2016"
    )
    (reported,) = query_with_definitions(
        sample, f"SELECT {count_exprs} FROM clean_tracked WHERE fiscal_year = 2016"
    )
    metrics = run_and_measure(
        jobs()["losses_by_fiscal_year"](spark, sample, fiscal_years=[2016])
    )
    assert metrics.shuffled_with("max:") == earlier["n_deals"] < earlier["n_edits"] / 3
    assert (
        metrics.shuffled_with("_slice")
        < earlier["n_deals"] + 1.05 * reported["n_edits"]
    )


@pytest.mark.parametrize("warehouse", ["awkward", "sample"])
def test_days_in_stage_uses_edits_from_skipped_years(request, shuffling, warehouse):
    source = request.getfixturevalue(warehouse)
    years = [2016, 2012, 2014, 2016]
    actual_df = compute_wide_history(Warehouse(shuffling, source), years)
    all_rows = (
        run_sql(source, get_job_sql("wide_clean_history"))
        .select(actual_df.columns)
        .to_pylist()
    )
    assert_same_rows(
        actual_df, [row for row in all_rows if row["fiscal_year"] in years]
    )


def test_skipped_years_are_shuffled_as_one_row_per_deal(spark, sample):
    period_expr = "CASE WHEN fiscal_year < 2012 THEN 0 WHEN fiscal_year IN range(2013, 2016) THEN 1 END"
    count_exprs = "count(DISTINCT opportunity_id) AS n_deals, count(*) AS n_edits"
    query = f"SELECT {period_expr}, {count_exprs} FROM clean_tracked GROUP BY 1 ORDER BY 1 NULLS LAST"
    earlier, skipped, reported = query_with_definitions(sample, query)
    report_df = jobs()["losses_by_fiscal_year"](
        spark, sample, fiscal_years=[2012, 2016]
    )
    metrics = run_and_measure(report_df)
    n_aggregated = earlier["n_deals"] + skipped["n_deals"]
    assert metrics.shuffled_with("max:") == n_aggregated < skipped["n_edits"] / 3
    assert metrics.shuffled_with("_slice") < n_aggregated + 1.05 * reported["n_edits"]


def test_bloom_filter_drops_non_cohort_edits_before_shuffle(spark, sample, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    histories_df = jobs()["cohort_histories"](session, sample)
    histories_df.explain()
    bloom_filter_pattern = r"Exchange hashpartitioning\(opportunity_id#\d+, _salt.*\n.*Filter.*might_contain"
    assert re.search(bloom_filter_pattern, capsys.readouterr().out)
    n_matched = histories_df.count()
    n_tracked = jobs()["filter_tracked_fields"](session, sample).count()
    n_shuffled = run_and_measure(histories_df).shuffled_with("edit_ts")
    assert n_matched <= n_shuffled < 1.01 * n_matched < n_tracked / 2
    assert_matches_sql_definition(histories_df, sample, "cohort_histories")


@pytest.mark.parametrize("job", ["scrub_noise_values", "dwell_stats"])
def test_long_noise_list_is_not_truncated(shuffling, awkward, tmp_path, job):
    source = str(shutil.copytree(awkward, tmp_path / "noisy"))
    append_rows(
        source, "noise_values", [{"noise_value": f"Rep {n}"} for n in range(2_100)]
    )
    assert_matches_sql_definition(jobs()[job](shuffling, source), source, job)


def test_executor_code_unpickles_without_package_installed(tmp_path):
    script = (
        "import pickle, sys\n"
        "sys.modules['funnelscope'] = None\n"
        "print(pickle.load(sys.stdin.buffer)(b'no workbook')['error'])"
    )
    command = [sys.executable, "-c", script]
    output = subprocess.check_output(
        command, input=cloudpickle.dumps(unpack), cwd=tmp_path
    )
    assert b"BadZipFile" in output
