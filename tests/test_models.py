"""Tests for models, using brute-force reference results or backtests on post-cutoff outcomes."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest

from funnelscope.models.deal_features import build_training_and_scoring_sets
from funnelscope.plans.forecasts import deals, owners, walks
from funnelscope.plans.rates.owners import owner_rate_shrinkage
from funnelscope.plans.stages.transitions import (
    approx_cohort_sizes,
    estimate_cohort_sizes_between,
)
from funnelscope.sources.warehouse import Warehouse
from tests.support.compare import (
    query_with_definitions,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.tables import (
    BUYING,
    CHOSEN,
    LOST,
    PO,
    PROSPECT,
    QUALIFIED,
    SHORT_LIST,
    WON,
    make_deal,
    edit,
    read_rows,
    write_warehouse,
)


@pytest.fixture(scope="module")
def loops(tmp_path_factory):
    """Build a warehouse with three stage paths: a win, a dead end and a cycle with no exit."""
    stage_paths = {
        "wins": [PROSPECT, PO, WON],
        "stops": [PO, CHOSEN],
        "loops": [PROSPECT, QUALIFIED, BUYING, QUALIFIED, QUALIFIED],
    }
    history = [
        edit(deal_id, f"2016-01-0{day}", old, new)
        for deal_id, stages in stage_paths.items()
        for day, (old, new) in enumerate(zip(stages, stages[1:], strict=False), start=1)
    ]
    return write_warehouse(tmp_path_factory.mktemp("loops"), field_history=history)


@pytest.fixture(params=["loops", "awkward", "sample", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def iterate_markov_chains(transitions):
    """Iterate each group's Markov chain; map (group, stage) to (weight, value, diverges)."""
    results = {}
    for group in {transition["key"] for transition in transitions}:
        group_transitions = [
            transition for transition in transitions if transition["key"] == group
        ]
        stages = sorted({transition["stage"] for transition in group_transitions})
        n_stages = len(stages)
        matrix, weights = np.zeros((n_stages + 1, n_stages + 1)), np.zeros(n_stages)
        for transition in group_transitions:
            i = stages.index(transition["stage"])
            weights[i] += transition["weight"]
            matrix[i, n_stages] += float(transition["reward"])
            if transition["next_stage"] in stages:
                matrix[i, stages.index(transition["next_stage"])] += transition[
                    "weight"
                ]
        matrix[:n_stages] /= weights[:, None]
        matrix[n_stages, n_stages] = 1
        mid_values, final_values = (
            np.linalg.matrix_power(matrix, n)[:, n_stages] for n in (2**14, 2**15)
        )
        for i, stage in enumerate(stages):
            results[group, stage] = (
                int(weights[i]),
                final_values[i],
                final_values[i] - mid_values[i] > 1e-6,
            )
    return results


def test_win_probabilities(spark, source):
    transitions = query_with_definitions(
        source,
        """SELECT owner_id AS key, old_value AS stage, new_value AS next_stage,
            count(DISTINCT opportunity_id) AS weight,
            if(new_value = 'Closed Won', weight, 0) AS reward
        FROM moves JOIN opportunities USING (opportunity_id) JOIN owners USING (owner_id)
        WHERE old_ordinal BETWEEN 0 AND 6 AND new_ordinal <> old_ordinal GROUP BY 1, 2, 3""",
    )
    expected = collect_sorted_tuples(
        [
            (*key, weight, value)
            for key, (weight, value, _) in iterate_markov_chains(transitions).items()
        ]
    )
    actual = collect_sorted_tuples(walks.markov_win_probability(spark, source))
    assert_same_rows(actual, expected)
    assert [row[-1] == 0 for row in actual] == [row[-1] == 0 for row in expected]


def test_expected_days(spark, source):
    transitions = query_with_definitions(
        source,
        """SELECT account_country AS key, stage, next_stage, count(*) AS weight, sum(days) AS reward
        FROM stays JOIN opportunities USING (opportunity_id) SEMI JOIN open_stages USING (stage)
        WHERE next_stage IN (SELECT stage FROM funnel_stages) GROUP BY ALL""",
    )
    expected = [
        (*key, weight, None if diverges else value)
        for key, (weight, value, diverges) in iterate_markov_chains(transitions).items()
    ]
    assert_same_rows(walks.expected_days_to_close(spark, source), expected)


def test_funnel_forecast(spark, source):
    weekly_snapshots = query_with_definitions(
        source,
        """SELECT to_date, arg_max(stage, arrival_no) AS now, arg_max(status, arrival_no) AS state,
            lead(now) OVER (PARTITION BY opportunity_id ORDER BY to_date) AS next
        FROM arrivals JOIN weeks ON edit_ts <= to_date
        GROUP BY opportunity_id, to_date QUALIFY state = 'open'""",
    )
    transition_counts = defaultdict(Counter)
    for row in weekly_snapshots:
        transition_counts[row["now"]][row["next"]] += 1
    stages = [row["stage"] for row in read_rows(source, "funnel_stages")]
    current_counts, expected = {
        stage: float(transition_counts[stage].pop(None, 0)) for stage in stages
    }, []
    for week in range(27):
        expected += [(week, stage, n) for stage, n in current_counts.items()]
        next_counts = dict.fromkeys(stages, 0.0)
        for stage, n in current_counts.items():
            outgoing = transition_counts[stage] or Counter([stage])
            for next_stage, count in outgoing.items():
                next_counts[next_stage] += n * count / outgoing.total()
        current_counts = next_counts
    assert_same_rows(walks.funnel_forecast(spark, source), expected)


def test_prior_weight_maximizes_marginal_likelihood(spark, source):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(counts, rate, weight):
        a, b = weight * rate, weight * (1 - rate)
        return sum(log_beta(k + a, n - k + b) - log_beta(a, b) for k, n in counts)

    result = owner_rate_shrinkage(spark, source)
    expected_counts = query_with_definitions(
        source, "SELECT owner_id, stage, numerator, denominator FROM owner_rates"
    )
    rows = collect_sorted_tuples(result)
    assert_same_rows([row[:4] for row in rows], expected_counts)
    for stage, weight in {(row[1], row[4]) for row in rows}:
        stage_rows = [row for row in rows if row[1] == stage]
        counts = [row[2:4] for row in stage_rows]
        rate = sum(k for k, _ in counts) / sum(n for _, n in counts)
        assert 1 <= weight <= 1000
        smoothed = [(k + weight * rate) / (n + weight) for k, n in counts]
        assert [row[5] for row in stage_rows] == pytest.approx(smoothed)
        if 0 < rate < 1:
            best = max(
                log_likelihood(counts, rate, candidate)
                for candidate in np.geomspace(1, 1000, 400)
            )
            assert log_likelihood(counts, rate, weight) > best - 0.001


def test_cohort_sketches_are_accurate_and_mergeable(spark, sample, target):
    exact_counts = query_with_definitions(
        sample,
        """WITH touched AS (
            SELECT DISTINCT stage, CAST(date_trunc('month', edit_ts) AS DATE) AS month,
                opportunity_id
            FROM moves JOIN rated ON stage IN (old_value, new_value))
        SELECT cell.stage, cell.month, count(*) FILTER (touched.month = cell.month) AS alone,
            count(DISTINCT opportunity_id) AS together
        FROM (SELECT DISTINCT stage, month FROM touched) AS cell
        JOIN touched ON touched.stage = cell.stage
            AND touched.month BETWEEN cell.month - INTERVAL 8 MONTH AND cell.month
        GROUP BY cell.stage, cell.month""",
    )
    estimates = collect_sorted_tuples(approx_cohort_sizes(spark, sample, target))
    for actual, expected in zip(
        estimates, collect_sorted_tuples(exact_counts), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03, abs=2
        )
    sketches_df = spark.read.parquet(f"{target}/cohort_sketches")
    range_estimates_df = estimate_cohort_sizes_between(
        sketches_df, date(2015, 10, 15), date(2016, 6, 1)
    )
    assert collect_sorted_tuples(range_estimates_df) == [
        (row[0], row[3]) for row in estimates if row[1] == date(2016, 6, 1)
    ]


@pytest.fixture(scope="module")
def back_then(sample, tmp_path_factory):
    """Build the sample warehouse with only pre-cutoff history and `current_stage` set to null."""
    pre_cutoff_history = [
        r
        for r in read_rows(sample, "field_history")
        if r["edit_ts"] < datetime(2015, 10, 1)
    ]
    masked_deals = [
        {**row, "current_stage": None} for row in read_rows(sample, "opportunities")
    ]
    folder = tmp_path_factory.mktemp("past")
    return write_warehouse(
        folder, field_history=pre_cutoff_history, opportunities=masked_deals
    )


def test_win_propensity_passes_backtest_without_data_leakage(
    spark, sample, target, back_then
):
    predictions_df = deals.win_propensity_model(spark, sample, target)
    open_at_cutoff = query_with_definitions(
        sample,
        """SELECT opportunity_id, arg_min(status, arrival_no) = 'won' AS won
        FROM opportunities LEFT JOIN (FROM arrivals WHERE status <> 'open') USING (opportunity_id)
        WHERE created_ts < DATE '2015-10-01'
        GROUP BY opportunity_id HAVING coalesce(min(edit_ts) >= DATE '2015-10-01', true)""",
    )
    assert_same_rows(predictions_df.select("opportunity_id", "won"), open_at_cutoff)
    scores = collect_sorted_tuples(predictions_df, "win_probability", "won")
    won_scores = np.array([score for score, outcome in scores if outcome])
    lost_scores = np.array([score for score, outcome in scores if outcome is False])
    roc_auc = (np.sign(won_scores[:, None] - lost_scores).mean() + 1) / 2
    (report,) = collect_dicts(spark.read.json(f"{target}/win_propensity/quality"))
    assert roc_auc > 0.7 and report["roc_area"] == pytest.approx(roc_auc)
    assert abs(report["mean_prediction"] - report["share_won"]) < 0.04

    point_in_time_df = deals.win_propensity_model(spark, back_then)
    assert_same_rows(point_in_time_df.drop("won"), predictions_df.drop("won"))


def test_days_to_close_beats_median_baseline_without_data_leakage(
    spark, sample, target, back_then
):
    predictions_df = deals.days_to_close_model(spark, sample, target)
    point_in_time_df = deals.days_to_close_model(spark, back_then)
    assert_same_rows(
        point_in_time_df.drop("actual_days"), predictions_df.drop("actual_days")
    )
    predictions_pdf = pd.DataFrame(collect_dicts(predictions_df))
    assert (predictions_pdf.predicted_days >= 0).all()
    closed_pdf = predictions_pdf.dropna()
    correlation = closed_pdf.predicted_days.rank().corr(closed_pdf.actual_days.rank())
    mae = (closed_pdf.predicted_days - closed_pdf.actual_days).abs().mean()
    assert correlation > 0.25
    assert mae < (closed_pdf.actual_days - closed_pdf.actual_days.median()).abs().mean()
    (report,) = collect_dicts(spark.read.json(f"{target}/days_to_close/quality"))
    assert report["rank_correlation"] == pytest.approx(correlation)
    assert report["mean_absolute_error"] == pytest.approx(mae)


def test_win_propensity_scores_edge_case_deals(spark, awkward):
    rows = collect_dicts(deals.win_propensity_model(spark, awkward))
    assert rows and all(0 <= row["win_probability"] <= 1 for row in rows)


def test_models_fall_back_to_priors_without_closed_deals(spark, empty, loops):
    assert deals.days_to_close_model(spark, empty).isEmpty()
    assert (
        collect_sorted_tuples(deals.days_to_close_model(spark, loops), "predicted_days")
        == [(273.0,)] * 3
    )
    assert (
        collect_sorted_tuples(
            deals.win_propensity_model(spark, loops), "win_probability"
        )
        == [(0.1,)] * 3
    )


def test_models_train_on_single_recently_closed_deal(spark, tmp_path):
    source = write_warehouse(
        tmp_path,
        field_history=[edit("closed", "2015-09-25", PROSPECT, LOST)],
        opportunities=[
            make_deal("closed", created_ts=datetime(2015, 9, 25)),
            make_deal("open"),
        ],
    )
    assert collect_sorted_tuples(deals.win_propensity_model(spark, source)) == [
        ("open", 0.0, None)
    ]
    assert collect_sorted_tuples(deals.days_to_close_model(spark, source)) == [
        ("open", 0.0, None)
    ]


def test_training_set_includes_every_deal_closed_before_cutoff(spark, sample):
    warehouse = Warehouse(spark, sample)
    training_df, _ = build_training_and_scoring_sets(
        warehouse.history, warehouse.deals, warehouse.funnel, date(2015, 10, 1)
    )
    closed_deals = query_with_definitions(
        sample,
        """SELECT DISTINCT opportunity_id FROM opportunities JOIN arrivals USING (opportunity_id)
        WHERE status <> 'open' AND greatest(created_ts, edit_ts) < DATE '2015-10-01'""",
    )
    assert_same_rows(
        training_df.where("weight > 0").select("opportunity_id").distinct(),
        closed_deals,
    )


def test_owner_segments_are_compact_and_deterministic(spark, sample, empty, target):
    result = owners.owner_segments(spark, sample, target)
    profiles = query_with_definitions(
        sample,
        """SELECT owner_id, count(DISTINCT opportunity_id) AS n,
            count(DISTINCT opportunity_id) FILTER (ordinal BETWEEN 3 AND 6) / n AS late,
            count(DISTINCT opportunity_id) FILTER (ordinal = 7) / n AS won,
            count(DISTINCT opportunity_id) FILTER (ordinal = -1) / n AS put_off,
            count(DISTINCT opportunity_id) FILTER (ordinal = -2) / n AS lost
        FROM arrivals JOIN opportunities USING (opportunity_id) JOIN owners USING (owner_id)
        GROUP BY owner_id HAVING n >= 10""",
    )
    assert_same_rows(result.drop("segment"), profiles)
    points = np.array([row[2:] for row in collect_sorted_tuples(result)])
    features = points[:, :4]
    labels = points[:, 4].astype(int)
    centroids = np.array(
        [
            row[2:]
            for row in collect_sorted_tuples(
                spark.read.parquet(f"{target}/segment_means")
            )
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.42 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(owners.owner_segments(spark, sample), result)
    assert owners.owner_segments(spark, empty).isEmpty()


def test_single_owner_forms_single_segment(spark, loops):
    assert collect_sorted_tuples(
        owners.owner_segments(spark, loops, min_deals=1), "segment"
    ) == [(0,)]


def test_rate_forecasts_beat_last_value_baseline(spark, sample, target):
    forecasts_pdf = pd.DataFrame(
        collect_dicts(owners.published_rate_forecast(spark, sample, target))
    )
    (report,) = collect_dicts(spark.read.json(f"{target}/rate_forecast_quality"))
    mae = (forecasts_pdf.forecast_rate - forecasts_pdf.actual_rate).abs().mean()
    assert report["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.9 * report["last_rate_error"]


def test_rate_forecasts_cover_each_series_without_data_leakage(
    spark, awkward, tmp_path
):
    result = owners.published_rate_forecast(spark, awkward)
    expected = query_with_definitions(
        awkward,
        """WITH points AS (FROM current_records WHERE conversion_rate BETWEEN 0 AND 1)
        SELECT series.*, conversion_rate FROM (
            SELECT owner_id, from_stage, DATE '2016-08-04' + unnest([7, 14, 21, 28]) AS day
            FROM points WHERE to_date <= DATE '2016-08-04' GROUP BY 1, 2 HAVING count(*) >= 4
        ) AS series
        LEFT JOIN points ON points.owner_id IS NOT DISTINCT FROM series.owner_id
            AND points.from_stage = series.from_stage AND to_date = day""",
    )
    assert_same_rows(result.drop("forecast_rate"), expected)
    assert all(0 <= row["forecast_rate"] <= 1 for row in collect_dicts(result))
    records = read_rows(awkward, "published_rates")
    past_records = [row for row in records if row["to_date"] <= date(2016, 8, 4)]
    point_in_time_df = owners.published_rate_forecast(
        spark, write_warehouse(tmp_path, published_rates=past_records)
    )
    assert_same_rows(point_in_time_df.drop("actual_rate"), result.drop("actual_rate"))


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng = Random(4)
    typical_stages = [PROSPECT, QUALIFIED, BUYING, SHORT_LIST, LOST]

    def make_history(deal_id, stages, gap_fn):
        days = np.cumsum([gap_fn() for _ in stages]) + date(2015, 1, 1).toordinal()
        transitions = zip(days, stages, stages[1:], strict=False)
        return [
            edit(deal_id, date.fromordinal(day), old, new)
            for day, old, new in transitions
        ]

    def sample_gap_days():
        return rng.randint(10, 40)

    rows = [
        row
        for i in range(200)
        for row in make_history(f"d{i}", typical_stages, sample_gap_days)
    ]
    rows += make_history(
        "backwards", typical_stages[::-1] * 2, sample_gap_days
    ) + make_history("rushed", typical_stages, lambda: 0)
    source = write_warehouse(tmp_path, field_history=rows)
    rankings = collect_sorted_tuples(
        deals.unusual_deal_histories(spark, source), "position", "score"
    )
    assert len(rankings) == 202
    assert all(
        rank == 1 + sum(other_score > score for _, other_score in rankings)
        for rank, score in rankings
    )
    top_anomalies_df = deals.unusual_deal_histories(spark, source, top=2)
    assert collect_sorted_tuples(top_anomalies_df, "opportunity_id") == [
        ("backwards",),
        ("rushed",),
    ]
