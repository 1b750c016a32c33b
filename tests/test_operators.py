"""Test operators on small handwritten inputs, covering options the jobs leave at their defaults."""

from dataclasses import replace

import pytest

from funnelscope import STANDARD_FUNNEL, Funnel, Stage
from funnelscope.operators import cleaning, losses, moves
from funnelscope.operators.dwell import compute_duration_stats
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import BUYING, DEFERRED, LOST, PROSPECT, QUALIFIED, SHORT_LIST

VALUE_PAIR_SCHEMA = "old_value string, new_value string"


def test_scrub_staff_names_nulls_old_value_or_only_matching_column(spark):
    edits_df = spark.createDataFrame(
        [(QUALIFIED, "Rep A"), ("Rep A", BUYING)], VALUE_PAIR_SCHEMA
    )
    assert collect_sorted_tuples(cleaning.scrub_staff_names(edits_df, ["Rep A"])) == [
        (None, BUYING),
        (None, "Rep A"),
    ]
    each_side_df = cleaning.scrub_staff_names(edits_df, ["Rep A"], each_side=True)
    assert collect_sorted_tuples(each_side_df) == [(None, BUYING), (QUALIFIED, None)]
    assert collect_sorted_tuples(
        cleaning.scrub_staff_names(edits_df, [])
    ) == collect_sorted_tuples(edits_df)


def test_normalize_headers_rejects_name_collisions(spark):
    df = spark.range(1).selectExpr("1 AS `Old Value`", "2 AS `Opp. Name`")
    assert cleaning.normalize_headers(df).columns == ["OldValue", "Opp.Name"]
    with pytest.raises(ValueError, match="OldValue"):
        cleaning.normalize_headers(df.toDF("Old Value", "Old/Value"))


def test_stage_skip_can_be_replaced_by_intermediate_steps(spark):
    edits_df = spark.createDataFrame(
        [(QUALIFIED, SHORT_LIST), (PROSPECT, SHORT_LIST)], VALUE_PAIR_SCHEMA
    )
    expanded_df = moves.expand_skipped_stages(
        edits_df, STANDARD_FUNNEL, keep_skips=False
    )
    assert collect_sorted_tuples(
        expanded_df, "step", "old_value", "new_value", "event"
    ) == [
        (0, PROSPECT, SHORT_LIST, None),
        (1, QUALIFIED, BUYING, "skipped"),
        (2, BUYING, SHORT_LIST, "skipped"),
    ]


def test_generated_steps_can_have_null_dates(spark):
    edits_df = spark.createDataFrame(
        [(QUALIFIED, SHORT_LIST, 2016)], f"{VALUE_PAIR_SCHEMA}, edit_year int"
    )
    expanded_df = moves.expand_skipped_stages(
        edits_df, STANDARD_FUNNEL, leave_null=["edit_year"]
    )
    assert collect_sorted_tuples(expanded_df, "step", "edit_year") == [
        (0, 2016),
        (1, None),
        (2, None),
    ]


def test_losses_can_be_limited_to_funnel_exits(spark):
    loss_rows = [
        (BUYING, QUALIFIED),
        (DEFERRED, LOST),
        ("Created", LOST),
        (QUALIFIED, DEFERRED),
    ]
    edits_df = spark.createDataFrame(
        [*loss_rows, (SHORT_LIST, BUYING)], VALUE_PAIR_SCHEMA
    )
    assert collect_sorted_tuples(losses.losses(edits_df, STANDARD_FUNNEL)) == loss_rows
    exits_df = losses.losses(
        edits_df, STANDARD_FUNNEL, setbacks=(), from_funnel_only=True
    )
    assert collect_sorted_tuples(exits_df) == [(QUALIFIED, DEFERRED)]


def test_integer_stddev_is_not_off_by_one_after_flooring(spark):
    durations = [("a", 3_000_000 + n) for n in (-3, 0, 3)] + [("single", 5)]
    stats_df = compute_duration_stats(
        spark.createDataFrame(durations, "stage string, days int"), ["stage"], "days"
    )
    assert collect_sorted_tuples(stats_df) == [
        ("a", 3, 3_000_000, 3, 3_000_003),
        ("single", 1, 5, 0, 5),
    ]


@pytest.mark.parametrize(
    "stages",
    [
        STANDARD_FUNNEL.stages[:-1],
        STANDARD_FUNNEL.stages[:4] + STANDARD_FUNNEL.stages[5:],
        (*STANDARD_FUNNEL.stages, Stage("Qualification", -3, "lost", 0)),
        (
            *STANDARD_FUNNEL.stages[:-1],
            replace(STANDARD_FUNNEL.stages[-1], status="done"),
        ),
    ],
    ids=["no win", "gap", "name twice", "unknown status"],
)
def test_invalid_funnel_is_rejected(stages):
    with pytest.raises(ValueError):
        Funnel(stages)
