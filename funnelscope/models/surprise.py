"""Anomaly scores for a deal's stage visits, relative to all deals in the same stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_surprise_scores(stage_visits: DataFrame) -> DataFrame:
    """Add `order_surprise` and `pace_surprise` to completed stage visits.

    Each score is the negative log of an empirical tail probability: the fraction of deals leaving
    the `stage` with a transition at least as rare, or a duration at least as extreme, respectively.
    Distinct deals are counted rather than visits, so a looping deal cannot skew its own baseline.
    The input is scanned three times. The two broadcast lookup tables have one row per stage and
    next stage or duration in days, so their size is bounded by the funnel and the date range.
    """
    stage_window = Window.partitionBy("stage")

    def cumulative_fraction(sort_order: Column) -> Column:
        return F.sum("n_deals").over(stage_window.orderBy(sort_order)) / F.sum(
            "n_deals"
        ).over(stage_window)

    def build_lookup(column: str, tail_prob: Column, score_col: str) -> DataFrame:
        n_deals = F.count_distinct("opportunity_id").alias("n_deals")
        counts = stage_visits.groupBy("stage", column).agg(n_deals)
        return F.broadcast(
            counts.select("stage", column, F.log(1 / tail_prob).alias(score_col))
        )

    two_tailed_prob = F.least(
        2 * cumulative_fraction(F.asc("days")),
        2 * cumulative_fraction(F.desc("days")),
        F.lit(1),
    )
    order_scores = build_lookup(
        "next_stage", cumulative_fraction(F.asc("n_deals")), "order_surprise"
    )
    pace_scores = build_lookup("days", two_tailed_prob, "pace_surprise")
    return stage_visits.join(order_scores, ["stage", "next_stage"]).join(
        pace_scores, ["stage", "days"]
    )
