"""Aggregation, gap-filling and ranking helpers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, alias_columns
from funnelscope.operators.sizing import estimate_row_count, compute_task_count
from funnelscope.operators.skew import salted_join, deduplicate_hot_keys


def build_key_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Return the Cartesian product of a report's dimensions, such as every stage in every week."""
    grid = spark.range(0, 1, numPartitions=1)
    for name, values in dimensions.items():
        if isinstance(values, range) and values:
            values_array = F.sequence(
                F.lit(values[0]), F.lit(values[-1]), F.lit(values.step)
            )
        else:
            values_array = F.lit(list(values))
        grid = grid.withColumn(name, F.explode(values_array))
    return grid.select(*dimensions)


def aggregate_with_all_keys(
    keys: DataFrame, rows: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate rows by the columns of `keys`, including keys that have no matching rows.

    Each key is unioned in as a null-padded row, so the measures must ignore nulls.
    """
    padded = rows.unionByName(keys, allowMissingColumns=True)
    return padded.groupBy(*keys.columns).agg(*alias_columns(**measures))


def aggregate_by_deal(
    edits: DataFrame,
    group_cols: Sequence[str],
    n_rows: int,
    *,
    per_part: Sequence[Column],
    combined: Sequence[Column],
) -> DataFrame:
    """Aggregate to one row per group and deal, with parallelism sized for about `n_rows` edits.

    Edits are hash-partitioned by `event_seq`, which distributes a skewed deal across tasks and
    co-locates duplicates. `per_part` computes the partial aggregates in each partition, and
    `combined` merges them per deal.
    """
    n_tasks = compute_task_count(edits.sparkSession, n_rows)
    keys = [*group_cols, "opportunity_id"]
    return (
        edits.withColumn("_part", F.pmod(F.hash("event_seq"), F.lit(n_tasks)))
        .repartitionById(n_tasks, "_part")
        .groupBy(*keys, "_part")
        .agg(*per_part)
        .repartition(n_tasks, *keys)
        .groupBy(*keys)
        .agg(*combined)
    )


def count_edits_and_deals(edits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `n_events` and `n_deals` per group, counting redelivered edits only once."""
    n_rows = estimate_row_count(edits)
    n_events = F.sum("n_events").alias("n_events")
    edit_ids = deduplicate_hot_keys(
        edits.select(*group_cols, "opportunity_id", "event_seq"), "event_seq", n_rows
    )
    partial_aggs = alias_columns(n_events=F.count_distinct("event_seq"))
    deal_counts = aggregate_by_deal(
        edit_ids, group_cols, n_rows, per_part=partial_aggs, combined=[n_events]
    )
    return deal_counts.groupBy(*group_cols).agg(n_events, F.count("*").alias("n_deals"))


def rank_within_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based `position` within each group. With `top`, each task emits only its top rows."""
    ranked = rows.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked if top is None else ranked.filter(F.col("position") <= top)


def number_by_period(
    rows: DataFrame, period_col: str, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Add a global 1-based `position`, ordered by `period_col` and then by `order_by`.

    Each period is numbered independently and offset by the row count of all earlier periods. There
    is one count per calendar period, so the collected list is small. `rows` is read twice.
    """
    period_counts = (
        rows.groupBy(period_col)
        .count()
        .agg(F.collect_list(F.struct(period_col, "count")))
    )
    offset = F.aggregate(
        F.filter("_sizes", lambda entry: entry[period_col] < F.col(period_col)),
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + entry["count"],
    )
    return (
        rank_within_group(rows, [period_col], order_by)
        .withColumn("_sizes", period_counts.scalar())
        .withColumn("position", offset + F.col("position"))
        .drop("_sizes")
    )


def rank_by_score(rows: DataFrame, score_col: str, spread_by: str) -> DataFrame:
    """Add a 1-based `position` by descending score; ties share the same rank.

    Only a histogram of the scores is sorted, so they should be rounded. `rows` is read twice.
    """
    n_higher = F.sum("count").over(Window.orderBy(F.desc(score_col))) - F.col("count")
    positions = (
        rows.groupBy(score_col)
        .count()
        .select(score_col, (n_higher + 1).alias("position"))
    )
    ranked = salted_join(rows, positions, [score_col], "inner", spread_by=spread_by)
    return ranked.select("position", *rows.columns)
