"""Model evaluation metrics, returned as single-row DataFrames.

Predictions are rounded and labels are whole days or booleans, so both have bounded cardinality.
Ranks are computed from a histogram of the distinct values to avoid a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record


def evaluate_classifier(
    df: DataFrame, prediction_col: str, label_col: str
) -> DataFrame:
    """Compute ROC AUC, Brier score and calibration over the rows with a non-null label."""
    label = F.col(label_col).cast("double")
    positives = F.sum(label)
    negatives = F.sum(1 - label)
    rank_sum = F.sum(label * F.col(f"{prediction_col}_rank"))
    metrics = alias_columns(
        n_deals=F.count("*"),
        roc_area=F.try_divide(
            rank_sum - positives * (positives + 1) / 2, positives * negatives
        ),
        brier_score=F.avg((F.col(prediction_col) - label) ** 2),
        mean_prediction=F.avg(prediction_col),
        share_won=F.avg(label),
    )
    return _with_average_ranks(df.dropna(subset=label_col), prediction_col).agg(
        *metrics
    )


def evaluate_regressor(df: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """Compute Spearman correlation, MAE, and the MAE of a baseline that predicts the median."""
    labeled_df = df.dropna(subset=label_col)
    median = labeled_df.agg(F.percentile_approx(label_col, 0.5)).first()[0]
    stddev_product = F.stddev_pop(f"{prediction_col}_rank") * F.stddev_pop(
        f"{label_col}_rank"
    )
    metrics = alias_columns(
        n_deals=F.count("*"),
        rank_correlation=F.try_divide(
            F.covar_pop(f"{prediction_col}_rank", f"{label_col}_rank"), stddev_product
        ),
        mean_absolute_error=F.avg(F.abs(F.col(prediction_col) - F.col(label_col))),
        median_guess_error=F.avg(F.abs(F.col(label_col) - F.lit(median))),
    )
    return _with_average_ranks(labeled_df, prediction_col, label_col).agg(*metrics)


def _with_average_ranks(df: DataFrame, *columns: str) -> DataFrame:
    """Add `<column>_rank` for each column. Ties get their average rank."""
    values = [
        record(of=F.lit(name), value=F.col(name).cast("double")) for name in columns
    ]
    cumulative_count = F.sum("count").over(Window.partitionBy("of").orderBy("value"))
    histogram = df.select(F.inline(F.array(*values))).groupBy("of", "value").count()
    ranks = histogram.withColumn("rank", cumulative_count - (F.col("count") - 1) / 2)
    for name in columns:
        column_ranks = (
            ranks.filter(F.col("of") == name)
            .select("value", "rank")
            .toDF(name, f"{name}_rank")
        )
        df = df.join(F.broadcast(column_ranks), name)
    return df
