"""Quantiles of a binomial proportion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.numbers import safe_ratio

# The probability mass beyond this many standard deviations, plus as many counts, is below 1e-12.
_TAIL_CUTOFF = 10


def with_binomial_quantiles(
    df: DataFrame, trials_col: str, rate_col: str, **levels: float
) -> DataFrame:
    """Add one column per level with that quantile of Binomial(trials, rate), divided by trials.

    Input rows must be distinct. The cost per row grows with the square root of its trial count.
    """
    n = F.col(trials_col)
    p = F.col(rate_col)
    k = F.col("_successes")
    stddev = F.sqrt(n * p * (1 - p))
    half_width = F.when(stddev > 0, _TAIL_CUTOFF * (stddev + 1)).otherwise(0)
    min_k = F.greatest(F.round(n * p - half_width), F.lit(0)).cast("bigint")
    max_k = F.least(F.round(n * p + half_width), n).cast("bigint")

    # Compute the PMF by recurrence, using the log of P(k) / P(k - 1).
    log_pmf_ratio = F.when(k > min_k, F.log((n - k + 1) * p / (k * (1 - p)))).otherwise(
        0.0
    )
    row_window = Window.partitionBy(*df.columns)
    running_window = row_window.orderBy(k)
    quantiles = {
        name: safe_ratio(F.min(F.when(F.col("_cumulative") >= level, k)), n)
        for name, level in levels.items()
    }
    return (
        df.withColumn("_successes", F.explode(F.sequence(min_k, max_k)))
        .withColumn("_log_weight", F.sum(log_pmf_ratio).over(running_window))
        .withColumn(
            "_weight",
            F.exp(F.col("_log_weight") - F.max("_log_weight").over(row_window)),
        )
        .withColumn(
            "_cumulative",
            F.sum("_weight").over(running_window) / F.sum("_weight").over(row_window),
        )
        .groupBy(*df.columns)
        .agg(*alias_columns(**quantiles))
    )
