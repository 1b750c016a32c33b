"""Forecast weekly rates with exponential smoothing.

The level of a series is an exponentially weighted mean. Because that is a ratio of two sums, all
series and candidate decays are smoothed in one aggregation, and missing weeks need no imputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.session import materialize

# Candidate decay factors: the fraction of weight retained each week. The first is the default.
DECAYS = (0.8, 0.1, 0.3, 0.5, 0.65, 0.9, 1.0)

_MIN_WEIGHT = 1e-300


def forecast_rates(
    rates: DataFrame,
    series_cols: Sequence[str],
    cutoff: date,
    weeks_ahead: int,
    min_points: int,
) -> DataFrame:
    """Return `forecast_rate`, `actual_rate` and `last_rate` per series and week after `cutoff`.

    Series with fewer than `min_points` rates up to the cutoff are dropped. The `decay` is selected
    by backtesting the forecast on the last weeks before the cutoff.
    """
    training_date = F.when(F.col("to_date") <= cutoff, F.col("to_date"))
    backtest_cutoff = cutoff - timedelta(weeks=weeks_ahead)
    agg_cols = alias_columns(
        n_points=F.count(training_date),
        last_rate=F.max_by("conversion_rate", training_date),
        levels=_levels(cutoff),
        weeks=_collect_future_weeks(cutoff, weeks_ahead),
        rehearsed_levels=_levels(backtest_cutoff),
        rehearsed_weeks=_collect_future_weeks(backtest_cutoff, weeks_ahead),
    )
    summaries = (
        rates.groupBy(*series_cols)
        .agg(*agg_cols)
        .filter(F.col("n_points") >= min_points)
    )
    summaries = materialize(summaries)
    best_index = _select_decay_index(summaries)
    forecast_cols = alias_columns(
        decay=F.lit(DECAYS[best_index]),
        forecast_rate=F.round(F.col("levels")[best_index], 9),
    )
    return summaries.select(
        *series_cols, "last_rate", *forecast_cols, F.inline("weeks")
    )


def _select_decay_index(summaries: DataFrame) -> int:
    """Return the index of the decay that most reliably reduces backtest error versus the default.

    Decays are ranked by mean gain minus two standard errors, to avoid overfitting to a few series.
    """

    def backtest_error(index: int) -> Column:
        level = F.col("rehearsed_levels")[index]
        actuals = F.array_compact("rehearsed_weeks.actual_rate")
        return F.aggregate(
            actuals, F.lit(0.0), lambda acc, rate: acc + F.abs(rate - level)
        )

    def gain_lower_bound(index: int) -> Column:
        gain = backtest_error(0) - backtest_error(index)
        lower_bound = F.avg(gain) - 2 * F.try_divide(
            F.stddev(gain), F.sqrt(F.count(gain))
        )
        return F.coalesce(F.round(lower_bound, 9), F.lit(0.0))

    gains = list(summaries.agg(*map(gain_lower_bound, range(len(DECAYS)))).first())
    return gains.index(max(gains))


def _levels(as_of: date) -> Column:
    """Aggregate a series into an array of its smoothed levels at `as_of`, one per decay."""
    age_weeks = F.datediff(F.lit(as_of), "to_date") / 7

    def smoothed_level(decay: float) -> Column:
        weight = F.when(
            age_weeks >= 0, F.greatest(F.pow(decay, age_weeks), F.lit(_MIN_WEIGHT))
        )
        return F.sum(weight * F.col("conversion_rate")) / F.sum(weight)

    return F.array(*map(smoothed_level, DECAYS))


def _collect_future_weeks(cutoff: date, n_weeks: int) -> Column:
    """Aggregate a series into an array of `to_date` and `actual_rate` per week after `cutoff`."""

    def aggregate_week(to_date: date) -> Column:
        rate = F.max(F.when(F.col("to_date") == to_date, F.col("conversion_rate")))
        return record(to_date=F.lit(to_date), actual_rate=rate)

    return F.array(
        *(aggregate_week(cutoff + timedelta(weeks=n)) for n in range(1, n_weeks + 1))
    )
