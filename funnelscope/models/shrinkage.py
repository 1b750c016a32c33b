"""Empirical Bayes priors for rates estimated from few deals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.functions.numbers import log_gamma
from funnelscope.session import cached, materialize

MIN_WEIGHT, MAX_WEIGHT = 1.0, 1000.0

_GRID_STEPS_PER_SIDE = 48
_SEARCH_PASSES = 3


def fit_priors(counts: DataFrame, group_col: str) -> DataFrame:
    """Estimate `prior_rate` and the maximum-likelihood `prior_weight` for each group.

    `numerator` successes out of `denominator` trials are modeled as beta-binomial around the
    group's pooled rate. The weight is found by a coarse-to-fine grid search on a log scale.
    Identical counts are scored once, so the search cost does not grow with the row count. The
    number of groups must be small.
    """
    log_step = math.log(MAX_WEIGHT / MIN_WEIGHT) / 2
    with cached(
        counts.groupBy(group_col, "numerator", "denominator").count()
    ) as histogram:
        pooled_rate = F.sum(F.col("count") * F.col("numerator")) / F.sum(
            F.col("count") * F.col("denominator")
        )
        initial_weight = F.lit(math.sqrt(MIN_WEIGHT * MAX_WEIGHT))
        priors = histogram.groupBy(group_col).agg(
            *alias_columns(prior_rate=pooled_rate, prior_weight=initial_weight)
        )
        for _ in range(_SEARCH_PASSES):
            log_step /= _GRID_STEPS_PER_SIDE
            priors = _refine_priors(histogram, priors, group_col, log_step)
        return materialize(priors)


def _refine_priors(
    histogram: DataFrame, priors: DataFrame, group_col: str, log_step: float
) -> DataFrame:
    weight = F.col("prior_weight")
    successes = F.col("numerator")
    trials = F.col("denominator")
    alpha = weight * F.col("prior_rate")
    beta = weight * (1 - F.col("prior_rate"))
    # The likelihood is a ratio of gamma functions with these numerator and denominator arguments.
    numerator_args = (successes + alpha, trials - successes + beta, weight)
    denominator_args = (alpha, beta, trials + weight)
    terms = F.array(
        *(
            record(up=num, down=den)
            for num, den in zip(numerator_args, denominator_args, strict=True)
        )
    )
    log_ratio = log_gamma(F.col("up")) - log_gamma(F.col("down"))

    offsets = F.sequence(F.lit(-_GRID_STEPS_PER_SIDE), F.lit(_GRID_STEPS_PER_SIDE))
    candidate_weight = weight * F.exp(F.col("offset") * log_step)
    candidates = priors.withColumn("offset", F.explode(offsets)).withColumn(
        "prior_weight",
        F.least(F.greatest(candidate_weight, F.lit(MIN_WEIGHT)), F.lit(MAX_WEIGHT)),
    )
    return (
        histogram.join(F.broadcast(candidates), group_col)
        .select("*", F.inline(terms))
        .groupBy(*candidates.columns)
        .agg(F.round(F.sum(F.col("count") * log_ratio), 4).alias("fit"))
        .groupBy(group_col, "prior_rate")
        .agg(F.max(F.struct("fit", weight))["prior_weight"].alias("prior_weight"))
    )
