"""Deal-level predictions and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import days_between
from funnelscope.models.deal_features import (
    get_deal_closings,
    build_training_and_scoring_sets,
    build_feature_stages,
)
from funnelscope.models.quality import evaluate_regressor, evaluate_classifier
from funnelscope.models.surprise import with_surprise_scores
from funnelscope.operators.tallies import rank_by_score
from funnelscope.plans.defaults import MODEL_CUTOFF
from funnelscope.plans.scopes import stays_of_deals
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import write_json_lines, write_table
from funnelscope.sources.warehouse import Warehouse

_RIDGE_PENALTY = 0.001
_OTHER_STAGE_LABEL = "(other)"

# Baseline predictions, used when there is no training data.
_BASELINE_WIN_PROBABILITY_SQL = "stage_percent / 100"
_BASELINE_DAYS_TO_CLOSE_SQL = "round(expm1(log_age))"


def win_propensity_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Train on past deals and predict the win probability of each deal open at `cutoff`.

    Writes the model, its predictions and evaluation metrics. `won` is the actual outcome, or null
    if the deal has not closed. If there are no closed deals to train on, the prediction falls back
    to the funnel's probability for the deal's stage.
    """
    warehouse = Warehouse(spark, source)
    output_dir = f"{resolve_output_dir(spark, target)}/win_propensity"
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, family="binomial", weightCol="weight"
    )
    label = F.col("won").cast("double")
    probability = F.round(vector_to_array("probability")[1], 4)
    scored = _fit_and_score(
        warehouse,
        cutoff,
        estimator,
        label,
        probability,
        _BASELINE_WIN_PROBABILITY_SQL,
        output_dir,
    )
    columns = alias_columns(win_probability="score", won="won")
    predictions = write_table(
        scored.select("opportunity_id", *columns), f"{output_dir}/predictions"
    )
    write_json_lines(
        evaluate_classifier(predictions, "win_probability", "won"),
        f"{output_dir}/quality",
    )
    return predictions


def days_to_close_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Train on past deals and predict the remaining days to close for each deal open at `cutoff`.

    The label is the square root of the days, so that a few very slow deals do not inflate every
    prediction. Writes the model, its predictions and evaluation metrics. If there are no closed
    deals to train on, the prediction falls back to the deal's current age.
    """
    warehouse = Warehouse(spark, source)
    output_dir = f"{resolve_output_dir(spark, target)}/days_to_close"
    estimator = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="l-bfgs", weightCol="weight"
    )
    label = F.sqrt("days_to_close")
    days = F.round(F.greatest("prediction", F.lit(0.0)) ** 2, 2)
    scored = _fit_and_score(
        warehouse,
        cutoff,
        estimator,
        label,
        days,
        _BASELINE_DAYS_TO_CLOSE_SQL,
        output_dir,
    )
    columns = alias_columns(
        predicted_days="score", actual_days=days_between(F.lit(cutoff), "closed_ts")
    )
    predictions = write_table(
        scored.select("opportunity_id", *columns), f"{output_dir}/predictions"
    )
    write_json_lines(
        evaluate_regressor(predictions, "predicted_days", "actual_days"),
        f"{output_dir}/quality",
    )
    return predictions


def unusual_deal_histories(
    spark: SparkSession, source: str, *, top: int | None = None
) -> DataFrame:
    """Rank deals by how anomalous the order or timing of their stage transitions is.

    Each row includes the deal's most anomalous transition. A typical transition adds about 1 to
    each of the two surprise scores. `score` is the excess over that in standard deviations, so a
    history is not flagged just for being long. Returns every deal with a transition, unless `top`
    sets the maximum `position`.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    stage_cols = alias_columns(
        stage=funnel.name_of("value"), next_stage=funnel.name_of("next_value")
    )
    ended_intervals = stays_of_deals(warehouse, funnel.ordinal_of).dropna(
        subset="valid_to"
    )
    transitions = materialize(
        ended_intervals.select("opportunity_id", *stage_cols, "days").fillna(
            _OTHER_STAGE_LABEL
        )
    )

    surprise = F.col("order_surprise") + F.col("pace_surprise")
    n_terms = 2 * F.count("*")
    most_anomalous = F.max(F.struct(surprise, "stage", "next_stage", "days"))
    deal_aggs = alias_columns(
        score=F.round((F.sum(surprise) - n_terms) / F.sqrt(n_terms), 4),
        n_moves=F.count("*"),
        order_surprise=F.round(F.avg("order_surprise"), 4),
        pace_surprise=F.round(F.avg("pace_surprise"), 4),
        oddest_move=F.concat_ws(
            " > ", most_anomalous["stage"], most_anomalous["next_stage"]
        ),
        oddest_move_days=most_anomalous["days"],
    )
    scored = materialize(
        with_surprise_scores(transitions).groupBy("opportunity_id").agg(*deal_aggs)
    )
    ranked = rank_by_score(scored, "score", spread_by="opportunity_id")
    return ranked if top is None else ranked.filter(F.col("position") <= top)


def _fit_and_score(
    warehouse: Warehouse,
    cutoff: date,
    estimator: Estimator,
    label: Column,
    score: Column,
    baseline_sql: str,
    output_dir: str,
) -> DataFrame:
    """Fit and save a model, score the open deals with the reloaded model, and join their outcomes."""
    history = warehouse.history
    funnel = warehouse.funnel
    closings = materialize(get_deal_closings(history, funnel))
    training_set, open_deals = build_training_and_scoring_sets(
        history, warehouse.deals, funnel, cutoff, closings
    )
    training_set = materialize(training_set)
    if training_set.isEmpty():
        model = PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {baseline_sql} prior FROM __THIS__")]
        )
        score = F.col("prior")
    else:
        pipeline = Pipeline(stages=[*build_feature_stages(), estimator])
        model = pipeline.fit(training_set.withColumn("label", label))
    model.write().overwrite().save(f"{output_dir}/model")
    scored = (
        PipelineModel.load(f"{output_dir}/model")
        .transform(open_deals)
        .withColumn("score", score)
    )
    return scored.join(closings, "opportunity_id", "left")
