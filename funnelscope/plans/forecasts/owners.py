"""Sales rep segmentation and published rate forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.funnel import CLOSED_DEFERRED, CLOSED_LOST
from funnelscope.models.smoothing import forecast_rates
from funnelscope.operators.moves import get_stage_entries
from funnelscope.operators.published import SERIES_KEY
from funnelscope.plans.published.audits import get_valid_rate_series
from funnelscope.session import cached, resolve_output_dir
from funnelscope.sinks.files import write_json_lines, write_table
from funnelscope.sources.warehouse import Warehouse

_FIRST_LATE_STAGE = "Short List"


def owner_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    segments: int = 4,
    min_deals: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster reps by deal progression and outcome (k-means), and write the segment means."""
    target = resolve_output_dir(spark, target)
    profiles = _build_owner_profiles(Warehouse(spark, source)).filter(
        F.col("n_deals") >= min_deals
    )
    feature_cols = [name for name in profiles.columns if name.endswith("_share")]
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_profiles = profiles.repartition(
        n_partitions, "owner_id"
    ).sortWithinPartitions("owner_id")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    with cached(assembler.transform(sorted_profiles)) as features_df:
        if features_df.isEmpty():
            clustered_df = features_df.withColumn("segment", F.lit(0))
        else:
            # The block solver fails when there are fewer distinct profiles than segments.
            kmeans = KMeans(k=segments, seed=seed, maxIter=100, solver="row")
            clustered_df = (
                kmeans.fit(features_df)
                .transform(features_df)
                .withColumnRenamed("prediction", "segment")
            )
        segments_df = write_table(
            clustered_df.drop("features"), f"{target}/owner_segments"
        )
    agg_exprs = alias_columns(
        n_owners=F.count("*"), **{name: F.avg(name) for name in feature_cols}
    )
    write_table(
        segments_df.groupBy("segment").agg(*agg_exprs), f"{target}/segment_means"
    )
    return segments_df


def published_rate_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = date(2016, 8, 4),
    weeks_ahead: int = 4,
    min_points: int = 4,
) -> DataFrame:
    """Forecast each published rate series for the weeks after `cutoff` from its own history.

    Also writes the mean absolute error of the forecast and of a naive last-value baseline.
    """
    rates = get_valid_rate_series(Warehouse(spark, source))
    forecast_df = forecast_rates(rates, SERIES_KEY, cutoff, weeks_ahead, min_points)
    actual_rate = F.col("actual_rate")
    metrics = alias_columns(
        decay=F.max("decay"),
        n_rates=F.count(actual_rate),
        mean_absolute_error=F.avg(F.abs(F.col("forecast_rate") - actual_rate)),
        last_rate_error=F.avg(F.abs(F.col("last_rate") - actual_rate)),
    )
    write_json_lines(
        forecast_df.agg(*metrics),
        f"{resolve_output_dir(spark, target)}/rate_forecast_quality",
    )
    return forecast_df.select(*SERIES_KEY, "to_date", "forecast_rate", "actual_rate")


def _build_owner_profiles(warehouse: Warehouse) -> DataFrame:
    """Return each known owner's deal count and share of late-stage, won, deferred and lost deals.

    Only deals with at least one stage entry are counted.
    """
    funnel = warehouse.funnel
    ordinal = F.col("ordinal")
    stage_conditions = {
        "late_share": ordinal.between(
            funnel.stage(_FIRST_LATE_STAGE).ordinal, funnel.open[-1]
        ),
        "won_share": funnel.is_won(ordinal),
        "deferred_share": ordinal == funnel.stage(CLOSED_DEFERRED).ordinal,
        "lost_share": ordinal == funnel.stage(CLOSED_LOST).ordinal,
    }
    share_exprs = {name: F.count_if(name) / F.count("*") for name in stage_conditions}
    return (
        get_stage_entries(warehouse.history, funnel)
        .groupBy("opportunity_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in stage_conditions.items()
            )
        )
        .join(warehouse.deals, "opportunity_id")
        .groupBy("owner_id")
        .agg(*alias_columns(n_deals=F.count("*"), **share_exprs))
        .join(warehouse.owners, "owner_id", "left_semi")
    )
