"""Point-in-time features for open deals.

Every deal that closed before the cutoff provides training examples: its features are computed at
a few *snapshots*, spaced evenly over its lifetime. Deals that are open at the cutoff get the same
features for scoring, and no data after the cutoff is used.

Two weights make the examples representative of the deals open on any given day. Each deal is
weighted by the number of days it was open. An inverse probability of censoring weight then
corrects for slow deals being observed to close only if they were created early enough.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, record
from funnelscope.functions.dates import days_between, timestamp_literal
from funnelscope.funnel import Funnel
from funnelscope.operators.extract import CLOSE_DATE_FIELD, STAGE_FIELD, join_deals
from funnelscope.operators.moves import arrival, get_stage_entries
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize

LEAD_FIELDS = ("Created by lead convert", "opportunityCreatedFromLead")

_CATEGORICAL_FEATURES = ["stage", "deal_type", "account_country"]
_NUMERIC_FEATURES = [
    "log_days_in_stage",
    "log_age",
    "log_postponements",
    "from_lead",
    "owner_log_odds",
]
_SNAPSHOTS_PER_DEAL = 6
_NUM_HASH_FEATURES = 4_096
_OWNER_PRIOR_DEALS = 20


def build_feature_stages() -> list[Transformer]:
    """Return the pipeline stages that build `features`. Hashing handles null and unseen values."""
    return [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES,
            outputCol="categories",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
    ]


def get_deal_closings(history: DataFrame, funnel: Funnel) -> DataFrame:
    """Return `closed_ts` and `won` for each deal's first entry into a won or lost stage."""
    closed_entries = get_stage_entries(history, funnel).filter(
        ~funnel.is_open("ordinal")
    )
    first_entry = F.min(arrival())
    agg_cols = alias_columns(
        closed_ts=first_entry["edit_ts"], won=funnel.is_won(first_entry["ordinal"])
    )
    return closed_entries.groupBy("opportunity_id").agg(*agg_cols)


def build_training_and_scoring_sets(
    history: DataFrame,
    deals: DataFrame,
    funnel: Funnel,
    cutoff: date,
    closings: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the training examples and the features of the deals open at the cutoff.

    Training examples include `won`, `days_to_close` and `weight`. Pass a precomputed
    `get_deal_closings` result as `closings` to avoid an extra scan of the history.
    """
    closings = get_deal_closings(history, funnel) if closings is None else closings
    prior_history = history.filter(F.col("edit_ts") < timestamp_literal(cutoff))
    closed_ts = F.col("closed_ts")
    opened_ts = F.least("created_ts", closed_ts)
    fractions = (
        (index + 0.5) / _SNAPSHOTS_PER_DEAL for index in range(_SNAPSHOTS_PER_DEAL)
    )
    training_times = F.array(
        *(opened_ts + (closed_ts - opened_ts) * fraction for fraction in fractions)
    )
    snapshot_times = F.when(
        closed_ts.isNull(), F.array(timestamp_literal(cutoff))
    ).otherwise(training_times)
    lifetimes = materialize(
        deals.filter(F.col("created_ts") < timestamp_literal(cutoff))
        .select(
            "opportunity_id", "created_ts", "deal_type", "account_country", "owner_id"
        )
        .join(
            closings.filter(closed_ts < timestamp_literal(cutoff)),
            "opportunity_id",
            "left",
        )
        .withColumns(
            {"moments": snapshot_times, "life_days": days_between(opened_ts, closed_ts)}
        )
    )
    deal_snapshots = materialize(
        lifetimes.join(
            _build_snapshots(prior_history, lifetimes, funnel), "opportunity_id", "left"
        )
    )

    snapshot_ts = F.col("moment")
    snapshot = F.get("views", "point")
    stage_entry_ts = F.coalesce(snapshot["arrival"]["edit_ts"], opened_ts)
    features = {
        "stage": F.coalesce(funnel.name_of(snapshot["arrival"]["ordinal"]), F.lit("")),
        "deal_type": F.lower(F.trim("deal_type")),
        "account_country": F.lower(F.trim("account_country")),
        "log_days_in_stage": F.log1p(days_between(stage_entry_ts, snapshot_ts)),
        "log_age": F.log1p(days_between(opened_ts, snapshot_ts)),
        "log_postponements": F.log1p(F.coalesce(snapshot["postponements"], F.lit(0))),
        "from_lead": F.coalesce(snapshot["from_lead"], F.lit(False)),
        "days_to_close": days_between(snapshot_ts, closed_ts),
        "stage_percent": funnel.probability_of(
            F.coalesce(snapshot["arrival"]["ordinal"], F.lit(0))
        ),
    }
    features_df = (
        _with_owner_log_odds(deal_snapshots)
        .select("*", F.posexplode("moments").alias("point", "moment"))
        .withColumns(features)
    )
    training_df = features_df.join(
        F.broadcast(_weights(lifetimes, cutoff)), "life_days"
    )
    columns = ["opportunity_id", *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES]
    return (
        training_df.select(*columns, "won", "days_to_close", "weight"),
        features_df.filter(closed_ts.isNull()).select(*columns, "stage_percent"),
    )


def _build_snapshots(
    history: DataFrame, lifetimes: DataFrame, funnel: Funnel
) -> DataFrame:
    """Return one row per deal, with its state at each timestamp in `moments` stored in `views`."""
    field = F.col("field_event")
    event_cols = alias_columns(
        ordinal=F.when(field == STAGE_FIELD, funnel.ordinal_of("new_value")),
        postpones=field == CLOSE_DATE_FIELD,
        from_lead=field.isin(*LEAD_FIELDS),
    )

    def aggregate_snapshot(index: int) -> Column:
        before_snapshot = F.col("edit_ts") < F.get("moments", index)
        return record(
            arrival=F.max(
                F.when(before_snapshot & F.col("ordinal").isNotNull(), arrival())
            ),
            postponements=F.count_if(before_snapshot & F.col("postpones")),
            from_lead=F.bool_or(before_snapshot & F.col("from_lead")),
        )

    relevant_history = history.filter(
        field.isin(STAGE_FIELD, CLOSE_DATE_FIELD, *LEAD_FIELDS)
    )
    edits = relevant_history.select(
        "opportunity_id", "event_seq", "edit_ts", *event_cols
    )
    return (
        join_deals(
            materialize(edits.distinct()), lifetimes.select("opportunity_id", "moments")
        )
        .groupBy("opportunity_id")
        .agg(
            F.array(*map(aggregate_snapshot, range(_SNAPSHOTS_PER_DEAL))).alias("views")
        )
    )


def _weights(lifetimes: DataFrame, cutoff: date) -> DataFrame:
    """Return the sample `weight` for each `life_days` value, with at most one row per day."""
    durations = F.array(
        record(life_days="life_days", n_followed=F.lit(0)),
        record(
            life_days=days_between(F.least("created_ts", "closed_ts"), F.lit(cutoff)),
            n_followed=F.lit(1),
        ),
    )
    histogram = (
        lifetimes.select(F.inline(durations))
        .groupBy("life_days")
        .agg(F.sum("n_followed").alias("n"))
    )
    desc_window = Window.orderBy(F.desc("life_days"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed_fraction = F.sum("n").over(desc_window) / F.sum("n").over(full_window)
    return histogram.select(
        "life_days", ((F.col("life_days") + 1) / observed_fraction).alias("weight")
    )


def _with_owner_log_odds(deals: DataFrame) -> DataFrame:
    """Add the owner's smoothed log odds of winning, leave-one-out to avoid target leakage."""
    n_won = F.count_if("won")
    n_closed = F.count("won")
    overall_win_rate = deals.agg((n_won + 1) / (n_closed + 2)).first()[0]
    owner_stats = deals.groupBy("owner_id").agg(
        *alias_columns(wins=n_won, losses=n_closed - n_won)
    )

    def smoothed_count(count_col: str, won: bool, prior_rate: float) -> Column:
        own_count = F.col("won").eqNullSafe(won).cast("int")
        return (
            F.coalesce(F.col(count_col) - own_count, F.lit(0))
            + _OWNER_PRIOR_DEALS * prior_rate
        )

    odds = smoothed_count("wins", True, overall_win_rate) / smoothed_count(
        "losses", False, 1 - overall_win_rate
    )
    joined = salted_join(
        deals, owner_stats, ["owner_id"], "left", spread_by="opportunity_id"
    )
    return joined.withColumn("owner_log_odds", F.log(odds))
