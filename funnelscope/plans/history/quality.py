"""Data quality checks for the edit log."""

from __future__ import annotations

import string
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import is_in, lookup, alias_columns
from funnelscope.functions.dates import interval_literal, truncate_to_month
from funnelscope.operators.cleaning import rename_legacy_stages
from funnelscope.operators.components import connected_components
from funnelscope.operators.extract import STAFF_FIELD, STAGE_FIELD, filter_by_field
from funnelscope.operators.similarity import build_similarity_edges
from funnelscope.operators.skew import salted_join
from funnelscope.operators.tallies import count_edits_and_deals
from funnelscope.operators.timeline import EDIT_ORDER, with_previous_values
from funnelscope.plans.scopes import distinct_history
from funnelscope.session import materialize
from funnelscope.sources.warehouse import Warehouse, deal_by_deal

_BUCKETS_PER_MONTH = 4_096


def history_quality_audit(
    spark: SparkSession, source: str, *, late_after_hours: int = 24
) -> DataFrame:
    """Report duplicates, late-arriving rows and rows that the extract silently drops, by month."""
    warehouse = Warehouse(spark, source)
    owners = warehouse.owners.select("owner_id", F.lit(True).alias("has_owner"))

    def with_has_owner(deals: DataFrame) -> DataFrame:
        return salted_join(
            deals, owners, ["owner_id"], "left", spread_by="opportunity_id"
        )

    edit_ts = F.col("edit_ts")
    is_known_deal = F.col("created_ts").isNotNull()
    edit_checks = {
        "n_no_field": F.col("field_event").isNull(),
        "n_late": F.col("loaded_ts")
        > edit_ts + interval_literal(timedelta(hours=late_after_hours)),
    }
    deal_checks = {
        "n_unknown_deal": ~is_known_deal,
        "n_no_owner": is_known_deal & F.col("has_owner").isNull(),
        "n_before_creation": edit_ts < F.col("created_ts"),
    }
    columns = ["opportunity_id", *EDIT_ORDER, *alias_columns(**edit_checks)]
    month = truncate_to_month(edit_ts).alias("edit_month")
    count_exprs = {check: F.count_if(check) for check in (*edit_checks, *deal_checks)}
    violation_counts = (
        distinct_history(
            warehouse, lambda history: history.select(columns), with_has_owner
        )
        .withColumns(deal_checks)
        .groupBy(month)
        .agg(*alias_columns(n_events=F.count("*"), **count_exprs))
    )
    raw_counts = warehouse.history.groupBy(month).agg(F.count("*").alias("n_rows"))
    return raw_counts.join(violation_counts, "edit_month")


def history_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Find stage changes whose old value differs from the new value of the deal's previous one.

    A mismatch indicates missing or duplicate edits.
    """
    warehouse = Warehouse(spark, source)

    def select_stage_changes(history: DataFrame) -> DataFrame:
        edits = rename_legacy_stages(
            filter_by_field(history, STAGE_FIELD), warehouse.funnel
        )
        return edits.select("opportunity_id", *EDIT_ORDER, "old_value", "new_value")

    @deal_by_deal
    def get_changes_with_previous(subset: Warehouse) -> DataFrame:
        sample = subset.history_sample(select_stage_changes)
        return with_previous_values(
            select_stage_changes(subset.history), ["new_value"], sample=sample
        )

    mismatch_cols = alias_columns(
        previous_seq="previous_event_seq",
        expected_value="previous_new_value",
        found_value="old_value",
    )
    return (
        get_changes_with_previous(warehouse)
        .select("event_seq", "opportunity_id", "edit_ts", *mismatch_cols)
        .filter(F.col("previous_seq").isNotNull())
        .filter(~F.col("found_value").eqNullSafe(F.col("expected_value")))
    )


def unknown_stage_values(spark: SparkSession, source: str) -> DataFrame:
    """List stage values missing from both the funnel and the noise list, to help maintain them.

    `suggested_stage` is the stage that a value matches after trimming and lowercasing.
    """
    warehouse = Warehouse(spark, source)
    spellings = warehouse.funnel.spellings
    value = F.col("raw_value")
    unmatched_values = _unpivot_field_values(warehouse.history, STAGE_FIELD).filter(
        ~is_in(value, spellings)
    )
    noise_values = warehouse.table("noise_values").toDF("raw_value")
    staff_names = (
        _unpivot_field_values(warehouse.history, STAFF_FIELD).select(value).distinct()
    )

    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    normalized_value = F.translate(
        F.btrim(value, F.lit(" \N{NO-BREAK SPACE}")), upper, lower
    )
    stage_lookup = {
        name.translate(str.maketrans(upper, lower)): s.name
        for name, s in spellings.items()
    }
    return (
        count_edits_and_deals(unmatched_values, ["raw_value"])
        .join(noise_values, "raw_value", "left_anti")
        .withColumn("suggested_stage", lookup(stage_lookup, normalized_value))
        .join(staff_names.withColumn("is_staff_name", F.lit(True)), "raw_value", "left")
        .fillna({"is_staff_name": False})
    )


def rep_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the spelling variants of each staff name, replacing a manually maintained list.

    Names within a case-insensitive edit distance of 2 are linked, and each connected component
    is a cluster. `listed` is true if any spelling in the cluster is on the noise list.
    """
    warehouse = Warehouse(spark, source)
    staff_names = _unpivot_field_values(warehouse.history, STAFF_FIELD).filter(
        F.col("raw_value") != ""
    )
    noise_values = warehouse.table("noise_values")
    names = materialize(
        staff_names.select(*alias_columns(name="raw_value", on_list=F.lit(False)))
        .unionByName(
            noise_values.select(*alias_columns(name="noise_value", on_list=F.lit(True)))
        )
        .groupBy("name")
        .agg(F.bool_or("on_list").alias("on_list"))
        .withColumn("text", F.lower("name"))
    )
    distinct_texts = names.select("text").distinct()
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    components = nodes.join(
        connected_components(build_similarity_edges(nodes)), "node", "left"
    )
    roots = components.select("text", F.coalesce("root", "node").alias("root"))
    clustered_names = materialize(
        salted_join(names, roots, ["text"], "inner", spread_by="name")
    )
    clusters = clustered_names.groupBy("root").agg(
        *alias_columns(
            cluster_name=F.min("name"),
            cluster_size=F.count("*"),
            listed=F.bool_or("on_list"),
        )
    )
    enriched_names = salted_join(
        clustered_names, clusters, ["root"], "inner", spread_by="name"
    )
    return enriched_names.select("name", "cluster_name", "cluster_size", "listed")


def heavy_hitter_deals(
    spark: SparkSession, source: str, *, percent: int = 1
) -> DataFrame:
    """Find deals with at least `percent` percent of a month's rows, e.g. from an integration loop.

    The first pass counts rows per hash bucket. A heavy hitter's bucket must also reach the
    threshold, and a month has at most 100 / `percent` such buckets, so the second pass counts only
    a small set of candidate deals. The resulting counts are exact.
    """
    if percent < 1:
        raise ValueError("the threshold must be at least 1 percent")
    edits = Warehouse(spark, source).history.select(
        "opportunity_id",
        truncate_to_month("edit_ts").alias("edit_month"),
        F.pmod(F.hash("opportunity_id"), F.lit(_BUCKETS_PER_MONTH)).alias("bucket"),
    )
    meets_threshold = F.col("count") * 100 >= F.col("month_rows") * percent
    candidate_buckets = (
        edits.groupBy("edit_month", "bucket")
        .count()
        .withColumn("month_rows", F.sum("count").over(Window.partitionBy("edit_month")))
        .filter(meets_threshold)
        .drop("count")
    )
    return (
        edits.join(F.broadcast(candidate_buckets), ["edit_month", "bucket"])
        .groupBy("edit_month", "opportunity_id", "month_rows")
        .count()
        .filter(meets_threshold)
        .select(
            "edit_month",
            "opportunity_id",
            F.col("count").alias("approx_rows"),
            "month_rows",
        )
    )


def _unpivot_field_values(history: DataFrame, field: str) -> DataFrame:
    """Unpivot the old and new values of a field's edits into a single `raw_value` column."""
    raw_value = F.explode(F.array("old_value", "new_value")).alias("raw_value")
    return filter_by_field(history, field).select(
        "opportunity_id", "event_seq", raw_value
    )
