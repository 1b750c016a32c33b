"""Operators for published rate records and the log of CRM write attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import evaluate_once, alias_columns
from funnelscope.functions.parsing import (
    FAILED,
    get_first_error_code,
    parse_crm_response,
    get_response_status,
)
from funnelscope.funnel import Funnel
from funnelscope.operators.cohorts import RATE_COLUMNS
from funnelscope.operators.periods import WINDOW_MONTHS, Anchors
from funnelscope.operators.skew import salted_join

SERIES_KEY = ("owner_id", "from_stage")
RATE_KEY = ("owner_id", "to_date", "from_stage")
RECORD_COLUMNS = ("record_id", *RATE_KEY, "report_date", *RATE_COLUMNS)


def to_snapshot_records(
    rates: DataFrame, funnel: Funnel, report_date: date, *extra_cols: str
) -> DataFrame:
    """Convert rates per `to_date` and `ordinal` to the published record schema."""
    dimension_cols = alias_columns(
        from_date=F.add_months("to_date", -WINDOW_MONTHS),
        to_date="to_date",
        report_date=F.lit(report_date),
        from_stage=funnel.name_of("ordinal"),
        to_stage=funnel.label_of("ordinal"),
    )
    return rates.select(*extra_cols, *dimension_cols, *RATE_COLUMNS)


def with_report_position(
    records: DataFrame, funnel: Funnel, anchors: Anchors
) -> DataFrame:
    """Add a 1-based `position`, ordered by newest snapshot first and then by funnel stage.

    The position is computed without a sort and assumes that every snapshot is complete.
    """
    n_newer_snapshots = anchors.count - 1 - anchors.number_from(F.col("to_date"))
    position = n_newer_snapshots * len(funnel.rated) + funnel.ordinal_of("from_stage")
    return records.withColumn("position", position)


def current_records(published: DataFrame) -> DataFrame:
    """Return the latest record per rate key. `n_versions` counts its records, including reruns."""
    order_cols = ["report_date", "record_id"]
    value_cols = [
        name for name in published.columns if name not in (*RATE_KEY, *order_cols)
    ]
    return (
        published.groupBy(*RATE_KEY)
        .agg(
            *alias_columns(
                latest=F.max(F.struct(*order_cols, *value_cols)),
                n_versions=F.count("*"),
            )
        )
        .select(*RATE_KEY, "latest.*", "n_versions")
    )


def upsert_records(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `published`. `incoming` must have unique keys and is read twice.

    Every matched record takes the incoming rate columns and report date. `action` marks each row
    as `updated`, `inserted` or `kept`. Inserted rows have no `record_id` yet.
    """
    update_cols = ("report_date", *RATE_COLUMNS)
    updates = incoming.select(*RATE_KEY, F.struct(*update_cols).alias("fresh"))
    is_matched = F.col("fresh").isNotNull()
    existing = (
        salted_join(published, updates, RATE_KEY, "left", spread_by="record_id")
        .withColumns(
            {
                c: F.when(is_matched, F.col("fresh")[c]).otherwise(F.col(c))
                for c in update_cols
            }
        )
        .select(
            *published.columns,
            F.when(is_matched, "updated").otherwise("kept").alias("action"),
        )
    )
    unmatched = incoming.join(
        published.select(*RATE_KEY).distinct(), list(RATE_KEY), "left_anti"
    )
    inserted = unmatched.withColumn("action", F.lit("inserted"))
    return existing.unionByName(inserted, allowMissingColumns=True)


def update_rates_by_id(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite `conversion_rate` for records that match `updates` on `record_id`."""
    rate_updates = updates.select(
        "record_id", F.struct("conversion_rate").alias("update")
    )
    is_matched = F.col("update").isNotNull()
    rate = F.when(is_matched, F.col("update.conversion_rate")).otherwise(
        F.col("conversion_rate")
    )
    has_id = F.col("record_id").isNotNull()
    joined = published.filter(has_id).join(rate_updates, "record_id", "left")
    updated = joined.withColumn("conversion_rate", rate).select(*published.columns)
    return updated.union(published.filter(~has_id))


def with_outcome(attempts: DataFrame) -> DataFrame:
    """Replace `response` with its parsed `outcome` and, for failures, the first `status_code`."""
    error_code = F.when(F.col("outcome") == FAILED, get_first_error_code("reply"))
    return (
        attempts.select("*", evaluate_once(reply=parse_crm_response("response")))
        .withColumn("outcome", get_response_status("reply"))
        .withColumn("status_code", error_code)
        .drop("response", "reply")
    )


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the latest `outcome` and `n_attempts` per record, after deduplicating the log."""
    columns = ["attempt_ts", "attempt_id", "outcome"]
    return (
        with_outcome(attempts.filter(F.col("record_id").isNotNull()))
        .select("record_id", *columns)
        .distinct()
        .groupBy("record_id")
        .agg(
            *alias_columns(
                outcome=F.max(F.struct(*columns))["outcome"], n_attempts=F.count("*")
            )
        )
    )
