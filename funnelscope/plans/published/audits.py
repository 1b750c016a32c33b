"""Validation and trend reports for the published rate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.numbers import safe_ratio
from funnelscope.operators.periods import WINDOW_MONTHS
from funnelscope.operators.published import RATE_KEY, SERIES_KEY, current_records
from funnelscope.sources.warehouse import Warehouse

# A rate truncated to four decimals may differ from numerator / denominator by up to this much.
_RATE_TOLERANCE = 0.00011


def get_valid_rate_series(warehouse: Warehouse) -> DataFrame:
    """Return the current record for each rate key, keeping only rates between 0 and 1."""
    required_cols = [*RATE_KEY, "report_date", "record_id", "conversion_rate"]
    current_df = current_records(
        warehouse.table("published_rates").select(required_cols)
    )
    valid_df = current_df.filter(F.col("conversion_rate").between(0, 1))
    return valid_df.select(*SERIES_KEY, "to_date", "conversion_rate")


def published_rates_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate the published records, returning one row per record and failed check."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    rate = F.col("conversion_rate")
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    ordinal = funnel.ordinal_of("from_stage")
    expected_labels = F.when(
        funnel.is_rated(ordinal),
        F.array(funnel.name_of(ordinal), funnel.label_of(ordinal)),
    )
    exceeds_tolerance = (
        F.abs(rate - safe_ratio(numerator, denominator)) > _RATE_TOLERANCE
    )
    checks = {
        "missing_figure": rate.isNull() | numerator.isNull() | denominator.isNull(),
        "bad_rate": ~rate.between(0, 1),
        "bad_counts": denominator.isNotNull() & ~numerator.between(0, denominator),
        "rate_mismatch": rate.between(0, 1)
        & numerator.isNotNull()
        & denominator.isNotNull()
        & exceeds_tolerance,
        "bad_window": ~F.col("from_date").eqNullSafe(
            F.add_months("to_date", -WINDOW_MONTHS)
        ),
        "bad_label": ~F.array("from_stage", "to_stage").eqNullSafe(expected_labels),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    published = warehouse.table("published_rates")
    return published.select("record_id", F.explode(violations).alias("fault")).dropna(
        subset="fault"
    )


def published_rate_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute the week-over-week change and four-week moving average of each published rate.

    Gaps are not filled. A series has at most one current record per day, so its window partition
    is bounded by the number of days it spans.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("to_date"))
    week_ago_window = series_window.rangeBetween(-7, -7)
    four_week_window = series_window.rangeBetween(-27, 0)
    rate = F.col("conversion_rate")
    trend_cols = alias_columns(
        weekly_change=rate - F.max(rate).over(week_ago_window),
        avg_4_weeks=F.avg(rate).over(four_week_window),
        n_points=F.count(rate).over(four_week_window).cast("int"),
    )
    return get_valid_rate_series(Warehouse(spark, source)).select("*", *trend_cols)
