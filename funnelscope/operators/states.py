"""Point-in-time snapshots of deal fields as of the start of given days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.dates import ceil_to_day
from funnelscope.funnel import Funnel
from funnelscope.operators.extract import (
    AMOUNT_FIELD,
    CLOSE_DATE_FIELD,
    OWNER_FIELD,
    STAGE_FIELD,
    tracked_edits,
)


def build_deal_snapshots(
    history: DataFrame, deals: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return one row per deal and `as_of` date, for deals that existed at the start of that date.

    Use `state_columns_as_of` to read field values from the result. Edits are pre-aggregated per
    deal, field and date, so even a heavily skewed deal shuffles few rows.
    """
    snapshot_dates = F.lit(sorted(set(dates)))
    effective_from = F.array_min(
        F.filter(snapshot_dates, lambda day: day >= ceil_to_day("edit_ts"))
    )
    periods_by_deal = (
        tracked_edits(
            history, (STAGE_FIELD, OWNER_FIELD, AMOUNT_FIELD, CLOSE_DATE_FIELD)
        )
        .groupBy("opportunity_id", "field_event", effective_from.alias("since"))
        .agg(
            F.min(F.struct("edit_ts", "event_seq", "old_value")).alias("first"),
            F.max(F.struct("edit_ts", "event_seq", "new_value")).alias("last"),
        )
        .groupBy("opportunity_id")
        .agg(
            F.collect_list(F.struct("field_event", "since", "first", "last")).alias(
                "periods"
            )
        )
    )
    return (
        deals.join(periods_by_deal, "opportunity_id", "left")
        .withColumn("as_of", F.explode(snapshot_dates))
        .filter(F.col("as_of") >= ceil_to_day("created_ts"))
    )


def state_columns_as_of(as_of: Column, funnel: Funnel) -> dict[str, Column]:
    """Return expressions for `stage`, `owner_id`, `amount` and `close_date` as of a snapshot date.

    `as_of` must be one of the dates passed to `build_deal_snapshots`. Each field takes the new
    value of its latest edit up to that date, falling back to the old value of its first edit.
    """

    def get_field_value(field: str, default: Column | None = None) -> Column:
        field_periods = F.filter(
            "periods", lambda period: period["field_event"] == field
        )
        past_periods = F.filter(field_periods, lambda period: period["since"] <= as_of)
        return (
            F.when(
                F.size(past_periods) > 0, F.array_max(past_periods["last"])["new_value"]
            )
            .when(
                F.size(field_periods) > 0,
                F.array_min(field_periods["first"])["old_value"],
            )
            .otherwise(default)
        )

    return {
        "stage": funnel.current_name(
            get_field_value(STAGE_FIELD, F.col("current_stage"))
        ),
        "owner_id": get_field_value(OWNER_FIELD, F.col("owner_id")),
        "amount": get_field_value(AMOUNT_FIELD),
        "close_date": get_field_value(CLOSE_DATE_FIELD),
    }
