"""Filters and joins that select the edits and deals for a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import is_in
from funnelscope.operators.periods import RateWindow
from funnelscope.operators.skew import salted_join, bloom_semi_join

# Values of `field_event`, as the CRM writes them.
STAGE_FIELD = "StageName"
OWNER_FIELD = "Owner"
AMOUNT_FIELD = "Amount"
CLOSE_DATE_FIELD = "CloseDate"
STAFF_FIELD = "SDR Created By"
TRACKED_FIELDS = (
    "StageName",
    "created",
    "Created by lead convert",
    "opportunityCreatedFromLead",
)

NEW_BUSINESS = "New Business"

EDIT_COLUMNS = (
    "event_seq",
    "opportunity_id",
    "edit_ts",
    "field_event",
    "old_value",
    "new_value",
)


def tracked_edits(
    history: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Filter to edits of `fields`, by default stage changes and deal creation events."""
    return history.filter(is_in("field_event", fields))


def filter_by_field(history: DataFrame, field: str) -> DataFrame:
    return history.filter(F.col("field_event") == field)


def filter_by_deal_type(deals: DataFrame, deal_type: str = NEW_BUSINESS) -> DataFrame:
    return deals.filter(F.col("deal_type") == deal_type)


def with_owner(deals: DataFrame, owners: DataFrame, how: str = "inner") -> DataFrame:
    """Join owner columns onto deals. By default, deals without a matching owner are dropped."""
    return salted_join(deals, owners, ["owner_id"], how, spread_by="opportunity_id")


def join_deals(
    edits: DataFrame,
    deals: DataFrame,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join each edit to its deal, salting hot keys to mitigate skew."""
    return salted_join(
        edits, deals, ["opportunity_id"], how, spread_by="event_seq", sample=sample
    )


def semi_join_deals(
    edits: DataFrame, deals: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Semi-join edits to a small subset of deals, dropping most non-matches before any shuffle."""
    return bloom_semi_join(
        edits, deals, "opportunity_id", spread_by="event_seq", sample=sample
    )


def select_extract_columns(joined: DataFrame, window: RateWindow) -> DataFrame:
    """Select the extract's output columns from edits joined to their deal and owner."""
    return joined.select(
        "opportunity_id",
        F.lit(window.start).alias("start_date"),
        F.lit(window.end.date()).alias("end_date"),
        "edit_ts",
        "created_ts",
        "last_modified_ts",
        "field_event",
        "old_value",
        "new_value",
        "opp_name",
        "current_stage",
        "owner_name",
    )
