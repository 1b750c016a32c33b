"""Deal losses and backward stage transitions by fiscal period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import fiscal_period, fiscal_quarter, fiscal_year
from funnelscope.funnel import Funnel

# Backward transitions that the sales team counts as losses, as (old stage, new stage).
BACKWARD_TRANSITIONS = (("Buying Process id.", "Qualified"),)


def with_fiscal_calendar(edits: DataFrame) -> DataFrame:
    """Add the edit's `fiscal_year`, `fiscal_quarter` and `fiscal_period`."""
    return edits.withColumns(
        {
            "fiscal_year": fiscal_year("edit_ts"),
            "fiscal_quarter": fiscal_quarter("edit_ts"),
            "fiscal_period": fiscal_period("edit_ts"),
        }
    )


def filter_by_fiscal_years(edits: DataFrame, years: Sequence[int]) -> DataFrame:
    """Add the fiscal calendar columns and filter to the given fiscal years."""
    return with_fiscal_calendar(edits).filter(F.col("fiscal_year").isin(list(years)))


def losses(
    cleaned_edits: DataFrame,
    funnel: Funnel,
    setbacks: Sequence[tuple[str, str]] = BACKWARD_TRANSITIONS,
    *,
    from_funnel_only: bool = False,
) -> DataFrame:
    """Return moves into a lost stage, plus the backward transitions listed in `setbacks`.

    `from_funnel_only` excludes losses of deals that were already lost or in an unknown stage.
    """
    is_loss = funnel.is_lost(funnel.ordinal_of("new_value"))
    if from_funnel_only:
        is_loss &= funnel.ordinal_of("old_value") >= 0
    for old_stage, new_stage in setbacks:
        is_loss |= (F.col("old_value") == old_stage) & (F.col("new_value") == new_stage)
    return cleaned_edits.filter(is_loss)


def get_reported_losses(
    cleaned_edits: DataFrame, funnel: Funnel, fiscal_years: Sequence[int], strict: bool
) -> DataFrame:
    """Return losses in `fiscal_years`. `strict` keeps only moves from the funnel to a lost stage."""
    loss_edits = losses(
        cleaned_edits,
        funnel,
        () if strict else BACKWARD_TRANSITIONS,
        from_funnel_only=strict,
    )
    return filter_by_fiscal_years(loss_edits, fiscal_years)


def loss_aggregates() -> list[Column]:
    """Return the `n_events` and `total_days` aggregates shared by all loss reports."""
    return alias_columns(n_events=F.count("*"), total_days=F.sum("days_in_stage"))
