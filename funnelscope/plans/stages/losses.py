"""Stage exits and losses by fiscal period, computed from the edit log.

With `narrow=True`, loss reports exclude backward transitions and losses of deals that were not
in a funnel stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns, total
from funnelscope.functions.dates import fiscal_period
from funnelscope.functions.numbers import percentage
from funnelscope.funnel import CLOSED_DEFERRED, CLOSED_LOST
from funnelscope.operators.cohorts import enters_stage
from funnelscope.operators.losses import (
    loss_aggregates,
    filter_by_fiscal_years,
    get_reported_losses,
)
from funnelscope.plans.defaults import FISCAL_YEARS
from funnelscope.plans.scopes import timed_history, timed_moves
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.files import write_csv
from funnelscope.sources.warehouse import Warehouse


def exits_by_fiscal_quarter(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    fiscal_years: Sequence[int] = FISCAL_YEARS,
) -> DataFrame:
    """Write a CSV of exit counts and days in stage, per stage and fiscal quarter."""
    edits = filter_by_fiscal_years(
        timed_history(Warehouse(spark, source), fiscal_years), fiscal_years
    )
    keys = ["fiscal_period", "old_value"]
    report = edits.groupBy(keys).agg(*loss_aggregates())
    return write_csv(
        report, f"{resolve_output_dir(spark, target)}/exits_by_quarter", order_by=keys
    )


def losses_by_fiscal_year(
    spark: SparkSession,
    source: str,
    *,
    fiscal_years: Sequence[int] = FISCAL_YEARS,
    narrow: bool = False,
) -> DataFrame:
    """Aggregate counts and days in stage per fiscal year for each loss or backward transition."""
    return _aggregate_losses_by(
        "fiscal_year", Warehouse(spark, source), fiscal_years, narrow
    )


def losses_by_fiscal_quarter(
    spark: SparkSession,
    source: str,
    *,
    fiscal_years: Sequence[int] = FISCAL_YEARS,
    narrow: bool = False,
) -> DataFrame:
    """Aggregate counts and days in stage per quarter for each loss or backward transition."""
    return _aggregate_losses_by(
        "fiscal_period", Warehouse(spark, source), fiscal_years, narrow
    )


def loss_share(
    spark: SparkSession,
    source: str,
    *,
    fiscal_years: Sequence[int] = FISCAL_YEARS,
    narrow: bool = False,
) -> DataFrame:
    """Compute each loss transition's percentage shares per fiscal quarter.

    Shares are relative to all losses, to their total days in stage, and to the quarter's losses.
    """
    losses = materialize(
        _aggregate_losses_by(
            "fiscal_period", Warehouse(spark, source), fiscal_years, narrow
        )
    )
    quarter_totals = losses.groupBy("fiscal_period").agg(
        F.sum("n_events").alias("in_period")
    )
    shares = alias_columns(
        pct_events=percentage("n_events", losses.agg(F.sum("n_events")).scalar()),
        pct_days=percentage("total_days", losses.agg(F.sum("total_days")).scalar()),
        pct_period_events=percentage("n_events", "in_period"),
    )
    return losses.join(F.broadcast(quarter_totals), "fiscal_period").select(
        *losses.columns, *shares
    )


def loss_rate_by_stage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of exits from each stage that end deferred or lost, per fiscal quarter."""
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    keys = alias_columns(
        fiscal_period=fiscal_period("edit_ts"), stage=funnel.name_of("old_ordinal")
    )
    aggregates = alias_columns(
        n_exits=F.count("*"),
        n_deferred=F.count_if(enters_stage(funnel.stage(CLOSED_DEFERRED).ordinal)),
        n_lost=F.count_if(enters_stage(funnel.stage(CLOSED_LOST).ordinal)),
        loss_days=total("days_in_stage", where=funnel.is_lost("new_ordinal")),
        loss_rate=F.count_if(funnel.is_lost("new_ordinal")) / F.count("*"),
    )
    exits = timed_moves(warehouse).filter(~funnel.is_lost("old_ordinal"))
    return exits.groupBy(*keys).agg(*aggregates)


def _aggregate_losses_by(
    period_column: str, warehouse: Warehouse, years: Sequence[int], narrow: bool
) -> DataFrame:
    losses = get_reported_losses(
        timed_history(warehouse, years), warehouse.funnel, years, narrow
    )
    return losses.groupBy(period_column, "old_value", "new_value").agg(
        *loss_aggregates()
    )
