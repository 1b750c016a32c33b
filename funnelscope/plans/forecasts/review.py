"""Comparison of the sales reps' quarterly forecasts with actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import evaluate_once, alias_columns, total
from funnelscope.functions.dates import fiscal_period, subtract_months
from funnelscope.functions.parsing import parse_amount, parse_iso_date
from funnelscope.operators.periods import RateWindow
from funnelscope.operators.states import state_columns_as_of
from funnelscope.plans.defaults import FISCAL_YEARS
from funnelscope.plans.scopes import deals_as_of
from funnelscope.sources.warehouse import Warehouse


def quarter_forecast_review(
    spark: SparkSession, source: str, *, fiscal_years: Sequence[int] = FISCAL_YEARS
) -> DataFrame:
    """Compare each rep's forecast for a fiscal quarter with the actual deal outcomes.

    A deal is due if, at the start of the quarter, it is open and expected to close within the
    quarter. Its owner and amount are taken as of the quarter start; an unparseable amount counts
    as 0. The forecast weights each amount by the stage's win probability. A deal has slipped if,
    at the end of the quarter, it is neither won nor lost and is expected to close later.
    """
    warehouse = Warehouse(spark, source)
    funnel = warehouse.funnel
    year_starts = [RateWindow.fiscal_years(year, year).start for year in fiscal_years]
    quarter_starts = [
        subtract_months(day, -3 * quarter)
        for day in year_starts
        for quarter in range(4)
    ]
    as_of_dates = quarter_starts + [subtract_months(day, -3) for day in quarter_starts]

    start = F.col("as_of")
    end = F.add_months("as_of", 3)
    start_state = state_columns_as_of(start, funnel)
    end_state = state_columns_as_of(end, funnel)
    forecast_cols = evaluate_once(
        ordinal=funnel.ordinal_of(start_state["stage"]),
        close_date=start_state["close_date"],
    )
    due_date = parse_iso_date("close_date")
    outcome_cols = evaluate_once(
        owner_id=start_state["owner_id"],
        amount=start_state["amount"],
        last_ordinal=funnel.ordinal_of(end_state["stage"]),
        last_close_date=end_state["close_date"],
    )
    due_deals = (
        deals_as_of(warehouse, as_of_dates)
        .filter(start.isin(quarter_starts))
        .select("*", forecast_cols)
        .filter(funnel.is_open("ordinal") & (due_date >= start) & (due_date < end))
        .select("as_of", "ordinal", outcome_cols)
        .withColumn("amount", parse_amount("amount"))
    )

    is_won = funnel.is_won("last_ordinal")
    is_lost = funnel.is_lost("last_ordinal")
    is_closed = (is_won | is_lost).eqNullSafe(True)
    agg_exprs = alias_columns(
        n_due=F.count("*"),
        n_unpriced=F.count_if(F.col("amount").isNull()),
        due_amount=total("amount"),
        forecast_amount=total(F.col("amount") * funnel.probability_of("ordinal")) / 100,
        n_won=F.count_if(is_won),
        n_lost=F.count_if(is_lost),
        n_slipped=F.count_if(~is_closed & (parse_iso_date("last_close_date") >= end)),
        won_amount=total("amount", where=is_won),
    )
    return due_deals.groupBy(
        fiscal_period(start).alias("fiscal_period"), "owner_id"
    ).agg(*agg_exprs)
