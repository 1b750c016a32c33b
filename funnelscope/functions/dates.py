"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, as_column

FISCAL_YEAR_END_MONTH = 9
DAYS_PER_REPORT_MONTH = 30


def timestamp_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal. A plain date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def truncate_to_day(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def truncate_to_week(time: ColumnLike) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(truncate_to_day(time), "week")


def truncate_to_month(time: ColumnLike) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(time), "month")


def ceil_to_day(time: ColumnLike) -> Column:
    """Round a timestamp up to a date. Exact midnight keeps its own date."""
    return F.date_add(
        truncate_to_day(as_column(time) - interval_literal(timedelta.resolution)), 1
    )


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def fiscal_year(time: ColumnLike, end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    """Return the fiscal year, named for the calendar year in which it ends."""
    return F.year(F.add_months(truncate_to_day(time), 12 - end_month))


def fiscal_quarter(time: ColumnLike, end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    return F.quarter(F.add_months(truncate_to_day(time), 12 - end_month))


def fiscal_period(time: ColumnLike, end_month: int = FISCAL_YEAR_END_MONTH) -> Column:
    """Format the fiscal year and quarter as a string, e.g. `2016Q1` for 2015-10-01."""
    year = fiscal_year(time, end_month)
    quarter = fiscal_quarter(time, end_month)
    return F.concat(year.cast("string"), F.lit("Q"), quarter.cast("string"))


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def subtract_report_months(today: date, months: int) -> date:
    """Subtract 30-day months, the unit used to specify range reports."""
    if isinstance(months, bool) or not isinstance(months, int):
        raise ValueError(f"a month offset must be a whole number, not {months!r}")
    return today - timedelta(days=DAYS_PER_REPORT_MONTH * months)
