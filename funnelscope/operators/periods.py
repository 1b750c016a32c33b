"""Time windows, fiscal years and snapshot dates used to compute conversion rates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, as_column
from funnelscope.functions.dates import (
    FISCAL_YEAR_END_MONTH,
    timestamp_literal,
    subtract_months,
    subtract_report_months,
)

# Snapshots use a one-year lookback. The last quarter is a grace period in which deals can still
# convert but no new deals join the cohort.
WINDOW_MONTHS = 12
GRACE_MONTHS = 3


@dataclass(frozen=True)
class RateWindow:
    """Deals join a cohort from `start` to `cohort_end` inclusive and may convert until `end`."""

    start: date
    cohort_end: date
    end: datetime

    def __post_init__(self) -> None:
        if not self.start <= self.cohort_end <= self.end.date():
            raise ValueError(f"the dates of {self} are out of order")

    @classmethod
    def trailing(cls, anchor: date) -> RateWindow:
        """Build a snapshot window ending at 00:00 on `anchor`, excluding the rest of that day."""
        return cls(
            subtract_months(anchor, WINDOW_MONTHS),
            subtract_months(anchor, GRACE_MONTHS),
            datetime.combine(anchor, time.min),
        )

    @classmethod
    def whole_days(cls, start: date, cohort_end: date, last_day: date) -> RateWindow:
        return cls(start, cohort_end, datetime.combine(last_day, time.max))

    @classmethod
    def months_ago(cls, today: date, from_months: int, to_months: int) -> RateWindow:
        """Build a range report window whose cohort and conversion periods span the same full days."""
        last_day = subtract_report_months(today, to_months)
        return cls.whole_days(
            subtract_report_months(today, from_months), last_day, last_day
        )

    @classmethod
    def fiscal_years(cls, first_year: int, last_year: int) -> RateWindow:
        start, end_exclusive = (
            subtract_months(date(year, 1, 1), 12 - FISCAL_YEAR_END_MONTH)
            for year in (first_year, last_year + 1)
        )
        last_day = end_exclusive - timedelta(days=1)
        return cls.whole_days(start, last_day, last_day)

    def with_days(
        self, start: date | None, cohort_end: date | None, last_day: date | None
    ) -> RateWindow:
        """Return a copy with the given bounds overridden. `last_day` includes the full day."""
        end = datetime.combine(last_day, time.max) if last_day else self.end
        return RateWindow(start or self.start, cohort_end or self.cohort_end, end)

    def holds(self, edit_ts: ColumnLike) -> Column:
        return as_column(edit_ts).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def admits(self, edit_ts: ColumnLike) -> Column:
        """Return whether an edit is on or before `cohort_end`. Does not check `start`."""
        return as_column(edit_ts) < timestamp_literal(
            self.cohort_end + timedelta(days=1)
        )


class FiscalYears:
    """A report's fiscal years, as contiguous date ranges (`runs`) and their overall `span`."""

    def __init__(self, years: Iterable[int]) -> None:
        if not (sorted_years := sorted(set(years))):
            raise ValueError("a report needs a fiscal year")
        start_years = (year for year in sorted_years if year - 1 not in sorted_years)
        end_years = (year for year in sorted_years if year + 1 not in sorted_years)
        self.runs = list(map(RateWindow.fiscal_years, start_years, end_years))
        self.span = RateWindow.fiscal_years(sorted_years[0], sorted_years[-1])

    def hold(self, edit_ts: ColumnLike) -> Column:
        return reduce(or_, (run.holds(edit_ts) for run in self.runs))

    def next_run(self, edit_ts: ColumnLike) -> Column:
        """Return the index of the next run after `edit_ts`, or null inside a run or after the last."""
        conditions = (
            as_column(edit_ts) < timestamp_literal(run.start) for run in self.runs
        )
        run_indices = (
            F.when(is_before, index) for index, is_before in enumerate(conditions)
        )
        return F.when(~self.hold(edit_ts), F.coalesce(*run_indices))


@dataclass(frozen=True)
class Anchors:
    """Evenly spaced snapshot dates, indexed from 0 in chronological order."""

    last: date
    count: int
    step_days: int = 7

    def __post_init__(self) -> None:
        if self.count < 1 or self.step_days < 1:
            raise ValueError("anchors need a positive count and step")

    @classmethod
    def daily(cls, first: date, last: date) -> Anchors:
        return cls(last, (last - first).days + 1, step_days=1)

    @property
    def first(self) -> date:
        return self.last - timedelta(days=self.step_days * (self.count - 1))

    @property
    def span(self) -> RateWindow:
        """The range from the start of the first anchor's window to the end of the last anchor's."""
        return replace(
            RateWindow.trailing(self.last), start=RateWindow.trailing(self.first).start
        )

    @property
    def dates(self) -> list[date]:
        return [
            self.first + timedelta(days=self.step_days * n) for n in range(self.count)
        ]

    def include(self, day: ColumnLike) -> Column:
        """Return whether `day` is an anchor date."""
        is_aligned = F.datediff(F.lit(self.last), day) % self.step_days == 0
        return as_column(day).between(self.first, self.last) & is_aligned

    def date_of(self, index: ColumnLike) -> Column:
        return F.date_add(F.lit(self.first), as_column(index) * self.step_days)

    def number_from(self, day: Column) -> Column:
        """Return the index of the first anchor on or after `day`; `count` if none or `day` is null."""
        index = F.ceil(F.datediff(day, F.lit(self.first)) / self.step_days).cast("int")
        return F.greatest(F.least(index, F.lit(self.count)), F.lit(0))
