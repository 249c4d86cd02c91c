"""Reporting periods and the date windows they resolve to."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    expr,
    last_day,
    lit,
    trunc,
)

UNIX_EPOCH = date(1970, 1, 1)


def parse_date(text: str) -> date:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"malformed date {text!r}: expected YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"malformed date {text!r}: {error}") from None


def add_days(day: date, days: int) -> date:
    """Add ``days`` (which may be negative) to ``day``, clamping to the supported date range.

    Logs may contain placeholder dates in the years 1 and 9999, which must not fail a job.
    """
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


@dataclass(frozen=True, order=True)
class DateWindow:
    """A date range from ``start`` to ``end``, both inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"the window {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def days(self) -> list[date]:
        return [
            add_days(self.start, n) for n in range((self.end - self.start).days + 1)
        ]


ALL_DAYS = DateWindow(date.min, date.max)


def group_consecutive_days(days: Iterable[date]) -> list[DateWindow]:
    """Group ``days`` into the fewest contiguous windows, in chronological order."""
    indexed_days = enumerate(sorted(set(days)))
    runs = (
        list(run)
        for _, run in groupby(indexed_days, lambda pair: pair[1].toordinal() - pair[0])
    )
    return [DateWindow(run[0][1], run[-1][1]) for run in runs]


def days_in_windows(windows: Iterable[DateWindow]) -> set[date]:
    """Return all dates covered by any of ``windows``."""
    return {day for window in windows for day in window.days()}


def expand_days(days: Iterable[date], back: int = 0, ahead: int = 0) -> set[date]:
    """Expand each date to include the preceding ``back`` days and following ``ahead`` days."""
    return {add_days(day, offset) for day in days for offset in range(-back, ahead + 1)}


class Period(Protocol):
    """A rule that maps dates to reporting windows, which may overlap."""

    def before(self, as_of: date) -> DateWindow:
        """Return the latest window that ends before ``as_of``."""

    def bounds_before(self, as_of: Column) -> tuple[Column, Column]:
        """Return the inclusive start and end dates of :meth:`before` for a date column."""

    def covering(self, day: date) -> list[DateWindow]:
        """Return all windows that contain ``day``, in chronological order."""

    def bounds_covering(self, day: Column) -> list[tuple[Column, Column]]:
        """Return the inclusive start and end dates of :meth:`covering` for a date column."""


@dataclass(frozen=True)
class TrailingDays:
    """Sliding windows of ``length`` days that advance one day at a time."""

    length: int

    def before(self, as_of: date) -> DateWindow:
        return DateWindow(add_days(as_of, -self.length), add_days(as_of, -1))

    def bounds_before(self, as_of: Column) -> tuple[Column, Column]:
        return date_sub(as_of, self.length), date_sub(as_of, 1)

    def covering(self, day: date) -> list[DateWindow]:
        end_dates = sorted(expand_days([day], ahead=self.length - 1))
        return [DateWindow(add_days(end, 1 - self.length), end) for end in end_dates]

    def bounds_covering(self, day: Column) -> list[tuple[Column, Column]]:
        return [self.bounds_before(date_add(day, n + 1)) for n in range(self.length)]


@dataclass(frozen=True)
class CalendarMonth:
    """Windows from the first to the last day of a month."""

    def before(self, as_of: date) -> DateWindow:
        end = add_days(as_of.replace(day=1), -1)
        return DateWindow(end.replace(day=1), end)

    def bounds_before(self, as_of: Column) -> tuple[Column, Column]:
        end = date_sub(month_start(as_of), 1)
        return month_start(end), end

    def covering(self, day: date) -> list[DateWindow]:
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return [DateWindow(day.replace(day=1), day.replace(day=days_in_month))]

    def bounds_covering(self, day: Column) -> list[tuple[Column, Column]]:
        return [(month_start(day), last_day(day))]


ONE_DAY = TrailingDays(1)
SEVEN_DAYS = TrailingDays(7)
MONTH = CalendarMonth()


def date_literal(day: date) -> Column:
    """Build a literal column for any date in the data. ``F.lit`` fails before the year 1000."""
    return expr(f"DATE '{day}'")


def is_date_in(column_name: str, days: Iterable[date]) -> Column:
    """Check whether the date in ``column_name`` is one of ``days``."""
    in_list = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{column_name} IN ({in_list})") if in_list else lit(False)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return (datediff(end, start) / 7).cast("int")
