"""Calendar month helpers: date conversions, sequential month indexes and range filters."""

import calendar
from collections.abc import Callable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_MONTHS = tuple(range(1, 13))
DECEMBER = 12

# A predicate on a year column and a month column, such as ``MonthRange.contains``.
PeriodFilter = Callable[[Column, Column], Column]


def is_valid_year(year: Column) -> Column:
    """Return true for years in the supported date range, 1 to 9999."""
    return year.between(MINYEAR, MAXYEAR)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return F.when(_is_valid_year_month(year, month), F.make_date(year, month, F.lit(1)))


def month_number(year: Column, month: Column) -> Column:
    """Return a sequential month index, or null if the year or month is invalid."""
    return F.when(_is_valid_year_month(year, month), year * 12 + month - 1)


def date_to_month_number(day: date) -> int:
    """Return the ``month_number`` of the month containing ``day``."""
    return day.year * 12 + day.month - 1


def year_of(month_index: Column) -> Column:
    """Extract the year from a ``month_number``."""
    return F.floor(month_index / 12)


def month_of(month_index: Column) -> Column:
    """Extract the calendar month (1 to 12) from a ``month_number``."""
    return month_index % 12 + 1


def month_number_to_date(month_index: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.make_date(year_of(month_index), month_of(month_index), F.lit(1))


def add_months(day: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of the target month."""
    year, month = divmod(date_to_month_number(day) + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class MonthRange:
    """The range of months whose first day is between ``first`` and ``last``, inclusive.

    ``months`` restricts the range to specific months of each year. The default range covers every
    valid year and month.
    """

    first: date = date.min
    last: date = date.max
    months: tuple[int, ...] = ALL_MONTHS

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends ({self.last}) before it starts ({self.first})"
            )

    def contains(self, year: Column, month: Column) -> Column:
        """Return whether a year and month fall within the range.

        Each column is compared only with literals to allow Parquet predicate pushdown. Spark can't
        push down a comparison of dates built from the columns.
        """
        in_range = (
            month.between(1, 12)
            if self.months == ALL_MONTHS
            else month.isin(*self.months)
        )
        in_range &= year.between(self.first.year, self.last.year)
        first_month = self.first.month if self.first.day == 1 else self.first.month + 1
        if first_month > 1:
            in_range &= (year > self.first.year) | (month >= first_month)
        if self.last.month < 12:
            in_range &= (year < self.last.year) | (month <= self.last.month)
        return in_range


def lookback_range(
    as_of: date, lookback_months: int, months: tuple[int, ...] = ALL_MONTHS
) -> MonthRange:
    """Return the range of months that start on or after ``as_of`` minus the lookback.

    The cutoff keeps its day of the month, so a two-month lookback from 15 January excludes November.
    """
    if lookback_months < 0:
        raise ValueError(f"the lookback can't be negative: {lookback_months}")
    return MonthRange(first=add_months(as_of, -lookback_months), months=months)


def single_month_range(day: date) -> MonthRange:
    """Return a range covering only the month containing ``day``."""
    return MonthRange(day.replace(day=1), day)


def _is_valid_year_month(year: Column, month: Column) -> Column:
    return is_valid_year(year) & month.between(1, 12)
