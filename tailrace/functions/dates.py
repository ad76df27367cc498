"""Calendar keys and date ranges. Nothing here depends on the session's time zone."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
)

DAYS_IN_WEEK = 7
WEEKS_IN_YEAR = 52

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class DateRange:
    """The half-open date range ``[start, end)``. A reversed range is empty."""

    start: date
    end: date

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """A range written as ``2024-12-23/2025-01-06``."""
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def day_before(cls, day: date) -> "DateRange":
        return cls(day - timedelta(days=1), day)

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"

    def contains(self, day: Column) -> Column:
        return (day >= self.start) & (day < self.end)

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def yearly_pieces(self) -> list["DateRange"]:
        """Split the range at calendar year boundaries."""
        year_starts = [
            date(year + 1, 1, 1) for year in range(self.start.year, self.end.year)
        ]
        bounds = pairwise([self.start, *year_starts, self.end])
        return [DateRange(start, end) for start, end in bounds if start < end]

    def whole_weeks(self) -> "DateRange":
        """Expand the range to ISO week boundaries."""
        return DateRange(
            self.start - timedelta(days=self.start.weekday()),
            self.end + timedelta(days=-self.end.weekday() % DAYS_IN_WEEK),
        )


@dataclass(frozen=True)
class DateSet:
    """A set of dates, not necessarily contiguous."""

    members: frozenset[date]

    def contains(self, day: Column) -> Column:
        return day.isin(self.days())

    def days(self) -> list[date]:
        return sorted(self.members)


Days = DateRange | DateSet


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for any other string."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def iso_week_start(day: Column | str) -> Column:
    """Return the Monday of a date's ISO week, a much cheaper key than ISO year and week number."""
    return trunc(day, "week")


def iso_week_columns(day: Column | str) -> dict[str, Column]:
    """Return ISO 8601 year and week columns by name. A week belongs to the year of its Thursday."""
    return {
        "iso_year": F.year(date_add(iso_week_start(day), 3)),
        "iso_week": weekofyear(day),
    }


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = floor(unix_seconds(timestamp) / timedelta(days=1).total_seconds())
    return date_from_unix_date(epoch_days.cast("int"))
