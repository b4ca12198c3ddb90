"""Academic calendar helpers and timezone-naive date arithmetic.

Values are never converted to timezone-aware timestamps, so results do not depend on the session
time zone and every day has 24 hours.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    year,
)

# An academic year begins on the first day of this month.
ACADEMIC_YEAR_START_MONTH = 9


@dataclass(frozen=True)
class AcademicYear:
    """The year from 1 September of `start_year` to the following 31 August."""

    start_year: int

    @classmethod
    def containing(cls, dt: date) -> AcademicYear:
        """Return the academic year containing a date or datetime."""
        return cls(dt.year - (dt.month < ACADEMIC_YEAR_START_MONTH))

    @property
    def label(self) -> str:
        """The year's label, such as '2025-2026'."""
        return f"{self.start_year}-{self.start_year + 1}"

    @property
    def start(self) -> datetime:
        """The inclusive start of the year."""
        return datetime(self.start_year, ACADEMIC_YEAR_START_MONTH, 1)

    @property
    def end(self) -> datetime:
        """The exclusive end of the year, equal to the start of the next."""
        return datetime(self.start_year + 1, ACADEMIC_YEAR_START_MONTH, 1)

    @property
    def terms(self) -> list[str]:
        """The canonical labels of the year's three terms, in chronological order."""
        return [
            f"{self.start.year} Fall",
            f"{self.end.year} Spring",
            f"{self.end.year} Summer",
        ]

    def holds(self, time: Column) -> Column:
        """Check whether `time` is in this year, using a plain range to allow predicate pushdown."""
        return (time >= timestamp_ntz_lit(self.start)) & (
            time < timestamp_ntz_lit(self.end)
        )


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def in_time_range(time: Column, start: datetime, end: datetime) -> Column:
    """Check whether `time` is between `start` and `end`, inclusive."""
    return time.between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))


def academic_year_start(time: Column) -> Column:
    """Return the start year of the academic year containing a date or timestamp."""
    return year(time) - (month(time) < ACADEMIC_YEAR_START_MONTH).cast("int")


def year_span_label(start_year: Column) -> Column:
    """Return the label of the academic year that begins in `start_year`."""
    return concat(start_year.cast("string"), lit("-"), (start_year + 1).cast("string"))


def academic_year_label(time: Column) -> Column:
    """Return the academic year label for a date or timestamp, such as '2025-2026'."""
    return year_span_label(academic_year_start(time))


def truncate_to_month(time: Column) -> Column:
    """Truncate a date or timestamp to midnight on the first day of its month."""
    return trunc(time.cast("date"), "month").cast("timestamp_ntz")


def month_label(time: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring(time.cast("date").cast("string"), 1, 7)


def month_ordinal(time: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(time) * 12 + month(time)


def shift_days(time: Column, days: Column | int) -> Column:
    """Add `days` to a date or timestamp. Dates are treated as midnight."""
    return time.cast("timestamp_ntz") + make_dt_interval(lit(days))


def shift_minutes(time: Column, minutes: Column) -> Column:
    """Add `minutes` to a timestamp."""
    return time + make_dt_interval(mins=minutes)


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return _seconds_between(start, end).cast("double") / 3600


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the duration in whole minutes, rounded half away from zero, or null on overflow."""
    return F.round(_seconds_between(start, end) / 60).try_cast("int")
