"""Run configuration shared by all pipeline steps and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from cohortmart.functions.periods import AcademicYear


@dataclass(frozen=True)
class Settings:
    """The as-of time, reporting scope and malformed-row handling for a run.

    All timestamps are timezone-naive local times, matching the feeds.

    Attributes:
        as_of: Reference time for the run. Determines the academic year and the end of every window.
        since: Start of year-to-date reports. Defaults to the start of the academic year.
        school_prefix: Leading word or words of a school name that identify a home school.
        window_days: Length of the trailing activity window and the activation window, in days.
        strict: Fail a load on its first malformed row instead of quarantining such rows.
    """

    as_of: datetime
    since: datetime | None = None
    school_prefix: str = "Metro"
    window_days: int = 30
    strict: bool = False

    def __post_init__(self) -> None:
        if self.as_of.tzinfo or (self.since and self.since.tzinfo):
            raise ValueError(
                "as_of and since are wall-clock times and cannot carry a time zone"
            )
        if self.period_start > self.as_of:
            raise ValueError("since cannot be later than as_of")
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")

    @property
    def year(self) -> AcademicYear:
        """The current academic year."""
        return AcademicYear.containing(self.as_of)

    @property
    def period_start(self) -> datetime:
        """The inclusive start of the year-to-date reporting period."""
        return self.since or self.year.start

    @property
    def window_start(self) -> datetime:
        """The inclusive start of the trailing activity window."""
        return self.as_of - timedelta(days=self.window_days)


# Use a fixed as-of time by default so that query results are reproducible.
DEFAULT_SETTINGS = Settings(as_of=datetime(2026, 6, 30, 12))
