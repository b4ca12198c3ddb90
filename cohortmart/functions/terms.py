"""Parse, sort and format term labels such as '2025 Fall'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    element_at,
    floor,
    lit,
    lower,
    regexp_extract,
    when,
    year,
)

# Start month of each season, in calendar order. Seasons are numbered from 1 in this order.
SEASONS = {"Spring": 1, "Summer": 6, "Fall": 9}


def term_season(label: Column) -> Column:
    """Return the lowest season number matching the label (case-insensitive), or null if none."""
    lowered = lower(label)
    matches = [
        when(lowered.contains(name.lower()), n) for n, name in enumerate(SEASONS, 1)
    ]
    return coalesce(*matches)


def term_year(label: Column) -> Column:
    """Extract the leading year (one to four digits followed by a space), or null if absent."""
    return regexp_extract(label, r"\A([0-9]{1,4}) ", 1).try_cast("int")


def term_sort_key(label: Column) -> Column:
    """Return a chronological sort key (20253 for '2025 Fall'), or null for an invalid label."""
    return term_year(label) * 10 + term_season(label)


def is_malformed_term(label: Column) -> Column:
    """Check whether the label has a season but no parsable year, such as 'Fall 2025'."""
    return term_season(label).isNotNull() & term_year(label).isNull()


def term_at(time: Column) -> Column:
    """Return the sort key of the term containing a date or timestamp."""
    started_flags = [(F.month(time) >= month).cast("int") for month in SEASONS.values()]
    return sum(started_flags, year(time) * 10)


def _calendar_year(sort_key: Column) -> Column:
    return floor(sort_key / 10).cast("int")


def term_label(sort_key: Column) -> Column:
    """Return the canonical term label for a sort key."""
    season = element_at(lit(list(SEASONS)), sort_key % 10)
    return concat(_calendar_year(sort_key).cast("string"), lit(" "), season)


def term_ordinal(sort_key: Column) -> Column:
    """Return a sequential index that increases by one per term."""
    return _calendar_year(sort_key) * len(SEASONS) + sort_key % 10


def term_academic_year_start(sort_key: Column) -> Column:
    """Return the start year of the term's academic year."""
    return _calendar_year(sort_key) - (sort_key % 10 < len(SEASONS)).cast("int")
