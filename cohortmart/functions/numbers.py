"""Counts and ratios for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def rounded_ratio(part: Column, whole: Column, scale: int = 3) -> Column:
    """Return the ratio of two counts rounded half up, or null if `whole` is 0.

    Uses decimal division because doubles can round ties incorrectly: 201/400 must give 0.503.
    """
    ratio = try_divide(part.cast("decimal(19,0)"), whole.cast("decimal(19,0)"))
    return F.round(ratio, scale).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(when(condition, col(column)))
