"""Prune state table reads to the months that a micro-batch can affect.

Live tables are sorted by a timestamp that is stable across a record's versions, such as the event
start time. Each batch's timestamps become date range predicates for Parquet data skipping.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, inline, lit, make_date, struct

from cohortmart.functions.periods import truncate_to_month, month_ordinal
from cohortmart.sources.tables import DAY_COLUMN

# Above this limit, ranges are merged across the smallest gaps. The only cost is a larger scan.
MAX_DATE_RANGES = 16


def build_month_predicate(df: DataFrame, time_col: str) -> Column:
    """Build a `DAY_COLUMN` predicate covering every month that appears in `df[time_col]`."""
    months_df = (
        df.select(month_ordinal(col(time_col)).alias("number")).dropna().distinct()
    )
    months = sorted(ordinal for (ordinal,) in months_df.collect())
    largest_gaps = sorted(pairwise(months), key=lambda gap: gap[0] - gap[1])[
        : MAX_DATE_RANGES - 1
    ]
    inner_bounds = sorted(
        month for gap in largest_gaps if gap[1] - gap[0] > 1 for month in gap
    )
    bounds = [*months[:1], *inner_bounds, *months[-1:]]

    def get_month_start(month: int) -> Column:
        year, month_index = divmod(month - 1, 12)
        return make_date(lit(year), lit(month_index + 1), lit(1))

    day = col(DAY_COLUMN)
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    predicates = [
        (day >= get_month_start(first)) & (day < get_month_start(last + 1))
        for first, last in ranges
    ]
    return reduce(or_, predicates, lit(False))


def with_historical_months(bookings: DataFrame) -> DataFrame:
    """Union the booking stream with a null-ID row for each month a booking has been scheduled in.

    Bookings can be rescheduled, so the stored and incoming versions may fall in different months.
    Spark's state store tracks the months seen for each ID. Requires the update output mode.
    """
    # Wrap the month in a struct so that collect_set also retains null months.
    month = struct(truncate_to_month(col("starting_at")).alias("starting_at"))
    history_df = bookings.groupBy("id").agg(collect_set(month).alias("months"))
    return bookings.unionByName(
        history_df.select(inline("months")), allowMissingColumns=True
    )
