"""The expert refresh across the 1 September rollover, when it stops updating the closed year."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnotnull, isnull, lit

from cohortmart.functions.numbers import sum_or_zero
from cohortmart.functions.periods import AcademicYear
from cohortmart.functions.text import fill_null_label
from cohortmart.mart.experts import conform_expert_bookings
from cohortmart.operators.sets import union_all
from cohortmart.plans.steps import refresh_expert_bookings
from cohortmart.plans.store import MartStore
from cohortmart.settings import Settings


def missed_bookings(stored: DataFrame, expert_raw: DataFrame) -> DataFrame:
    """Count the export's valid bookings missing from the stored table, per academic year."""
    exported = conform_expert_bookings(expert_raw).accepted.select(
        "academic_year", "unique_id"
    )
    stored_ids = stored.select("unique_id", lit(True).alias("stored")).distinct()
    return (
        exported.distinct()
        .join(stored_ids, "unique_id", "left")
        .groupBy("academic_year")
        .agg(
            count_if(isnotnull("unique_id") & isnull("stored")).alias("missed_bookings")
        )
    )


def refresh_across_rollover(
    store: MartStore,
    august_export: DataFrame,
    september_export: DataFrame,
    closing_year: AcademicYear,
) -> DataFrame:
    """Run a year's last monthly refresh and the next year's first, and count the missed bookings.

    Returns the stored row count per academic year after each run, and the final `missed_bookings`
    count. Use `merge_closed_year_changes` to load those bookings.
    """
    runs = {
        "rows_in_august": (
            august_export,
            (closing_year.end - timedelta(days=1)).replace(day=1),
        ),
        "rows_in_september": (september_export, closing_year.end),
    }
    counts = []
    for name, (export, as_of) in runs.items():
        refresh_expert_bookings(store, export, Settings(as_of))
        stored = store.expert_bookings.read()
        counts.append(stored.groupBy("academic_year").agg(count("*").alias(name)))
    return (
        union_all(
            [*counts, missed_bookings(stored, september_export)], fill_missing=True
        )
        .groupBy(fill_null_label("academic_year", "none").alias("academic_year"))
        .agg(*[sum_or_zero(name).alias(name) for name in [*runs, "missed_bookings"]])
    )
