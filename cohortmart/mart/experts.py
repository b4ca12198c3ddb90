"""Conform the wide expert booking export to the booking schema, one academic year at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from cohortmart.functions.parsing import parse_optional_int, repair_iso_timestamp
from cohortmart.functions.periods import (
    AcademicYear,
    academic_year_label,
    duration_minutes,
)
from cohortmart.functions.text import normalize_text
from cohortmart.operators.validation import ValidationResult, validate_rows
from cohortmart.sources.schemas import EXPERT_BOOKINGS

START = "start_local_from_slot"
START_TEXT = "start_iso_no_tz_from_slot"
END_TEXT = "end_iso_no_tz_from_slot"

# Maps each pass-through booking column to its source column in the export.
EXPORT_COLUMNS = {
    "unique_id": "unique_id",
    "booker": "student_name",
    "booker_email": "student_email",
    "booker_affiliation": "student_status",
    "booker_school": "primary_school_college",
    "startup": "venture_name",
    "startup_description": "short_venture_description",
    "question": "agenda",
    "expert": "full_name_from_expert_from_slot",
    "expert_vertical": "primary_vertical_from_expert_from_slot",
    "expert_school": "university_affiliation_from_expert_2_from_slot",
    "expert_type": "expert_type_from_expert_from_slot",
    "created_at": "created",
    "starting_at": START,
    "location_type": "location_from_slot",
}


def _slot_times() -> tuple[Column, Column]:
    return repair_iso_timestamp(col(START_TEXT)), repair_iso_timestamp(col(END_TEXT))


def malformed_value_checks() -> dict[str, Column]:
    """Return a predicate that flags malformed values for each parsed export column.

    Slot times are only used to compute the duration, so they are checked only if both are present.
    """
    year = col("graduation_year")
    start, end = _slot_times()
    has_slot_times = isnotnull(START_TEXT) & isnotnull(END_TEXT)
    duration_overflows = start.isNotNull() & duration_minutes(start, end).isNull()
    return {
        "graduation_year": (year != "") & parse_optional_int(year).isNull(),
        START_TEXT: has_slot_times & start.isNull(),
        END_TEXT: has_slot_times & (end.isNull() | duration_overflows),
    }


def conform_expert_bookings(expert_raw: DataFrame) -> ValidationResult:
    """Map export rows to bookings, deriving graduation year, duration in minutes and academic year.

    Rows are not deduplicated. Rows with a malformed value are rejected and keep the export schema.
    """
    checks = {
        f"malformed {name}": check for name, check in malformed_value_checks().items()
    }
    accepted, rejected = validate_rows(expert_raw, checks)
    columns = {name: col(source) for name, source in EXPORT_COLUMNS.items()} | {
        "booker_grad_year": parse_optional_int(col("graduation_year")),
        "duration": duration_minutes(*_slot_times()),
        "academic_year": academic_year_label(col(START)),
    }
    bookings = accepted.select(
        [columns[name].alias(name) for name in EXPERT_BOOKINGS.names]
    )
    return ValidationResult(bookings, rejected)


def filter_export_by_year(expert_raw: DataFrame, year: AcademicYear) -> DataFrame:
    """Return export rows that start in the academic year, excluding rows with no start time."""
    return expert_raw.filter(year.holds(col(START)))


def exclude_year(existing_bookings: DataFrame, year: AcademicYear) -> DataFrame:
    """Drop bookings labelled with the year being reloaded. Rows with a null label are kept."""
    return existing_bookings.filter(~col("academic_year").eqNullSafe(year.label))


def replace_year(
    existing_bookings: DataFrame, expert_raw: DataFrame, year: AcademicYear
) -> DataFrame:
    """Replace one academic year of bookings from the export, even if it has no rows that year."""
    new_bookings = conform_expert_bookings(
        filter_export_by_year(expert_raw, year)
    ).accepted
    return exclude_year(existing_bookings, year).unionByName(new_bookings)


def no_show_outcome() -> Column:
    """Aggregate a booking's export rows to 1 for a no-show, 0 if attended or null if unrecorded.

    If versions of a booking conflict, a recorded no-show takes precedence.
    """
    status = normalize_text("no_show_tracking")
    return F.max(when(status == "no show", 1).when(status == "attended", 0))
