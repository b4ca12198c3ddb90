"""Pre-load validation and reconciliation of the source feeds. Nothing here writes to the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortmart.functions.periods import AcademicYear
from cohortmart.functions.terms import is_malformed_term, term_sort_key
from cohortmart.functions.text import normalize_email, fill_null_label
from cohortmart.mart import activity, experts
from cohortmart.mart.feeds import ADVISING, EVENTS, EXPERTS
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.sets import union_all
from cohortmart.operators.validation import Verdict, check_constraints
from cohortmart.sources.scratch import materialize_if_needed

# Columns compared to distinguish versions of an expert booking.
SCHEDULE_COLUMNS = (
    "booker_email",
    "expert",
    "starting_at",
    "duration",
    "location_type",
)


def check_roster_grain(roster: DataFrame) -> Verdict:
    """Check for one dated roster row per member and term. Violations require tie-breaking."""
    return check_constraints(
        roster, ["contact_id", "lab_term"], required=["team_member_created"]
    )


def check_activity_constraints(candidates: DataFrame) -> Verdict:
    """Report duplicate keys, and null keys per feed, in activity candidates before linking.

    `versions` distinguishes harmless duplicates (1) from records with conflicting rows.
    """
    is_null_key = isnull("source_record_id")
    key_counts = candidates.groupBy(*activity.RECORD_KEY).agg(
        count("*").alias("row_count"),
        count_distinct(struct(*activity.VERSION_COLUMNS)).alias("versions"),
    )
    return Verdict(
        key_counts.filter(is_null_key | (col("row_count") > 1)).select(
            "source_system",
            fill_null_label(activity.event_key(), "").alias("event_key"),
            when(is_null_key, "null_key").otherwise("duplicate_key").alias("violation"),
            "row_count",
            "versions",
        )
    )


def _find_invalid_values(
    table_name: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    value_cols = [
        when(is_invalid, fill_null_label(name, "(null)")).alias(name)
        for name, is_invalid in checks.items()
    ]
    flagged = df.select(lit(table_name).alias("table_name"), *value_cols)
    return flagged.unpivot(
        "table_name", list(checks), "column_name", "bad_value"
    ).dropna()


def find_load_blockers(
    roster: DataFrame,
    expert_bookings: DataFrame,
    expert_raw: DataFrame,
    year: AcademicYear,
) -> Verdict:
    """Report every value that would fail a strict monthly run for the year, with its row count.

    A strict run stops at the first failing step, whereas this check lists all failures at once.
    """
    null_id_check = {"unique_id": isnull("unique_id")}
    malformed_term_check = {"lab_term": is_malformed_term(col("lab_term"))}
    year_export = experts.filter_export_by_year(expert_raw, year)
    invalid_values = union_all(
        [
            _find_invalid_values("roster", roster, malformed_term_check),
            _find_invalid_values(
                "expert_raw",
                year_export,
                experts.malformed_value_checks() | null_id_check,
            ),
            _find_invalid_values(
                "expert_bookings",
                experts.exclude_year(expert_bookings, year),
                null_id_check,
            ),
        ]
    )
    return Verdict(
        invalid_values.groupBy(invalid_values.columns).agg(
            count("*").alias("row_count")
        )
    )


def _reconcile_feed(
    feed: str, df: DataFrame, key_cols: list[str], is_usable: Column | bool
) -> DataFrame:
    has_key = ~array_contains(array(*map(isnull, key_cols)), True)
    is_loadable = has_key & is_usable
    loaded_count = count_distinct(*[when(is_loadable, col(name)) for name in key_cols])
    return df.agg(
        lit(feed).alias("feed"),
        count("*").alias("input_rows"),
        count_if(~has_key).alias("missing_id_rows"),
        count_if(has_key & ~is_loadable).alias("unusable_rows"),
        (count_if(is_loadable) - loaded_count).alias("collapsed_rows"),
        loaded_count.alias("loaded_rows"),
    )


def feed_reconciliation(
    roster: DataFrame,
    bookings: DataFrame,
    expert_bookings: DataFrame,
    registrations: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Count each feed's rows by load outcome: missing ID, unusable, deduplicated or loaded."""
    events = calendar.select(col("id").alias("event_id"), lit(True).alias("known"))
    flagged_registrations = lookup_join(
        registrations.select("event_id", "attendee_id"), events, "event_id"
    )
    has_valid_term = term_sort_key(col("lab_term")).isNotNull()
    return union_all(
        [
            _reconcile_feed("roster", roster, ["contact_id"], has_valid_term),
            _reconcile_feed(ADVISING, bookings, ["id"], True),
            _reconcile_feed(EXPERTS, expert_bookings, ["unique_id"], True),
            _reconcile_feed(
                EVENTS,
                flagged_registrations,
                ["event_id", "attendee_id"],
                isnotnull("known"),
            ),
        ]
    )


def diff_expert_refresh(
    expert_bookings: DataFrame, expert_raw: DataFrame, year: AcademicYear
) -> DataFrame:
    """Return bookings that reloading the year would add, remove or change, ignoring duplicates."""
    existing = expert_bookings.filter(col("academic_year") == year.label)
    incoming = experts.conform_expert_bookings(
        experts.filter_export_by_year(expert_raw, year)
    ).accepted
    sides = {"stored": existing, "fresh": incoming}
    versions = (
        union_all(df.withColumn("side", lit(side)) for side, df in sides.items())
        .filter(isnotnull("unique_id"))
        .groupBy("unique_id", *SCHEDULE_COLUMNS)
        .agg(*[count_if(col("side") == side).alias(side) for side in sides])
    )
    is_unmatched = (col("stored") == 0) | (col("fresh") == 0)
    change_type = (
        when(F.sum("stored") == 0, "added")
        .when(F.sum("fresh") == 0, "removed")
        .when(bool_or(is_unmatched), "changed")
    )
    start_times = {side: when(col(side) > 0, col("starting_at")) for side in sides}
    bookings = versions.groupBy("unique_id").agg(
        change_type.alias("change_type"),
        *[F.sum(side).alias(f"{side}_rows") for side in sides],
        *[F.min(start).alias(f"{side}_start") for side, start in start_times.items()],
    )
    return bookings.filter(isnotnull("change_type"))


def find_orphan_registrations(
    registrations: DataFrame, calendar: DataFrame, email_lookup: DataFrame
) -> DataFrame:
    """Summarize registrations per event missing from the calendar. The fact table omits them."""
    event_ids = calendar.select(col("id").alias("event_id"))
    normalized = registrations.select(
        "event_id", "attendee_id", "created_at", normalize_email("email").alias("email")
    )
    orphans = materialize_if_needed(
        lookup_join(normalized, event_ids, "event_id", "left_anti")
    )
    return (
        lookup_join(orphans, email_lookup, "email")
        .groupBy("event_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("attendee_id").alias("attendees"),
            count_distinct("contact_id").alias("members"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )
