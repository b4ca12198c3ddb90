"""Shared member and activity filters and aggregations for reports.

In every report, `members` is the member dimension and `activity` is the fact table, either
persisted or lazily computed. Activity is aggregated to one row per member, or per member and day
or month, before joining to the dimension, so highly active members cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, isnotnull, lit, lower, when

from cohortmart.functions.periods import (
    truncate_to_month,
    shift_days,
    timestamp_ntz_lit,
    in_time_range,
)
from cohortmart.functions.text import fill_null_label, starts_with_word
from cohortmart.settings import Settings


def is_home(settings: Settings) -> Column:
    """Check whether the member's first school is a home school."""
    return starts_with_word("school_1", settings.school_prefix)


def is_current(settings: Settings) -> Column:
    """Check whether the member's latest term exactly matches a term in this academic year.

    A member who has already enrolled for next year is therefore no longer current.
    """
    return col("last_term").isin(settings.year.terms)


def is_new(settings: Settings) -> Column:
    """Check whether the member is current and their first term is in this academic year."""
    return is_current(settings) & col("first_term").isin(settings.year.terms)


def has_matured(settings: Settings, days: Column | int) -> Column:
    """Check whether the member joined at least `days` days before the as-of date."""
    return col("join_date") <= date_sub(lit(settings.as_of.date()), days)


def is_in_activation_window(timestamp_col: str, days: Column | int) -> Column:
    """Check whether a timestamp is between midnight on `join_date` and `days` days later, inclusive."""
    join_date = col("join_date")
    return col(timestamp_col).between(
        shift_days(join_date, 0), shift_days(join_date, days)
    )


def normalized_school() -> Column:
    """Return the member's first school in lowercase, with a default label for nulls."""
    return fill_null_label(lower("school_1"))


def filter_home_members(members: DataFrame, settings: Settings) -> DataFrame:
    """Filter to home-school members, regardless of current enrolment."""
    return members.filter(is_home(settings))


def filter_current_home_members(members: DataFrame, settings: Settings) -> DataFrame:
    """Filter to current home-school members, the population for the membership KPIs."""
    return members.filter(is_home(settings) & is_current(settings))


def is_past(settings: Settings) -> Column:
    """Check whether the activity started by `as_of`. The fact table also holds future bookings."""
    return col("event_at") <= timestamp_ntz_lit(settings.as_of)


def in_period(settings: Settings) -> Column:
    """Check whether the activity falls in the year-to-date period."""
    return in_time_range(col("event_at"), settings.period_start, settings.as_of)


def is_recent(settings: Settings) -> Column:
    """Check whether the activity falls in the trailing window, comparing full timestamps."""
    return in_time_range(col("event_at"), settings.window_start, settings.as_of)


def get_dated_member_activity(activity: DataFrame) -> DataFrame:
    """Drop facts with a null member ID or timestamp and rename `student_id` to `contact_id`."""
    member_activity = activity.filter(isnotnull("student_id") & isnotnull("event_at"))
    return member_activity.withColumnRenamed("student_id", "contact_id")


def aggregate_by_member(activity: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate dated activity to one row per member."""
    return get_dated_member_activity(activity).groupBy("contact_id").agg(*aggregates)


def active_members(activity: DataFrame) -> DataFrame:
    """Return the distinct `contact_id` values of members with dated activity."""
    return get_dated_member_activity(activity).select("contact_id").distinct()


def get_active_months(activity: DataFrame) -> DataFrame:
    """Return one row per member and `month` with activity."""
    month = truncate_to_month(col("event_at")).alias("month")
    return get_dated_member_activity(activity).select("contact_id", month).distinct()


def aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity by member and day into `records`, `first_at` and `last_at`."""
    return (
        get_dated_member_activity(activity)
        .groupBy("contact_id", col("event_at").cast("date").alias("day"))
        .agg(
            count("*").alias("records"),
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
        )
    )


def with_early_activity(
    members: DataFrame, activity: DataFrame, days: int
) -> DataFrame:
    """Add `first_at` and `last_at` for activity in each member's activation window, or null if none.

    The window's last day includes only 00:00, so any match on that day is the day's `first_at`.
    """
    window_end = shift_days(col("join_date"), days)
    daily_activity = aggregate_daily_activity(activity).withColumnRenamed(
        "contact_id", "student_id"
    )
    join_condition = (col("student_id") == col("contact_id")) & is_in_activation_window(
        "first_at", days
    )
    capped_last_at = when(col("last_at") > window_end, window_end).otherwise(
        col("last_at")
    )
    return (
        members.join(daily_activity, join_condition, "left")
        .groupBy(members.columns)
        .agg(
            F.min("first_at").alias("first_at"), F.max(capped_last_at).alias("last_at")
        )
    )
