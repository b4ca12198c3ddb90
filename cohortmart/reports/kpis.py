"""The seven dashboard KPIs for membership, activity and activation.

"Active" means booked or registered; the feeds do not record attendance reliably.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from cohortmart.functions.numbers import rounded_ratio
from cohortmart.functions.periods import (
    truncate_to_month,
    month_label,
    timestamp_ntz_lit,
)
from cohortmart.functions.terms import term_academic_year_start, term_sort_key
from cohortmart.operators.running import running_total
from cohortmart.operators.sets import union_all
from cohortmart.reports import scope
from cohortmart.settings import Settings
from cohortmart.sources.schemas import KPI_REPORT


def total_members(members: DataFrame, settings: Settings) -> DataFrame:
    """Count current home-school members, both new and returning."""
    return scope.filter_current_home_members(members, settings).agg(
        count("*").alias("total_ay_members")
    )


def _count_by_term(members: DataFrame, settings: Settings) -> DataFrame:
    current_members = scope.filter_current_home_members(members, settings)
    return current_members.groupBy("last_term").agg(count("*").alias("members"))


def members_by_term(members: DataFrame, settings: Settings) -> DataFrame:
    """Count current home-school members by latest term. A year's terms sort chronologically by name."""
    return _count_by_term(members, settings).orderBy("last_term")


def new_members(members: DataFrame, settings: Settings) -> DataFrame:
    """Count current home-school members whose first term is also in this academic year."""
    new_home_members = scope.filter_home_members(members, settings).filter(
        scope.is_new(settings)
    )
    return new_home_members.agg(count("*").alias("new_members_this_ay"))


def cumulative_members(members: DataFrame, settings: Settings) -> DataFrame:
    """Return `members_by_term` with a running total over the academic year's three terms."""
    year = term_academic_year_start(term_sort_key(col("last_term")))
    cumulative_count = running_total("members", "last_term", year)
    term_counts = _count_by_term(members, settings)
    return term_counts.withColumn("cumulative_members", cumulative_count).orderBy(
        "last_term"
    )


def monthly_active_members(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Count active home-school members per month of the year to date, omitting empty months."""
    return (
        scope.get_active_months(activity.filter(scope.in_period(settings)))
        .join(scope.filter_home_members(members, settings), "contact_id")
        .groupBy("month")
        .agg(count("*").alias("active_members"))
        .orderBy("month")
    )


def _trailing_column_name(settings: Settings) -> str:
    return f"active_{settings.window_days}d"


def trailing_active_members(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Count home-school members with activity in the trailing window."""
    return (
        scope.active_members(activity.filter(scope.is_recent(settings)))
        .join(scope.filter_home_members(members, settings), "contact_id")
        .agg(count("*").alias(_trailing_column_name(settings)))
    )


def activation_details(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return the members in `cohort_activation`, with the time range of any early activity."""
    eligible_members = (
        scope.filter_current_home_members(members, settings)
        .filter(scope.has_matured(settings, settings.window_days))
        .select("contact_id", "join_date")
    )
    return scope.with_early_activity(eligible_members, activity, settings.window_days)


def cohort_activation(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the share of current home-school members active soon after joining, by join month.

    Members are included only once their activation window has elapsed, so the latest cohort can be
    incomplete. Returning members are assigned to the month in which they first joined.
    """
    return (
        activation_details(members, activity, settings)
        .groupBy(truncate_to_month(col("join_date")).alias("cohort_month"))
        .agg(
            count("*").alias("new_members"),
            count("first_at").alias("activated"),
            F.min("first_at").alias("min_event_at"),
            F.max("last_at").alias("max_event_at"),
        )
        .withColumn(
            "activation_rate", rounded_ratio(col("activated"), col("new_members"))
        )
        .orderBy("cohort_month")
    )


def kpi_report(
    members: DataFrame,
    activity: DataFrame,
    settings: Settings,
    read_activity_between: Callable[[date, date], DataFrame] | None = None,
) -> DataFrame:
    """Build a snapshot of all seven KPIs, one row per KPI and slice (a term, a month or 'all').

    Args:
        read_activity_between: Optional reader that returns at least the `activity` rows in a date
            range. Provide it when that is cheaper than a full scan.
    """

    def get_activity_since(start: datetime) -> DataFrame:
        return (
            activity
            if read_activity_between is None
            else read_activity_between(start.date(), settings.as_of.date())
        )

    def format_kpi(
        kpi: str, df: DataFrame, slice_label: Column, count_col: str, *extra_cols: str
    ) -> DataFrame:
        labels = lit(kpi).alias("kpi"), slice_label.alias("slice")
        return df.select(*labels, col(count_col).alias("members"), *extra_cols)

    all_slice = lit("all")
    term_slice = col("last_term")
    kpi_dfs = [
        format_kpi(
            "total_members",
            total_members(members, settings),
            all_slice,
            "total_ay_members",
        ),
        format_kpi(
            "members_by_term", members_by_term(members, settings), term_slice, "members"
        ),
        format_kpi(
            "new_members",
            new_members(members, settings),
            all_slice,
            "new_members_this_ay",
        ),
        format_kpi(
            "cumulative_members",
            cumulative_members(members, settings),
            term_slice,
            "members",
            "cumulative_members",
        ),
        format_kpi(
            "monthly_active_members",
            monthly_active_members(
                members, get_activity_since(settings.period_start), settings
            ),
            month_label(col("month")),
            "active_members",
        ),
        format_kpi(
            "trailing_active_members",
            trailing_active_members(
                members, get_activity_since(settings.window_start), settings
            ),
            all_slice,
            _trailing_column_name(settings),
        ),
        format_kpi(
            "cohort_activation",
            cohort_activation(members, activity, settings),
            month_label(col("cohort_month")),
            "new_members",
            *("activated", "min_event_at", "max_event_at", "activation_rate"),
        ),
    ]
    return union_all(kpi_dfs, fill_missing=True).select(KPI_REPORT.names)


def kpis_by_school(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the membership, trailing-activity and activation KPIs per school in a single pass."""
    window_days = settings.window_days
    first_at = col("first_at")
    last_at = col("last_at")
    # The window never starts and ends on the same day, so any daily range that overlaps it has
    # activity inside it.
    is_recent = (last_at >= timestamp_ntz_lit(settings.window_start)) & (
        first_at <= timestamp_ntz_lit(settings.as_of)
    )
    in_activation_window = scope.is_in_activation_window("first_at", window_days)
    member_flags = (
        members.join(scope.aggregate_daily_activity(activity), "contact_id", "left")
        .groupBy(
            "contact_id",
            scope.normalized_school().alias("school"),
            scope.is_current(settings).alias("current"),
            scope.is_new(settings).alias("new"),
            scope.has_matured(settings, window_days).alias("matured"),
        )
        .agg(
            bool_or(is_recent).alias("recent"),
            bool_or(in_activation_window).alias("early"),
        )
    )
    in_cohort = col("current") & col("matured")
    school_totals = member_flags.groupBy("school").agg(
        count_if("current").alias("total_ay_members"),
        count_if("new").alias("new_members_this_ay"),
        count_if("recent").alias(_trailing_column_name(settings)),
        count_if(in_cohort).alias("cohort_members"),
        count_if(in_cohort & col("early")).alias("activated"),
    )
    activation_rate = rounded_ratio(col("activated"), col("cohort_members"))
    return school_totals.withColumn("activation_rate", activation_rate)
