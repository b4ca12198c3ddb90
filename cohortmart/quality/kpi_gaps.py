"""Data quality checks that measure how KPI rules and data anomalies affect the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, trim, when

from cohortmart.functions.periods import truncate_to_month
from cohortmart.functions.terms import term_academic_year_start, term_sort_key
from cohortmart.functions.text import starts_with_word
from cohortmart.mart.identity import build_member_email_lookup
from cohortmart.mart.members import get_enrolments
from cohortmart.reports import scope
from cohortmart.settings import Settings


def find_excluded_members(
    roster: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Return home-school members enrolled this year but excluded from `total_members`, and why.

    These members explain the difference between the dashboard and a roster headcount. The home
    school can match either school column, in the member's latest row or any row from this year.
    """
    year = settings.year.start_year
    prefix = settings.school_prefix
    school_1_is_home = starts_with_word(trim("school_1"), prefix)
    school_2_is_home = starts_with_word(trim("school_2"), prefix)
    enrolled = (
        get_enrolments(roster)
        .filter(term_academic_year_start(col("term_sort")) == year)
        .groupBy("contact_id")
        .agg(bool_or(school_1_is_home | school_2_is_home).alias("home_this_year"))
    )
    last_term_year = term_academic_year_start(term_sort_key(col("last_term")))
    reason = (
        when(last_term_year > year, "enrolled for a later year")
        .when(~scope.is_current(settings), "term is spelled differently")
        .when(scope.is_home(settings), None)
        .when(school_1_is_home, "school name is padded")
        .when(school_2_is_home, "home school is listed second")
        .otherwise("latest row names another school or none")
    )
    return (
        members.filter(reason.isNotNull())
        .join(enrolled, "contact_id")
        .filter(col("home_this_year") | school_1_is_home | school_2_is_home)
        .select(
            "contact_id", "last_term", "school_1", "school_2", reason.alias("reason")
        )
    )


def count_ambiguous_active_members(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return `monthly_active_members` with a count of members active only via shared emails.

    An email listed by several members cannot be linked reliably, so those members may not have
    been active at all.
    """
    month = truncate_to_month(col("event_at")).alias("month")
    active_emails = (
        scope.get_dated_member_activity(activity.filter(scope.in_period(settings)))
        .select(month, "contact_id", col("booker_email_norm").alias("email"))
        .distinct()
    )
    return (
        active_emails.join(
            build_member_email_lookup(members).select("email", "claimants"),
            "email",
            "left",
        )
        .join(scope.filter_home_members(members, settings), "contact_id")
        .groupBy("contact_id", "month")
        .agg((F.min("claimants") > 1).alias("contested"))
        .groupBy("month")
        .agg(
            count("*").alias("active_members"),
            count_if("contested").alias("contested_members"),
        )
        .orderBy("month")
    )
