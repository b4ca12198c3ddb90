"""Report entry points that read directly from a directory of raw tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortmart.mart.activity import member_activity
from cohortmart.mart.feeds import EXPERTS
from cohortmart.mart.members import build_member_dim
from cohortmart.mart.queries import member_term_history
from cohortmart.mart.views import open_mart
from cohortmart.reports import (
    engagement,
    enrolment,
    experts,
    kpis,
    sketches,
    teams,
    trends,
)
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_member_dim(RawTables(spark, data_dir)["roster"])


def total_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count home-school members in the current academic year."""
    return kpis.total_members(_load_members(spark, data_dir), settings)


def members_by_term(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count current home-school members by their latest term."""
    return kpis.members_by_term(_load_members(spark, data_dir), settings)


def new_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count current home-school members who joined this academic year."""
    return kpis.new_members(_load_members(spark, data_dir), settings)


def cumulative_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count current home-school members by latest term, with a running total."""
    return kpis.cumulative_members(_load_members(spark, data_dir), settings)


def monthly_active_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct active home-school members for each month of the year to date."""
    mart = open_mart(spark, data_dir, settings)
    activity = mart.member_activity_since(settings.period_start)
    return kpis.monthly_active_members(mart.members, activity, settings)


def trailing_active_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count home-school members active in the trailing window."""
    mart = open_mart(spark, data_dir, settings)
    activity = mart.member_activity_since(settings.window_start)
    return kpis.trailing_active_members(mart.members, activity, settings)


def cohort_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of current members active within the activation window, by join month."""
    mart = open_mart(spark, data_dir, settings)
    return kpis.cohort_activation(mart.members, mart.member_activity, settings)


def activation_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the members in the activation KPI with their first and last activity in the window."""
    mart = open_mart(spark, data_dir, settings)
    return kpis.activation_details(mart.members, mart.member_activity, settings)


def kpis_by_school(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute membership, activity and activation KPIs for each school."""
    mart = open_mart(spark, data_dir, settings)
    return kpis.kpis_by_school(mart.members, mart.member_activity, settings)


def daily_trailing_active(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count trailing 7-day and 30-day active members for each day of the year to date."""
    mart = open_mart(spark, data_dir, settings)
    lookback = timedelta(days=max(trends.TRAILING_WINDOWS) + 1)
    activity = mart.member_activity_since(settings.period_start - lookback)
    return trends.daily_trailing_active(mart.members, activity, settings)


def active_member_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count first-time, retained, returned and lapsed members per month."""
    mart = open_mart(spark, data_dir, settings)
    return trends.active_member_flows(mart.members, mart.member_activity, settings)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the active share of each join cohort by months since joining."""
    mart = open_mart(spark, data_dir, settings)
    return trends.cohort_retention(mart.members, mart.member_activity, settings)


def activation_by_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute activation per join cohort for windows from one week to three months."""
    mart = open_mart(spark, data_dir, settings)
    return trends.activation_by_window(mart.members, mart.member_activity, settings)


def activity_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count records and distinct members by academic year, month and feed, with subtotals."""
    return trends.activity_rollup(
        open_mart(spark, data_dir, settings).activity, settings
    )


def member_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's activity volume per feed and their first, latest and next activity."""
    mart = open_mart(spark, data_dir, settings)
    return engagement.member_engagement(mart.members, mart.member_activity, settings)


def dormant_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List current home-school members with no recent activity."""
    mart = open_mart(spark, data_dir, settings)
    return engagement.dormant_members(mart.members, mart.member_activity, settings)


def source_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count current members by the combination of advising, experts and events they use."""
    mart = open_mart(spark, data_dir, settings)
    activity = mart.member_activity_since(settings.period_start)
    return engagement.source_overlap(mart.members, activity, settings)


def demographic_participation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute participation for every combination of school, gender and ethnicity."""
    mart = open_mart(spark, data_dir, settings)
    activity = mart.member_activity_since(settings.period_start)
    return engagement.demographic_participation(mart.members, activity, settings)


def event_to_expert_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the member funnel from first event to advising to an expert meeting."""
    mart = open_mart(spark, data_dir, settings)
    return engagement.event_to_expert_funnel(mart.member_activity, settings)


def guest_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count guests and their conversions to membership by month and feed of first visit."""
    mart = open_mart(spark, data_dir, settings)
    return engagement.guest_conversion(mart.members, mart.activity, settings)


def event_turnout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize tickets, member reach, newcomers and late sign-ups for each event."""
    mart = open_mart(spark, data_dir, settings)
    return engagement.event_turnout(mart.raw["calendar"], mart.activity)


def membership_by_academic_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute membership totals for each academic year, including past years."""
    return enrolment.membership_by_academic_year(
        member_term_history(spark, data_dir), settings
    )


def term_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per term who continue, return later or never re-enrol."""
    return enrolment.term_retention(member_term_history(spark, data_dir))


def venture_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize venture stage transitions from one enrolled term to the next."""
    return enrolment.venture_stage_transitions(member_term_history(spark, data_dir))


def activity_team_at_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member activity with the member's team and venture stage as of that activity."""
    mart = open_mart(spark, data_dir, settings)
    return teams.activity_team_at_time(mart.raw["roster"], mart.member_activity)


def team_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank this academic year's teams by member activity."""
    mart = open_mart(spark, data_dir, settings)
    activity = mart.member_activity_since(settings.period_start)
    return teams.team_engagement(mart.raw["roster"], activity, settings)


def expert_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each expert's bookings, minutes, reach and rank per academic year."""
    mart = open_mart(spark, data_dir, settings)
    expert_activity = member_activity(mart.feeds([EXPERTS]), mart.owners)
    return experts.expert_utilization(mart.expert_bookings, expert_activity)


def expert_double_bookings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find expert meetings that overlap another booking for the same expert."""
    return experts.expert_double_bookings(
        open_mart(spark, data_dir, settings).expert_bookings
    )


def expert_no_show_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute no-show rates for expert meetings by vertical and location."""
    return experts.expert_no_show_rates(
        RawTables(spark, data_dir)["expert_raw"], settings
    )


def approx_active_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct active members per day, month, academic year and overall."""
    mart = open_mart(spark, data_dir, settings)
    daily_sketches = sketches.daily_member_sketches(
        mart.members, mart.member_activity, settings
    )
    return sketches.approx_active_members(daily_sketches)


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of booking lead time."""
    return sketches.approx_lead_time_quantiles(
        open_mart(spark, data_dir, settings).activity
    )
