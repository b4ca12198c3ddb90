"""Reports on member engagement, conversion and dormancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    median,
    struct,
    when,
)

from cohortmart.functions.numbers import sum_if, sum_or_zero
from cohortmart.functions.periods import (
    truncate_to_month,
    shift_days,
    timestamp_ntz_lit,
)
from cohortmart.functions.text import blank_to_null, fill_null_label
from cohortmart.mart.feeds import ADVISING, EVENTS, EXPERTS, registered_event_id
from cohortmart.mart.members import MEMBER_EMAILS
from cohortmart.operators.joins import lookup_join
from cohortmart.reports import scope
from cohortmart.settings import Settings
from cohortmart.sources.scratch import materialize_if_needed

# Record type label for each feed, used in report column names.
RECORD_KINDS = {ADVISING: "booking", EXPERTS: "expert_booking", EVENTS: "registration"}
USAGE_COUNT_COLUMNS = (
    *(f"{kind}_count" for kind in RECORD_KINDS.values()),
    "active_months",
)


def _is_from_source(source: str) -> Column:
    return col("source_system") == source


def member_engagement(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return each member's past activity counts per feed and first, last and next activity time."""
    is_past = scope.is_past(settings)
    event_at = col("event_at")
    last_event_at = F.max(when(is_past, event_at))
    count_conditions = {
        f"{kind}_count": is_past & _is_from_source(source)
        for source, kind in RECORD_KINDS.items()
    }
    usage = scope.aggregate_by_member(
        activity,
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        count_distinct(when(is_past, truncate_to_month(event_at))).alias(
            "active_months"
        ),
        F.min(when(is_past, event_at)).alias("first_event_at"),
        last_event_at.alias("last_event_at"),
        datediff(lit(settings.as_of.date()), last_event_at).alias("days_since_last"),
        F.min(when(~is_past, event_at)).alias("next_event_at"),
    )
    return (
        members.select("contact_id")
        .join(usage, "contact_id", "left")
        .fillna(0, USAGE_COUNT_COLUMNS)
    )


def dormant_members(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return current home-school members without recent activity, with an email for outreach."""
    is_past = scope.is_past(settings)
    usage = scope.aggregate_by_member(
        activity,
        F.max(when(is_past, col("event_at"))).alias("last_event_at"),
        bool_or(~is_past).alias("has_upcoming"),
    )
    email = coalesce(*map(blank_to_null, MEMBER_EMAILS))
    last_event_at = col("last_event_at")
    return (
        scope.filter_current_home_members(members, settings)
        .select("contact_id", "full_name", "last_team", email.alias("email"))
        .join(usage, "contact_id", "left")
        .filter(
            last_event_at.isNull()
            | (last_event_at < timestamp_ntz_lit(settings.window_start))
        )
        .fillna(False, "has_upcoming")
    )


def source_overlap(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Count current home-school members by the combination of feeds they used this year."""
    flags = {
        f"has_{kind}": bool_or(_is_from_source(source))
        for source, kind in RECORD_KINDS.items()
    }
    usage = scope.aggregate_by_member(
        activity.filter(scope.in_period(settings)),
        count("*").alias("records"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    return (
        scope.filter_current_home_members(members, settings)
        .join(usage, "contact_id", "left")
        .fillna(False, list(flags))
        .groupBy(*flags)
        .agg(count("*").alias("members"), sum_or_zero("records").alias("records"))
    )


def demographic_participation(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the share of current members active this year, cubed by school, gender and ethnicity.

    `totalled` is the grouping ID, a bitmask of the rolled-up dimensions (4 for school, 2 for
    gender, 1 for ethnicity). It distinguishes a subtotal from a literal 'all' value.
    """
    dimensions = {
        "school": scope.normalized_school(),
        "gender": fill_null_label("gender"),
        "race_ethnicity": fill_null_label("race_ethnicity"),
    }
    usage = scope.aggregate_by_member(
        activity.filter(scope.in_period(settings)), count("*").alias("n")
    )
    group_counts = (
        members.filter(scope.is_current(settings))
        .withColumns(dimensions)
        .join(usage, "contact_id", "left")
        .groupBy(*dimensions)
        .agg(count("*").alias("members"), count("n").alias("active_members"))
    )
    cube = group_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("members").alias("members"),
        F.sum("active_members").alias("active_members"),
    )
    return cube.select(
        "totalled",
        *[fill_null_label(name, "all").alias(name) for name in dimensions],
        "members",
        "active_members",
        (col("active_members") / col("members")).alias("active_share"),
    )


def event_to_expert_funnel(activity: DataFrame, settings: Settings) -> DataFrame:
    """Count members at each funnel step (event, advising, expert) by month of their first event.

    Each step must follow the previous one within the conversion window. Steps join to the previous
    step's timestamp and take a minimum, which avoids sorting a member's activity in one partition.
    """
    past_activity = scope.get_dated_member_activity(
        activity.filter(scope.is_past(settings))
    )
    past_activity = materialize_if_needed(
        past_activity.select("contact_id", "source_system", "event_at")
    )
    event_at = col("event_at")
    reached_at = col("reached_at")

    def get_next_step(previous_step: DataFrame, source: str) -> DataFrame:
        return (
            lookup_join(
                past_activity.filter(_is_from_source(source)),
                previous_step,
                "contact_id",
                "inner",
            )
            .filter(
                (event_at > reached_at)
                & (event_at <= shift_days(reached_at, settings.window_days))
            )
            .groupBy("contact_id", "month")
            .agg(F.min(event_at).alias("reached_at"))
        )

    def count_by_month(step: DataFrame, output_col: str) -> DataFrame:
        return step.groupBy("month").agg(count(reached_at).alias(output_col))

    events_by_member = past_activity.filter(_is_from_source(EVENTS)).groupBy(
        "contact_id"
    )
    registered = events_by_member.agg(
        truncate_to_month(F.min(event_at)).alias("month"),
        F.min(event_at).alias("reached_at"),
    )
    booked = get_next_step(registered, ADVISING)
    met_expert = get_next_step(booked, EXPERTS)
    return (
        count_by_month(registered, "registered")
        .join(count_by_month(booked, "booked"), "month", "left")
        .join(count_by_month(met_expert, "met_expert"), "month", "left")
        .fillna(0)
    )


def event_turnout(calendar: DataFrame, activity: DataFrame) -> DataFrame:
    """Count total, guest and late registrations, members and first-time members per event.

    A first-time member has no earlier activity in any feed.
    """
    is_late = col("booked_at") > col("event_at")
    # Records from the other feeds have a null event ID, so they aggregate to one row per member.
    member_events = materialize_if_needed(
        activity.groupBy(registered_event_id().alias("event_id"), "student_id").agg(
            F.min("event_at").alias("event_at"),
            count("*").alias("tickets"),
            count_if(is_late).alias("late_tickets"),
        )
    )
    first_activity = member_events.groupBy("student_id").agg(
        F.min("event_at").alias("debut_at")
    )
    turnout = (
        lookup_join(
            member_events.filter(isnotnull("event_id")), first_activity, "student_id"
        )
        .groupBy("event_id")
        .agg(
            F.sum("tickets").alias("records"),
            sum_if(isnull("student_id"), "tickets").alias("unlinked_records"),
            F.sum("late_tickets").alias("late_records"),
            count("student_id").alias("members"),
            count_if(col("event_at") == col("debut_at")).alias("first_time_members"),
        )
    )
    return (
        calendar.withColumnRenamed("id", "event_id")
        .join(turnout, "event_id", "left")
        .fillna(0)
    )


def guest_conversion(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the guest-to-member conversion rate and median days to join, by month and feed.

    A guest is an unlinked email, or a member whose first visit preceded their join date. Each
    guest is counted once and attributed to the month and feed of that first visit.
    """
    is_linked = isnotnull("contact_id")
    first_visit_at = col("visit.event_at")
    guest_email = when(isnull("student_id"), blank_to_null("booker_email_norm")).alias(
        "address"
    )
    first_visits = (
        activity.filter(scope.is_past(settings))
        .groupBy(col("student_id").alias("contact_id"), guest_email)
        .agg(F.min(struct("event_at", "source_system")).alias("visit"))
        .filter(is_linked | isnotnull("address"))
    )
    join_dates = members.select("contact_id", "join_date")
    return (
        lookup_join(materialize_if_needed(first_visits), join_dates, "contact_id")
        .filter(~is_linked | (first_visit_at < shift_days(col("join_date"), 0)))
        .groupBy(
            truncate_to_month(first_visit_at).alias("month"), "visit.source_system"
        )
        .agg(
            count("*").alias("guests"),
            count_if(is_linked).alias("joined"),
            (count_if(is_linked) / count("*")).alias("conversion_rate"),
            median(datediff("join_date", first_visit_at.cast("date"))).alias(
                "median_days"
            ),
        )
    )
