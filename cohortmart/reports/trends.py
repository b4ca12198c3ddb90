"""Activity trends by day, month and join cohort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    make_ym_interval,
    median,
    sequence,
    struct,
    when,
)

from cohortmart.functions.numbers import rounded_ratio, sum_if
from cohortmart.functions.periods import (
    academic_year_label,
    truncate_to_month,
    month_label,
    month_ordinal,
    timestamp_ntz_lit,
    in_time_range,
)
from cohortmart.functions.text import fill_null_label
from cohortmart.operators.running import running_total
from cohortmart.reports import scope
from cohortmart.settings import Settings

# Default window lengths, in days.
TRAILING_WINDOWS = (7, 30)
ACTIVATION_WINDOWS = (7, 14, 30, 60, 90)

FLOW_TYPES = ("first_time", "retained", "returned", "lapsed")


def _bucket_activity_by_snapshot(
    activity: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Bucket member activity by daily snapshot, rounding down for `day` and up for `seen`."""
    midnight = datetime.combine(snapshot_time.date(), datetime.min.time())
    shifted_ts = col("event_at") - lit(snapshot_time - midnight)
    floor_day = shifted_ts.cast("date")
    ceil_day = date_add(
        floor_day, (shifted_ts > floor_day.cast("timestamp_ntz")).cast("int")
    )
    member_activity = scope.get_dated_member_activity(activity)
    return member_activity.select(
        "contact_id", floor_day.alias("day"), ceil_day.alias("seen")
    ).distinct()


def _compute_window_deltas(
    visits: DataFrame, windows: Sequence[int], first_day: date
) -> DataFrame:
    """Emit a `step` of +1 on the day a member enters each window and -1 on the day they exit."""
    previous_day = lag("day").over(
        Window.partitionBy("contact_id").orderBy("day", "seen")
    )
    intervals = visits.withColumn("previous", previous_day).withColumn(
        "days", explode(lit([*windows]))
    )
    entry_date = greatest("seen", date_add("previous", col("days") + 1))
    exit_date = date_add("day", col("days") + 1)
    deltas = [
        struct(
            greatest(change_date, lit(first_day)).alias("report_date"),
            lit(delta).alias("step"),
        )
        for change_date, delta in ((entry_date, 1), (exit_date, -1))
    ]
    return intervals.select("days", inline(array(*deltas)))


def daily_trailing_active(
    members: DataFrame,
    activity: DataFrame,
    settings: Settings,
    windows: Sequence[int] = TRAILING_WINDOWS,
) -> DataFrame:
    """Count trailing active home-school members daily for the year to date, at the as-of time of day.

    Exact counts come from a running total of each member's window entry and exit deltas. This
    avoids exploding each activity into a row for every day it counts towards.
    """
    first_day = settings.period_start.date()
    last_day = settings.as_of.date()
    lookback_start = datetime.combine(first_day, settings.as_of.time()) - timedelta(
        days=max(windows)
    )
    activity_in_range = activity.filter(
        in_time_range(col("event_at"), lookback_start, settings.as_of)
    )
    home_members = scope.filter_home_members(members, settings)
    visits = _bucket_activity_by_snapshot(activity_in_range, settings.as_of).join(
        home_members, "contact_id"
    )
    date_spine = (
        members.sparkSession.tvf.explode(sequence(lit(first_day), lit(last_day)))
        .toDF("report_date")
        .select("*", explode(lit([*windows])).alias("days"), lit(0).alias("step"))
    )
    return (
        _compute_window_deltas(visits, windows, first_day)
        .filter(col("report_date") <= last_day)
        .unionByName(date_spine)
        .groupBy("days", "report_date")
        .agg(F.sum("step").alias("change"))
        .withColumn("active", running_total("change", "report_date", "days"))
        .groupBy("report_date")
        .agg(
            *[sum_if(col("days") == n, "active").alias(f"active_{n}d") for n in windows]
        )
        .orderBy("report_date")
    )


def active_member_flows(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Count active (first-time, retained, returned) and lapsed home-school members per month.

    First-time status is based on the full activity history, not just the reported months.
    """
    month = col("month")
    one_month = make_ym_interval(months=lit(1))
    member_window = Window.partitionBy("contact_id").orderBy(month)
    prev_active_month = lag(month).over(member_window)
    next_active_month = lead(month).over(member_window)
    active_flow = (
        when(prev_active_month.isNull(), "first_time")
        .when(prev_active_month + one_month == month, "retained")
        .otherwise("returned")
    )
    lapsed_flow = when(~next_active_month.eqNullSafe(month + one_month), "lapsed")
    transitions = [
        struct(flow_month.alias("month"), flow.alias("flow"))
        for flow_month, flow in ((month, active_flow), (month + one_month, lapsed_flow))
    ]
    flow_counts = (
        scope.get_active_months(activity.filter(scope.is_past(settings)))
        .join(scope.filter_home_members(members, settings), "contact_id")
        .select(array(*transitions).alias("moves"))
        .select(inline("moves"))
        .groupBy(month)
        .agg(
            count_if(col("flow") != "lapsed").alias("active_members"),
            *[count_if(col("flow") == flow).alias(flow) for flow in FLOW_TYPES],
        )
    )
    first_month, last_month = (
        truncate_to_month(timestamp_ntz_lit(ts))
        for ts in (settings.period_start, settings.as_of)
    )
    month_spine = members.sparkSession.tvf.explode(
        sequence(first_month, last_month, one_month)
    ).toDF("month")
    return month_spine.join(flow_counts, "month", "left").fillna(0).orderBy(month)


def cohort_retention(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the monthly active share of each home-school join cohort, including inactive months."""
    current_month = truncate_to_month(timestamp_ntz_lit(settings.as_of))
    cohort_month = col("cohort_month")
    member_cohorts = (
        scope.filter_home_members(members, settings)
        .select("contact_id", truncate_to_month(col("join_date")).alias("cohort_month"))
        .filter(cohort_month <= current_month)
    )
    cohort_age = month_ordinal(current_month) - month_ordinal(cohort_month)
    cohort_spine = (
        member_cohorts.groupBy(cohort_month)
        .agg(count("*").alias("cohort_members"))
        .withColumn("months_since", explode(sequence(lit(0), cohort_age)))
    )
    months_since = month_ordinal(col("month")) - month_ordinal(cohort_month)
    active_counts = (
        scope.get_active_months(activity.filter(scope.is_past(settings)))
        .join(member_cohorts, "contact_id")
        .groupBy(cohort_month, months_since.alias("months_since"))
        .agg(count("*").alias("active_members"))
    )
    return (
        cohort_spine.join(active_counts, ["cohort_month", "months_since"], "left")
        .fillna(0, "active_members")
        .withColumn("active_share", col("active_members") / col("cohort_members"))
    )


def activation_by_window(
    members: DataFrame,
    activity: DataFrame,
    settings: Settings,
    windows: Sequence[int] = ACTIVATION_WINDOWS,
) -> DataFrame:
    """Compute activation rate and median days to activate per home-school join cohort and window.

    Every window depends only on a member's first activity after joining, so activity is joined once.
    The exact median is cheap because the window length bounds the number of distinct values.
    """
    join_date = col("join_date")
    window_days = col("window_days")
    home_members = scope.filter_home_members(members, settings).select(
        "contact_id", join_date
    )
    eligible_members = (
        scope.with_early_activity(home_members, activity, max(windows))
        .withColumn("window_days", explode(lit([*windows])))
        .filter(scope.has_matured(settings, window_days))
    )
    days_to_activate = when(
        scope.is_in_activation_window("first_at", window_days),
        datediff("first_at", join_date),
    )
    return eligible_members.groupBy(
        truncate_to_month(join_date).alias("cohort_month"), window_days
    ).agg(
        count("*").alias("members"),
        count(days_to_activate).alias("activated"),
        rounded_ratio(count(days_to_activate), count("*")).alias("activation_rate"),
        median(days_to_activate).alias("median_days"),
    )


def activity_rollup(activity: DataFrame, settings: Settings) -> DataFrame:
    """Count past records and exact distinct members by year, month and feed, with 'all' for subtotals.

    Facts are pre-aggregated by member, month and feed, so the grouping sets expand only those counts.
    """
    month = col("month")
    monthly_counts = (
        activity.filter(scope.is_past(settings))
        .groupBy(
            truncate_to_month(col("event_at")).alias("month"),
            "source_system",
            "student_id",
        )
        .count()
        .withColumn("academic_year", academic_year_label(month))
        .withColumn("event_month", month_label(month))
    )
    dimensions = ["academic_year", "event_month", "source_system"]
    grouping_sets = [
        dimensions[:depth] + feed_cols
        for depth in (2, 1, 0)
        for feed_cols in (["source_system"], [])
    ]
    totals = monthly_counts.groupingSets(grouping_sets, *dimensions).agg(
        F.sum("count").alias("records"),
        sum_if(isnotnull("student_id"), "count").alias("linked_records"),
        count_distinct("student_id").alias("members"),
    )
    return totals.withColumns(
        {dimension: fill_null_label(dimension, "all") for dimension in dimensions}
    )
