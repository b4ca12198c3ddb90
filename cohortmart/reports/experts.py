"""Reports on expert utilization, double bookings and no-show rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
)

from cohortmart.functions.numbers import sum_if
from cohortmart.functions.periods import (
    academic_year_label,
    shift_minutes,
    timestamp_ntz_lit,
)
from cohortmart.functions.text import blank_to_null, fill_null_label
from cohortmart.mart.experts import START, no_show_outcome
from cohortmart.mart.feeds import EXPERTS
from cohortmart.operators.intervals import summarize_overlaps
from cohortmart.operators.picks import top_row
from cohortmart.operators.running import with_rank
from cohortmart.settings import Settings


def _select_valid_meetings(expert_bookings: DataFrame) -> DataFrame:
    required_cols = ["unique_id", "expert", "starting_at"]
    return expert_bookings.select(*required_cols, "duration").dropna(
        subset=required_cols
    )


def expert_utilization(expert_bookings: DataFrame, activity: DataFrame) -> DataFrame:
    """Return bookings, minutes, distinct members and booking rank per expert and academic year.

    Rescheduled bookings are deduplicated to their latest start time. The academic year is derived
    from that timestamp because older rows have no year label.
    """
    latest_first = [desc("starting_at"), "expert", desc_nulls_last("duration")]
    meetings = top_row(
        _select_valid_meetings(expert_bookings), ["unique_id"], latest_first
    )
    member_links = activity.filter(col("source_system") == EXPERTS).select(
        col("source_record_id").alias("unique_id"), "student_id"
    )
    year = academic_year_label(col("starting_at")).alias("academic_year")
    expert_member_totals = (
        meetings.join(member_links, "unique_id", "left")
        .groupBy("expert", year, "student_id")
        .agg(
            count("*").alias("meetings"),
            sum_if(col("duration") > 0, "duration").alias("minutes"),
        )
    )
    expert_totals = expert_member_totals.groupBy("expert", "academic_year").agg(
        F.sum("meetings").alias("booking_count"),
        F.sum("minutes").alias("total_minutes"),
        count("student_id").alias("members"),
        count_if(isnotnull("student_id") & (col("meetings") > 1)).alias(
            "repeat_members"
        ),
    )
    return with_rank(expert_totals, "year_rank", "booking_count", ["academic_year"])


def expert_double_bookings(expert_bookings: DataFrame) -> DataFrame:
    """Return each expert's overlapping meetings, with the overlap count and lowest overlapping ID.

    Back-to-back meetings and versions of the same booking do not count as overlaps.
    """
    ending_at = shift_minutes(col("starting_at"), col("duration"))
    meetings = _select_valid_meetings(expert_bookings).withColumn(
        "ending_at", ending_at
    )
    overlaps = summarize_overlaps(
        meetings, "expert", "unique_id", "starting_at", "ending_at"
    )
    return overlaps.withColumnsRenamed(
        {"others": "clashes", "least_other": "first_clash"}
    )


def expert_no_show_rates(expert_raw: DataFrame, settings: Settings) -> DataFrame:
    """Compute the no-show rate of past meetings with a recorded outcome, by vertical and location.

    The KPIs count every booking as activity; this shows how much that overstates attendance.
    """
    dimensions = {
        "vertical": fill_null_label(
            blank_to_null("primary_vertical_from_expert_from_slot")
        ),
        "location_type": fill_null_label(blank_to_null("location_from_slot")),
    }
    bookings = (
        expert_raw.filter(
            isnotnull("unique_id") & (col(START) <= timestamp_ntz_lit(settings.as_of))
        )
        .withColumns(dimensions)
        .groupBy(*dimensions, "unique_id")
        .agg(no_show_outcome().alias("missed"))
    )
    return bookings.groupBy(*dimensions).agg(
        count("*").alias("booking_count"),
        count_if(col("missed") == 1).alias("no_shows"),
        count_if(col("missed") == 0).alias("attended"),
        avg("missed").alias("no_show_rate"),
    )
