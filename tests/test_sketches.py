"""Test that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from cohortmart.functions.periods import AcademicYear, shift_days, timestamp_ntz_lit
from cohortmart.mart.views import open_mart
from cohortmart.reports import queries, scope, sketches
from cohortmart.settings import DEFAULT_SETTINGS
from tests.messy_tables import generate_messy_tables
from tests.support import ts, write_tables


@pytest.fixture(params=["realistic", "messy", "empty"])
def folder(request, data_root, tmp_path):
    if request.param == "realistic":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path, generate_messy_tables(seed=7) if request.param == "messy" else {}
    )


def test_approx_active_members_within_tolerance(spark, folder):
    mart = open_mart(spark, folder, DEFAULT_SETTINGS)
    home_member_ids = {
        row.contact_id
        for row in scope.filter_home_members(mart.members, DEFAULT_SETTINGS).collect()
    }
    members_by_period = defaultdict(set)
    for member_id, event_at in (
        mart.activity.select("student_id", "event_at").dropna().collect()
    ):
        if member_id in home_member_ids and event_at <= DEFAULT_SETTINGS.as_of:
            labels = (
                f"{event_at:%Y-%m-%d}",
                f"{event_at:%Y-%m}",
                AcademicYear.containing(event_at).label,
                "all",
            )
            for period in zip(("day", "month", "academic_year", "all"), labels):
                members_by_period[period].add(member_id)

    estimates = {
        row[:2]: row[2]
        for row in queries.approx_active_members(spark, folder).collect()
    }
    expected = {
        period: len(member_ids) for period, member_ids in members_by_period.items()
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)
    assert all(estimate >= 1 for estimate in estimates.values())


def test_large_daily_sketches_merge_without_double_counting(spark):
    member_id = (col("id") % 200_000).cast("string")
    event_at = shift_days(
        timestamp_ntz_lit(ts("2026-01-30")), (col("id") / 150_000).cast("int")
    )
    activity_df = spark.range(600_000).select(
        member_id.alias("student_id"), event_at.alias("event_at")
    )
    members_df = spark.range(200_000).select(member_id.alias("contact_id"))
    members_df = members_df.withColumn("school_1", lit("Metro Law"))
    daily_sketches_df = sketches.daily_member_sketches(
        members_df, activity_df, DEFAULT_SETTINGS
    )
    for row in sketches.approx_active_members(daily_sketches_df).collect():
        exact_count = 150_000 if row.grain == "day" else 200_000
        assert row.approx_members == pytest.approx(exact_count, rel=0.03)


def test_lead_time_quantiles_within_rank_error(spark, folder):
    activity_df = open_mart(spark, folder, DEFAULT_SETTINGS).activity
    lead_times = defaultdict(list)
    for source_system, booked_at, event_at in activity_df.select(
        "source_system", "booked_at", "event_at"
    ).collect():
        if booked_at and event_at:
            lead_hours = (event_at - booked_at).total_seconds() / 3600
            lead_times[source_system, AcademicYear.containing(event_at).label].append(
                lead_hours
            )

    rows = queries.approx_lead_time_quantiles(spark, folder).collect()
    assert {row[:2]: row.records for row in rows} == {
        key: len(v) for key, v in lead_times.items()
    }
    for row in rows:
        sorted_hours = sorted(lead_times[row[:2]])
        n = row.records
        for name, p in sketches.QUANTILES.items():
            min_rank = max(1, math.floor((p - 0.005) * n))
            max_rank = min(n, math.ceil((p + 0.005) * n))
            assert sorted_hours[min_rank - 1] <= row[name] <= sorted_hours[max_rank - 1]
