"""Test invariants that hold for any input, and the structure of the main query plans."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortmart.mart.views import Mart, open_mart
from cohortmart.reports import engagement, kpis, queries, trends
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.scratch import materialize
from tests.messy_tables import generate_messy_tables
from tests.support import ts, get_query_plan, collect_rows, write_tables


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    seed=st.integers(0, 10**6),
    as_of=st.datetimes(ts("2025-08-25"), ts("2026-09-05")),
    window_days=st.integers(1, 45),
)
def test_metrics_are_consistent_across_reports(
    spark, tmp_path_factory, seed, as_of, window_days
):
    report_settings = Settings(as_of, window_days=window_days)
    data_dir = write_tables(tmp_path_factory.mktemp("any"), generate_messy_tables(seed))
    mart = open_mart(spark, data_dir, report_settings)
    inputs = materialize(mart.members), materialize(mart.activity), report_settings
    report = kpis.kpi_report(*inputs).orderBy("slice").collect()

    def get_kpi(name, column="members"):
        return [row[column] for row in report if row.kpi == name]

    total, new, active = (
        get_kpi("total_members")
        + get_kpi("new_members")
        + get_kpi("trailing_active_members")
    )
    assert new <= total == sum(get_kpi("members_by_term"))
    assert max(get_kpi("cumulative_members", "cumulative_members"), default=0) == total
    assert (
        sum(row.members for row in engagement.source_overlap(*inputs).collect())
        == total
    )

    flows_df = (
        trends.active_member_flows(*inputs)
        .filter("active_members > 0")
        .orderBy("month")
    )
    assert [row.active_members for row in flows_df.collect()] == get_kpi(
        "monthly_active_members"
    )
    assert (
        max(trends.daily_trailing_active(*inputs, [window_days]).collect())[1] == active
    )

    school_rows = kpis.kpis_by_school(*inputs).filter("school LIKE 'metro %'").collect()
    cohort_totals = sum(get_kpi("cohort_activation")), sum(
        get_kpi("cohort_activation", "activated")
    )
    assert [sum(row[n] for row in school_rows) for n in range(1, 6)] == [
        total,
        new,
        active,
        *cohort_totals,
    ]


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=9)
    )
    return open_mart(spark, data_dir, DEFAULT_SETTINGS)


def test_input_order_and_duplicates_do_not_affect_results(spark, mart, tmp_path):
    tables = generate_messy_tables(seed=9)
    for name in tables.keys() - {"calendar"}:
        tables[name] = random.Random(1).sample(tables[name] * 2, len(tables[name]) * 2)
    reordered_mart = open_mart(spark, write_tables(tmp_path, tables), DEFAULT_SETTINGS)
    assert collect_rows(reordered_mart.members) == collect_rows(mart.members)
    assert collect_rows(reordered_mart.activity) == collect_rows(mart.activity)


def test_fact_keys_are_unique_and_independent_of_roster(mart):
    mart_without_members = Mart(mart.raw, DEFAULT_SETTINGS)
    mart_without_members.members = mart.members.limit(0)
    key_counts = collect_rows(mart.activity, "event_key")
    assert key_counts == collect_rows(
        mart_without_members.activity, "event_key"
    ) and set(key_counts.values()) == {1}


def test_member_activity_equals_facts_matched_to_members(mart):
    matched_df = mart.activity.dropna(subset="student_id")
    assert collect_rows(mart.member_activity) == collect_rows(
        matched_df, *mart.member_activity.columns
    )


def test_activity_kpis_prune_columns_and_push_down_year_filter(
    spark, example_dir, either_plan
):
    plan = get_query_plan(queries.monthly_active_members(spark, example_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    for unused_column in (
        "booker:",
        "created_at",
        "agenda",
        "question",
        "student_name",
    ):
        assert unused_column not in read_schemas
    assert "GreaterThanOrEqual(start_local_from_slot,2025-09-01T00:00)" in plan


def test_member_dim_uses_one_scan_and_one_shuffle(mart):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(mart.members.select("*")), flags=re.MULTILINE
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
