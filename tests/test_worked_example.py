"""Test the mart and KPIs against hand-calculated results for the example programme."""

from dataclasses import replace
from datetime import date

import pytest

from cohortmart.mart.views import Mart
from cohortmart.reports import kpis
from cohortmart.settings import DEFAULT_SETTINGS
from cohortmart.sources.raw import RawTables
from tests.support import ts, multiset, collect_rows


@pytest.fixture
def mart(example):
    return Mart(example, DEFAULT_SETTINGS)


def collect_ordered_rows(df):
    return [tuple(row) for row in df.collect()]


def test_refresh_overwrites_only_current_academic_year_partition(mart):
    columns = "unique_id", "academic_year", "duration", "booker_grad_year"
    assert collect_rows(mart.expert_bookings, *columns) == multiset(
        [
            ("h1", "2024-2025", None, None),
            ("a1", None, None, None),
            ("a1", "2025-2026", 30, 2027),
            ("a2", "2025-2026", None, None),
        ]
    )


def test_empty_export_clears_current_academic_year(spark, example, example_dir):
    raw_tables = RawTables(
        spark, example_dir, expert_raw=example["expert_raw"].limit(0)
    )
    assert collect_rows(
        Mart(raw_tables, DEFAULT_SETTINGS).expert_bookings, "unique_id"
    ) == multiset([("h1",), ("a1",)])


def test_members_combine_earliest_and_latest_roster_rows(mart):
    members = {row.contact_id: row for row in mart.members.collect()}
    assert sorted(members) == ["c1", "c2", "c3", "c4", "c5", "c7", "c8"]
    ada = members["c1"]
    assert (ada.first_team, ada.last_team, ada.join_date) == (
        "Alpha",
        "Beta",
        date(2024, 9, 10),
    )
    assert ada.preferred_email_norm == "ada@x"
    assert (members["c2"].full_name, members["c2"].last_name) == ("Bo", None)
    assert members["c3"].preferred_email_norm is None
    assert (members["c4"].full_name, members["c4"].last_team) == ("", "")
    assert members["c5"].secondary_email_norm == ""
    assert (members["c7"].first_term, members["c7"].last_term) == (
        "2026 Spring",
        "2026 Fall",
    )


def test_activity_records_link_to_best_matching_member(mart, either_plan):
    assert dict(mart.activity.select("event_key", "student_id").collect()) == {
        "oncehub_o1": "c1",
        "oncehub_o2": "c2",
        "oncehub_o3": None,
        "oncehub_o4": "c5",
        "oncehub_o5": None,
        "oncehub_o6": "c4",
        "oncehub_o7": "c7",
        "airtable_a1": "c3",
        "airtable_a2": "c2",
        "airtable_h1": "c1",
        "eventbrite_1:1": "c2",
        "eventbrite_2:1": "c3",
        "eventbrite_2:2": "c5",
    }
    assert mart.activity.count() == 13


def test_ticket_booker_name_requires_first_and_last_name(mart):
    booker_names = dict(
        mart.activity.select("source_record_id", "booker_name").collect()
    )
    assert (booker_names["1:1"], booker_names["2:1"]) == (None, "Cy Ng")


def test_membership_kpis(mart):
    expected_by_term = [
        ("2025 Fall", 1, 1),
        ("2026 Spring", 1, 2),
        ("2026 Summer", 2, 4),
    ]
    assert collect_ordered_rows(kpis.total_members(mart.members, DEFAULT_SETTINGS)) == [
        (4,)
    ]
    assert collect_ordered_rows(kpis.new_members(mart.members, DEFAULT_SETTINGS)) == [
        (3,)
    ]
    assert collect_ordered_rows(
        kpis.members_by_term(mart.members, DEFAULT_SETTINGS)
    ) == [row[:2] for row in expected_by_term]
    assert (
        collect_ordered_rows(kpis.cumulative_members(mart.members, DEFAULT_SETTINGS))
        == expected_by_term
    )


def test_activity_kpis(mart):
    inputs = mart.members, mart.activity, DEFAULT_SETTINGS
    assert collect_ordered_rows(kpis.monthly_active_members(*inputs)) == [
        (ts("2025-09-01"), 1),
        (ts("2025-10-01"), 2),
        (ts("2026-05-01"), 1),
        (ts("2026-06-01"), 2),
    ]
    assert collect_ordered_rows(kpis.trailing_active_members(*inputs)) == [(3,)]


def test_activation_window_ends_at_midnight(mart):
    assert collect_ordered_rows(
        kpis.cohort_activation(mart.members, mart.activity, DEFAULT_SETTINGS)
    ) == [
        (ts("2024-09-01"), 1, 1, ts("2024-09-20 10:00"), ts("2024-09-20 10:00"), 1.0),
        (ts("2025-09-01"), 2, 1, ts("2025-09-12 18:00"), ts("2025-10-05 00:00"), 0.5),
    ]


def test_kpis_without_activity(mart):
    inputs = mart.members, mart.activity.limit(0), DEFAULT_SETTINGS
    assert collect_ordered_rows(kpis.monthly_active_members(*inputs)) == []
    assert collect_ordered_rows(kpis.trailing_active_members(*inputs)) == [(0,)]
    assert [
        row[1:] for row in collect_ordered_rows(kpis.cohort_activation(*inputs))
    ] == [
        (1, 0, None, None, 0.0),
        (2, 0, None, None, 0.0),
    ]


def test_kpis_respect_settings_overrides(mart):
    def run_report(**overrides):
        rows = kpis.kpi_report(
            mart.members, mart.activity, replace(DEFAULT_SETTINGS, **overrides)
        ).collect()
        return {(row.kpi, row.slice): row for row in rows}

    assert (
        run_report(as_of=ts("2026-09-15"))["members_by_term", "2026 Fall"].members == 1
    )
    assert (
        run_report(as_of=ts("2026-06-30 12:00:01"))[
            "trailing_active_members", "all"
        ].members
        == 2
    )
    assert (
        run_report(since=ts("2024-09-20 10:00"))[
            "monthly_active_members", "2024-09"
        ].members
        == 1
    )
    assert run_report(window_days=31)["cohort_activation", "2025-09"].activated == 2
    assert [row.members for row in run_report(school_prefix="M_tro").values()] == [
        0,
        0,
        0,
    ]
