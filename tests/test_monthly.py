"""Test the monthly refresh of stored tables: idempotency, step selection, failure and resume."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from cohortmart.mart.feeds import ADVISING, EXPERTS
from cohortmart.mart.views import Mart
from cohortmart.operators.validation import ConstraintError, RejectedRowsError
from cohortmart.plans import backfill, monthly, steps
from cohortmart.quality.loads import find_load_blockers
from cohortmart.reports.kpis import kpi_report
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables
from cohortmart.sources.schemas import ACTIVITY, RAW_TABLES
from cohortmart.sources.scratch import temporary
from tests.messy_tables import generate_messy_tables
from tests.support import (
    ts,
    multiset,
    make_df,
    get_query_plan,
    plans_run,
    collect_rows,
    watching,
    write_tables,
)
from tests.worked_example import ADA, LAW, TABLES, booking, enrolment, exported

STRICT_SETTINGS = replace(DEFAULT_SETTINGS, strict=True)

# (synthetic malformed row by table, failing step, quarantine table, rejection reason)
FAILURE_CASES = [
    (
        {"expert_raw": exported("x", "ada@x", "2026-01-05", year="n/a")},
        *("experts", "expert_raw/2025-2026", "malformed graduation_year"),
    ),
    (
        {"expert_raw": exported("x", "ada@x", "2026-01-05", "2026-01-05T00:00:00", "")},
        *("experts", "expert_raw/2025-2026", "malformed end_iso_no_tz_from_slot"),
    ),
    (
        {"roster": enrolment("c9", "Fall 2025", None, "Nu", ADA, LAW)},
        *("members", "roster", "lab_term has no readable year"),
    ),
    (
        {"expert_raw": exported(None, "ada@x", "2026-01-05")},
        *("activity", "activity", "missing record id"),
    ),
]


@pytest.fixture
def store(store, example):
    store.expert_bookings.overwrite(example["expert_bookings"])
    return store


@pytest.fixture
def with_rows(spark, example_dir):
    """Return a factory for the example tables with one row appended to each given table."""

    def build(**extra_rows):
        tables = {
            n: make_df(spark, RAW_TABLES[n], [*TABLES[n], row])
            for n, row in extra_rows.items()
        }
        return RawTables(spark, example_dir, **tables)

    return build


def collect_store_rows(store):
    tables = store.expert_bookings, store.member_dim, store.activity, store.kpi_report
    return dict(zip(monthly.STEPS, (collect_rows(table.read()) for table in tables)))


def test_refresh_matches_views_and_is_idempotent(store, example):
    assert monthly.refresh_mart(store, example, STRICT_SETTINGS) == list(monthly.STEPS)
    first_run = collect_store_rows(store)
    views = Mart(example, DEFAULT_SETTINGS)
    assert first_run["experts"] == collect_rows(views.expert_bookings)
    assert first_run["members"] == collect_rows(views.members)
    assert first_run["activity"] == collect_rows(views.activity)
    assert monthly.refresh_mart(store, example, STRICT_SETTINGS) == list(monthly.STEPS)
    assert collect_store_rows(store) == first_run


def test_stored_facts_support_sql_and_time_predicate_pushdown(spark, store, example):
    monthly.refresh_mart(store, example, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    store.create_views()
    linked = spark.sql(
        "SELECT count(*) FROM activity JOIN member_dim ON student_id = contact_id"
    )
    assert linked.collect() == [(11,)]
    assert "GreaterThanOrEqual(event_at," in get_query_plan(
        steps.build_kpi_report_from_store(store, DEFAULT_SETTINGS)
    )
    for file in store.activity.read().inputFiles():
        times = [row.event_at for row in spark.read.parquet(file).collect()]
        assert times == sorted(times)


def test_selected_steps_run_in_pipeline_order_and_read_only_their_inputs(
    spark, store, example
):
    before = collect_store_rows(store)
    assert monthly.refresh_mart(store, RawTables(spark), DEFAULT_SETTINGS, []) == []
    assert collect_store_rows(store) == before
    only_roster = RawTables(spark, roster=example["roster"])
    executed_steps = monthly.refresh_mart(
        store, only_roster, DEFAULT_SETTINGS, ["kpis", "members"]
    )
    assert executed_steps == ["members", "kpis"]
    assert collect_store_rows(store)["experts"] == before["experts"]
    assert ("total_members", "all", 4) in collect_rows(monthly.summarize_mart(store))
    with pytest.raises(ValueError, match="unknown steps"):
        monthly.refresh_mart(store, example, DEFAULT_SETTINGS, ["everything"])


@pytest.mark.parametrize(("extra", "step", "quarantine", "reason"), FAILURE_CASES)
def test_malformed_row_fails_strict_run_and_is_otherwise_quarantined(
    store, with_rows, extra, step, quarantine, reason
):
    raw = with_rows(**extra)
    before = collect_store_rows(store)
    tables = raw["roster"], raw["expert_bookings"], raw["expert_raw"]
    assert not find_load_blockers(*tables, DEFAULT_SETTINGS.year).passed()
    with pytest.raises(monthly.StepFailedError) as exc_info:
        monthly.refresh_mart(store, raw, STRICT_SETTINGS)
    assert exc_info.value.step == step
    assert isinstance(exc_info.value.__cause__, RejectedRowsError)
    after = collect_store_rows(store)
    changed = [name for name in monthly.STEPS if after[name] != before[name]]
    assert changed == list(monthly.STEPS[: monthly.STEPS.index(step)])

    monthly.refresh_mart(store, raw, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    assert collect_rows(store.rejected(quarantine).read(), "reason") == multiset(
        [(reason,)]
    )
    assert store.activity.read().count() == 13


def test_same_run_id_resumes_from_failed_step(spark, store, example, example_dir):
    failing_df = example["registrations"].withColumn(
        "last_name", raise_error("lost").cast("string")
    )
    with pytest.raises(monthly.StepFailedError, match="activity"):
        raw = RawTables(spark, example_dir, registrations=failing_df)
        monthly.refresh_mart(store, raw, DEFAULT_SETTINGS, run_id="june")
    assert collect_rows(monthly.get_row_counts(store)) == multiset(
        [("expert_bookings", 4, None), ("member_dim", 7, None), ("activity", 0, 0)]
    )
    later_settings = replace(DEFAULT_SETTINGS, as_of=ts("2026-06-30 15:00"))
    assert monthly.refresh_mart(store, example, later_settings, run_id="june") == [
        "activity",
        "kpis",
    ]
    assert collect_rows(store.activity.read()) == collect_rows(
        Mart(example, DEFAULT_SETTINGS).activity
    )
    assert monthly.refresh_mart(store, example, later_settings, run_id="june") == []
    assert monthly.refresh_mart(store, example, DEFAULT_SETTINGS, run_id="june") == [
        "kpis"
    ]
    assert monthly.refresh_mart(
        store, example, DEFAULT_SETTINGS, run_id="again"
    ) == list(monthly.STEPS)


def test_reloading_feeds_preserves_rows_from_other_sources(
    spark, store, example, example_dir
):
    other_source_row = (
        "walkin_1",
        "walkin",
        "1",
        "visit",
        None,
        None,
        None,
        None,
        None,
    )
    store.activity.overwrite(make_df(spark, ACTIVITY, [other_source_row]))
    monthly.refresh_mart(store, example, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    before = collect_rows(store.activity.read())
    assert other_source_row in before

    no_bookings = RawTables(spark, bookings=example["bookings"].limit(0))
    steps.reload_activity(store, no_bookings, [ADVISING])
    assert collect_rows(store.activity.read()) == multiset(
        row for row in before if row[1] != ADVISING
    )
    with pytest.raises(ValueError, match="sources"):
        steps.reload_activity(store, example, ["walkin"])


def test_reloading_one_feed_preserves_quarantined_rows_from_other_feeds(
    store, with_rows
):
    raw = with_rows(expert_raw=exported(None, "ada@x", "2026-01-05"))
    monthly.refresh_mart(store, raw, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    steps.reload_activity(store, raw, [ADVISING])
    assert collect_rows(store.rejected("activity").read(), "source_system") == multiset(
        [(EXPERTS,)]
    )


def test_year_reload_is_atomic(store, example):
    def reload(day):
        return steps.reload_year_strictly(store, example["expert_raw"], ts(day))

    assert reload("2025-08-31") == ("2024-2025", "rolled_back", 1, 1, 1, 1)
    assert reload("2025-09-01") == ("2025-2026", "committed", 2, 0, 1, 2)


def test_reloading_one_feed_does_not_scan_other_partitions(store, example):
    monthly.refresh_mart(store, example, DEFAULT_SETTINGS, monthly.LOAD_STEPS)
    expert_facts = store.activity.read([EXPERTS])
    scanned_files = set()
    other_files = set(store.activity.read().inputFiles()) - set(
        expert_facts.inputFiles()
    )
    with watching(lambda df: scanned_files.update(df.inputFiles())):
        steps.reload_activity(store, example, [EXPERTS])
    assert other_files and scanned_files and not other_files & scanned_files
    wrong_prefix_df = expert_facts.limit(1).withColumn(
        "event_key", lit(f"{ADVISING}_o1")
    )
    for invalid_df in (expert_facts.union(expert_facts), wrong_prefix_df):
        with pytest.raises(ConstraintError):
            store.activity.replace_slices([EXPERTS], invalid_df)


def test_backfill_uses_only_rows_created_before_report_date(store, with_rows):
    boundary_booking = booking("late", "cy@x", "2025-10-01") | {
        "created_at": ts("2025-10-01")
    }
    raw = with_rows(
        bookings=boundary_booking,
        roster=enrolment("c9", "2025 Fall", "2025-10-01", "Nu", ADA, LAW),
    )
    september, october, november = (date(2025, month, 1) for month in (9, 10, 11))
    backfill.backfill_monthly_reports(store, raw, october, november, DEFAULT_SETTINGS)
    backfill.backfill_monthly_reports(store, raw, september, october, DEFAULT_SETTINGS)
    history = backfill.kpi_history_table(store).read()
    member_kpis = history.filter("kpi IN ('total_members', 'monthly_active_members')")
    assert collect_rows(
        member_kpis, "report_date", "slice", "members", "previous_members"
    ) == multiset(
        [
            (september, "all", 0, None),
            (october, "all", 2, 0),
            (october, "2025-09", 1, None),
            (november, "all", 3, 2),
            (november, "2025-09", 1, 1),
            (november, "2025-10", 3, None),
        ]
    )
    assert not store.member_dim.exists() and not store.activity.exists()


def test_backfill_matches_separate_runs_across_year_rollover(
    spark, store, tmp_path, large_plans
):
    raw = RawTables(spark, write_tables(tmp_path, generate_messy_tables(seed=3)))
    cutoffs = [ts(f"2025-{month:02d}-01") for month in (8, 9, 10, 11)]
    backfill.backfill_monthly_reports(
        store, raw, cutoffs[0], cutoffs[-1], DEFAULT_SETTINGS
    )
    history = backfill.kpi_history_table(store).read()
    for cutoff in cutoffs:
        mart = Mart(backfill.filter_created_before(raw, cutoff), Settings(cutoff))
        with temporary(mart.member_activity) as member_activity:
            expected = kpi_report(mart.members, member_activity, mart.settings)
            stored_report = history.filter(history.report_date == cutoff.date())
            assert collect_rows(stored_report, *expected.columns) == collect_rows(
                expected
            )


def test_backfill_scan_count_is_independent_of_month_count(store, example):
    def count_scans(last_month):
        with plans_run() as plans:
            first = date(2025, 9, 1)
            last = date(2025, last_month, 1)
            backfill.backfill_monthly_reports(
                store, example, first, last, DEFAULT_SETTINGS
            )
        return [
            sum(column in plan for plan in plans)
            for column in ("attendee_id#", "lab_term#")
        ]

    single_month_scans = count_scans(9)
    assert min(single_month_scans) > 0
    assert count_scans(10) == single_month_scans


def test_active_member_kpis_push_down_day_filter_without_losing_updates(
    spark, store, example
):
    def make_facts(*events):
        rows = [
            (
                f"oncehub_{member}",
                ADVISING,
                member,
                "booking",
                None,
                None,
                None,
                time,
                member,
            )
            for member, time in events
        ]
        return make_df(spark, ACTIVITY, rows)

    # In September the trailing window starts before the academic year does.
    settings = Settings(ts("2025-09-10 12:00"))
    old_time = ts("2024-01-01")
    steps.rebuild_members(store, example["roster"])
    boundary_events = (
        ("c1", settings.window_start),
        ("c2", settings.as_of),
        ("c3", settings.as_of),
    )
    store.activity.overwrite(
        make_facts(*boundary_events, ("c4", old_time), ("c7", None), ("c8", old_time))
    )
    store.activity.upsert(
        make_facts(("c3", old_time), ("c4", settings.as_of), ("c8", settings.as_of))
    )

    report = steps.build_kpi_report_from_store(store, settings)
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(_day,([\d-]+)\)"
    assert re.findall(pushdown_pattern, get_query_plan(report)) == [
        "2025-09-01",
        "2025-08-11",
    ]
    active = collect_rows(report.filter("kpi LIKE '%active_members'"), "kpi", "members")
    assert active == multiset(
        [("monthly_active_members", 3), ("trailing_active_members", 4)]
    )
