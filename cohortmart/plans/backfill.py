"""Point-in-time backfill of the monthly KPI reports.

Setting a past as-of time is not enough to reproduce a past report, because members and links are
derived from the latest rows. Here each run sees only the rows created before its as-of time.

Little changes from month to month, so the runs of an academic year share one pass over the tables.
Each email owner or link is stored once, with a `runs` bitmask marking the runs it applies to.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cohortmart.functions.periods import month_ordinal, timestamp_ntz_lit, in_time_range
from cohortmart.mart.activity import MATCH_ORDER, RECORD_KEY, match_candidates
from cohortmart.mart.feeds import Feeds
from cohortmart.mart.identity import get_member_emails
from cohortmart.mart.members import build_member_versions
from cohortmart.mart.views import Mart
from cohortmart.operators.joins import HotKeySample
from cohortmart.operators.picks import top_row
from cohortmart.operators.sets import union_all
from cohortmart.plans.store import MartStore
from cohortmart.reports import scope
from cohortmart.reports.kpis import kpi_report
from cohortmart.settings import Settings
from cohortmart.sources.raw import RawTables
from cohortmart.sources.schemas import KPI_REPORT, schema
from cohortmart.sources.scratch import materialize, release, temporary
from cohortmart.sources.tables import StoredTable

CREATED_AT_COLUMNS = {
    "roster": "team_member_created",
    "bookings": "created_at",
    "registrations": "created_at",
    "expert_raw": "created",
    "expert_bookings": "created_at",
}
KPI_HISTORY_SCHEMA = StructType(
    [*schema(report_date="date"), *KPI_REPORT, *schema(previous_members="bigint")]
)
# Member attributes that determine which of their activity can count toward a KPI.
MEMBER_STATUS_COLUMNS = ("home", "current", "join_date")


def kpi_history_table(store: MartStore) -> StoredTable:
    """Return the table that `backfill_monthly_reports` writes to."""
    return store.table(
        "kpi_history", KPI_HISTORY_SCHEMA, key=("report_date", "kpi", "slice")
    )


def backfill_monthly_reports(
    store: MartStore,
    raw: RawTables,
    start_date: date,
    end_date: date,
    settings: Settings,
) -> None:
    """Atomically write a report as of the first day of each month in the range.

    The range includes the months of both `start_date` and `end_date`. Reports for other dates and
    the mart's other tables are unchanged. `previous_members` is the metric's value in the previous
    month's stored report, if there is one.
    """
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    as_of_times = [datetime(month // 12, month % 12 + 1, 1) for month in months]
    runs_by_year = groupby(
        (_settings_as_of(settings, as_of) for as_of in as_of_times),
        lambda run: run.year,
    )
    new_reports = [
        report
        for _, runs in runs_by_year
        for report in _build_year_reports(raw, list(runs))
    ]
    history = kpi_history_table(store)
    retained = history.read().filter(
        ~col("report_date").isin([as_of.date() for as_of in as_of_times])
    )
    month_window = Window.partitionBy("kpi", "slice").orderBy(
        month_ordinal(col("report_date"))
    )
    previous_members = F.max("members").over(month_window.rangeBetween(-1, -1))
    reports = union_all([retained.drop("previous_members"), *new_reports])
    history.overwrite(reports.withColumn("previous_members", previous_members))
    release(*new_reports)


def filter_created_before(raw: RawTables, cutoff: datetime) -> RawTables:
    """Return the raw tables without the rows created at or after `cutoff`."""

    def filter_table(name: str) -> DataFrame:
        created_at = col(CREATED_AT_COLUMNS[name])
        return raw[name].filter(
            created_at.isNull() | (created_at < timestamp_ntz_lit(cutoff))
        )

    return RawTables(
        raw.spark,
        calendar=raw["calendar"],
        **{n: filter_table(n) for n in CREATED_AT_COLUMNS},
    )


def _settings_as_of(settings: Settings, as_of: datetime) -> Settings:
    return replace(
        settings, as_of=as_of, since=settings.since and min(settings.since, as_of)
    )


def _build_year_reports(raw: RawTables, runs: list[Settings]) -> list[DataFrame]:
    """Materialize one report per run. All runs must reload the same year of expert bookings."""
    mart = Mart(filter_created_before(raw, runs[-1].as_of), runs[-1])
    versions = build_member_versions(
        mart.raw["roster"], _first_visible_run("team_member_created", runs)
    )
    valid_mask = _run_bitmask(
        col("valid_from"), coalesce("valid_until", lit(len(runs)))
    )
    with (
        temporary(versions.withColumn("runs", valid_mask)) as members,
        temporary(_resolve_email_owners_by_run(members, runs)) as owners,
        temporary(_link_activity_by_run(mart.feeds(), owners, runs)) as links,
    ):
        reports = []
        for index, run in enumerate(runs):
            report = kpi_report(
                members.filter(_is_in_run(index)), links.filter(_is_in_run(index)), run
            )
            reports.append(
                materialize(report.withColumn("report_date", lit(run.as_of.date())))
            )
        return reports


def _first_visible_run(created_col: str, runs: list[Settings]) -> Column:
    """Return the index of the first run that sees a row, based on its creation time."""
    return sum(
        when(col(created_col) >= timestamp_ntz_lit(run.as_of), 1).otherwise(0)
        for run in runs
    )


def _run_bitmask(start: Column, end: Column) -> Column:
    """Return the `runs` bitmask for run indexes from `start` (inclusive) to `end` (exclusive)."""
    start_bit, end_bit = (
        call_function("shiftleft", lit(1), index) for index in (start, end)
    )
    return end_bit - start_bit


def _is_in_run(index: int) -> Column:
    return col("runs").bitwiseAND(1 << index) != 0


def _resolve_email_owners_by_run(members: DataFrame, runs: list[Settings]) -> DataFrame:
    """Return one row per email with its `owners`, each with the `runs` in which it ranks first."""
    status_flags = {
        "home": scope.is_home(runs[0]),
        "current": scope.is_current(runs[0]),
    }
    member_emails = get_member_emails(
        members.withColumns(status_flags), "runs", *MEMBER_STATUS_COLUMNS
    )
    candidate = struct(*MATCH_ORDER, *MEMBER_STATUS_COLUMNS)
    run_owners = col("winners")
    best_per_run = [
        F.min(when(_is_in_run(index), candidate)) for index in range(len(runs))
    ]

    def with_run_mask(owner: Column) -> Column:
        run_mask = sum(
            when(run_owners[i] == owner, 1 << i).otherwise(0) for i in range(len(runs))
        )
        return owner.withField("runs", run_mask)

    owners = transform(array_distinct(F.filter(run_owners, isnotnull)), with_run_mask)
    per_email = member_emails.groupBy("email").agg(
        array(*best_per_run).alias("winners")
    )
    return per_email.select("email", owners.alias("owners"))


def _link_activity_by_run(
    feeds: Feeds, owners: DataFrame, runs: list[Settings]
) -> DataFrame:
    """Return the member and event time of each linked record version that can count toward a KPI.

    The `runs` bitmask marks the runs in which that version is the best match.
    """
    email_sample = HotKeySample(feeds.addresses(), "booker_email_norm")
    visible_mask = _run_bitmask(_first_visible_run("booked_at", runs), lit(len(runs)))

    def match_owners(feed_subset: Feeds) -> DataFrame:
        candidates = feed_subset.candidates().filter(isnotnull("source_record_id"))
        matched = match_candidates(
            candidates.withColumn("entered", visible_mask),
            owners,
            "inner",
            email_sample,
        )
        exploded = matched.select(*RECORD_KEY, "event_at", "entered", inline("owners"))
        return exploded.withColumn("runs", expr("runs & entered")).filter("runs != 0")

    unique, duplicates = map(match_owners, feeds.split_repeated())
    run_bits = array(
        *[when(_is_in_run(index), 1 << index) for index in range(len(runs))]
    )
    duplicates_by_run = duplicates.withColumn("runs", explode(run_bits)).filter(
        isnotnull("runs")
    )
    deduplicated = unique.unionByName(
        top_row(duplicates_by_run, [*RECORD_KEY, "runs"], [*MATCH_ORDER, "event_at"])
    )

    earliest_start = min(min(run.period_start, run.window_start) for run in runs)
    in_report_range = in_time_range(col("event_at"), earliest_start, runs[-1].as_of)
    is_activation = col("current") & scope.is_in_activation_window(
        "event_at", runs[0].window_days
    )
    eligible = deduplicated.filter(col("home") & (in_report_range | is_activation))
    return eligible.select(col("contact_id").alias("student_id"), "event_at", "runs")
