"""The mart's load steps. Each is idempotent and updates its table atomically."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortmart.mart import experts, members
from cohortmart.mart.activity import build_activity
from cohortmart.mart.feeds import SOURCES, Feeds, open_feeds
from cohortmart.mart.identity import resolve_email_owners
from cohortmart.operators.validation import RejectedRowsError
from cohortmart.plans.store import MartStore
from cohortmart.reports.kpis import kpi_report
from cohortmart.settings import Settings
from cohortmart.sources.csv_export import parse_records, split_parsed_records
from cohortmart.sources.raw import RawTables
from cohortmart.sources.scratch import temporary
from cohortmart.sources.tables import CommitMarker


def load_expert_export(
    store: MartStore, records: DataFrame, strict: bool = False
) -> None:
    """Overwrite the typed raw table with a full CSV export, given as unparsed records."""
    with temporary(parse_records(records)) as parsed:
        accepted, rejected = split_parsed_records(parsed)
        store.quarantine("expert_export", rejected, strict)
        store.expert_raw.overwrite(accepted)


def refresh_expert_bookings(
    store: MartStore,
    expert_raw: DataFrame,
    settings: Settings,
    mark: CommitMarker | None = None,
) -> None:
    """Overwrite only the academic year partition containing `settings.as_of` from the export.

    From 1 September, the closed year is no longer updated. To load its late-arriving changes, rerun
    with an earlier as-of time or use `merge_closed_year_changes`.
    """
    year = settings.year
    accepted, rejected = experts.conform_expert_bookings(
        experts.filter_export_by_year(expert_raw, year)
    )
    store.quarantine(f"expert_raw/{year.label}", rejected, settings.strict)
    store.expert_bookings.replace_slices([year.label], accepted, mark)


class YearReloadResult(NamedTuple):
    """The result of one atomic reload, with the year's stored row counts before and after."""

    academic_year: str
    status: str
    export_rows: int
    bad_rows: int
    rows_before: int
    rows_after: int


def reload_year_strictly(
    store: MartStore, expert_raw: DataFrame, as_of: datetime
) -> YearReloadResult:
    """Attempt a strict refresh and return the result, so a backfill can continue to other years."""
    settings = Settings(as_of, strict=True)
    year_label = settings.year.label
    rows_before = store.expert_bookings.read([year_label]).count()
    try:
        refresh_expert_bookings(store, expert_raw, settings)
        status, bad_rows = "committed", 0
    except RejectedRowsError as error:
        status, bad_rows = "rolled_back", error.count
    export_rows = experts.filter_export_by_year(expert_raw, settings.year).count()
    rows_after = store.expert_bookings.read([year_label]).count()
    return YearReloadResult(
        year_label, status, export_rows, bad_rows, rows_before, rows_after
    )


def rebuild_members(
    store: MartStore,
    roster: DataFrame,
    strict: bool = False,
    mark: CommitMarker | None = None,
) -> None:
    """Overwrite the member dimension. Stored links are unchanged until activity is reloaded."""
    store.quarantine("roster", members.find_malformed_roster_rows(roster), strict)
    store.member_dim.overwrite(members.build_member_dim(roster), mark)


def load_activity(
    store: MartStore,
    feeds: Feeds,
    member_dim: DataFrame,
    strict: bool = False,
    mark: CommitMarker | None = None,
) -> None:
    """Link the feeds' records to members and overwrite their fact partitions in one commit.

    Records no longer in a feed are deleted from the table. Other sources are unchanged.
    """
    store.quarantine("activity", feeds.rejected(), strict, feeds.sources)
    facts = build_activity(feeds, resolve_email_owners(member_dim))
    store.activity.replace_slices(feeds.sources, facts, mark)


def reload_activity(
    store: MartStore,
    raw: RawTables,
    sources: Sequence[str] = SOURCES,
    strict: bool = False,
    mark: CommitMarker | None = None,
) -> None:
    """Run `load_activity` for `sources`, using the mart's stored expert bookings and members."""
    feeds = open_feeds(raw, store.expert_bookings.read, sources)
    load_activity(store, feeds, store.member_dim.read(), strict, mark)


def build_kpi_report_from_store(store: MartStore, settings: Settings) -> DataFrame:
    """Compute the seven KPIs from the stored dimension and facts without modifying either."""
    fact_table = store.activity
    return kpi_report(
        store.member_dim.read(), fact_table.read(), settings, fact_table.read_between
    )


def publish_kpis(
    store: MartStore, settings: Settings, mark: CommitMarker | None = None
) -> None:
    """Overwrite the stored KPI report that dashboards read."""
    store.kpi_report.overwrite(build_kpi_report_from_store(store, settings), mark)
