"""Run each load against a directory of raw tables without modifying it.

Each query builds its own mart in the shared scratch directory, runs the same job as a persistent
mart would, and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortmart.functions.periods import AcademicYear
from cohortmart.mart import activity, experts
from cohortmart.mart.feeds import EXPERTS
from cohortmart.mart.views import Mart, open_mart
from cohortmart.plans import backfill, consolidation, merges, monthly, steps
from cohortmart.plans.store import MartStore
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables


def create_scratch_mart(raw: RawTables) -> MartStore:
    """Create a scratch mart seeded with a copy of the stored expert bookings."""
    store = MartStore.in_scratch(raw.spark)
    store.expert_bookings.overwrite(raw["expert_bookings"])
    return store


def _refresh_scratch_mart(
    raw: RawTables, settings: Settings, selected_steps: Collection[str]
) -> MartStore:
    store = create_scratch_mart(raw)
    monthly.refresh_mart(store, raw, settings, selected_steps)
    return store


def _build_loaded_store(mart: Mart) -> MartStore:
    store = MartStore.in_scratch(mart.raw.spark)
    strict = mart.settings.strict
    steps.rebuild_members(store, mart.raw["roster"], strict)
    steps.load_activity(store, mart.feeds(), store.member_dim.read(), strict)
    return store


def load_expert_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the CSV export and return the typed raw table, quarantining malformed records."""
    store = MartStore.in_scratch(spark)
    steps.load_expert_export(
        store, RawTables(spark, data_dir)["expert_export"], settings.strict
    )
    return store.expert_raw.read()


def conform_expert_bookings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Conform the full expert export to the booking schema, quarantining malformed rows."""
    accepted, rejected = experts.conform_expert_bookings(
        RawTables(spark, data_dir)["expert_raw"]
    )
    MartStore.in_scratch(spark).quarantine(
        "expert_raw/all_years", rejected, settings.strict
    )
    return accepted


def refresh_expert_bookings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reload the current academic year and return the stored expert bookings."""
    return _refresh_scratch_mart(
        RawTables(spark, data_dir), settings, ["experts"]
    ).expert_bookings.read()


def build_member_dim(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the member dimension from the roster and return the stored table."""
    store = MartStore.in_scratch(spark)
    steps.rebuild_members(store, RawTables(spark, data_dir)["roster"], settings.strict)
    return store.member_dim.read()


def expert_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build facts from all years of refreshed expert bookings, quarantining rows without an id."""
    mart = open_mart(spark, data_dir, settings)
    feed = mart.feeds([EXPERTS])
    MartStore.in_scratch(spark).quarantine("activity", feed.rejected(), settings.strict)
    return activity.build_activity(feed, mart.owners)


def build_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the fact table from all three feeds and return the stored table."""
    mart = open_mart(spark, data_dir, settings)
    store = MartStore.in_scratch(spark)
    steps.load_activity(store, mart.feeds(), mart.members, settings.strict)
    return store.activity.read()


def kpi_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute all seven KPIs from the stored dimension and fact table."""
    return steps.build_kpi_report_from_store(
        _build_loaded_store(open_mart(spark, data_dir, settings)), settings
    )


def refresh_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full monthly pipeline and return a summary of row counts and KPIs."""
    return monthly.summarize_mart(
        _refresh_scratch_mart(RawTables(spark, data_dir), settings, monthly.STEPS)
    )


def refresh_selected_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize a monthly run that skips the expert refresh and reuses its stored table."""
    selected_steps = ["kpis", "activity", "members"]
    return monthly.summarize_mart(
        _refresh_scratch_mart(RawTables(spark, data_dir), settings, selected_steps)
    )


def strict_expert_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the results of strict, atomic reloads of the previous two, current and next years."""
    raw = RawTables(spark, data_dir)
    store = create_scratch_mart(raw)
    years = [
        AcademicYear(settings.year.start_year + offset) for offset in (-2, -1, 0, 1)
    ]
    results = [
        steps.reload_year_strictly(store, raw["expert_raw"], year.start)
        for year in years
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([result._asdict() for result in results])
    )


def merge_expert_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the CSV export into the raw expert table and return the table's main columns."""
    raw = RawTables(spark, data_dir)
    store = MartStore.in_scratch(spark)
    store.expert_raw.overwrite(raw["expert_raw"])
    return merges.merge_expert_export(
        store, raw["expert_export"], settings.strict
    ).select(
        "id",
        "unique_id",
        "student_email",
        "start_local_from_slot",
        "location_from_slot",
        "no_show_tracking",
        "merge_action",
    )


def merge_closed_year_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge late-arriving corrections to closed years and return the stored expert bookings."""
    raw = RawTables(spark, data_dir)
    store = create_scratch_mart(raw)
    merges.merge_closed_year_changes(store, raw["expert_raw"], settings)
    return store.expert_bookings.read()


def backfill_monthly_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill and return point-in-time KPI reports for each month of the year to date."""
    raw = RawTables(spark, data_dir)
    store = MartStore.in_scratch(spark)
    backfill.backfill_monthly_reports(
        store, raw, settings.period_start, settings.as_of, settings
    )
    return backfill.kpi_history_table(store).read()


def consolidate_duplicate_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate members in the stored tables and return each with their surviving record."""
    mart = open_mart(spark, data_dir, settings)
    store = _build_loaded_store(mart)
    consolidation.consolidate_duplicate_members(store, mart.raw["roster"])
    return consolidation.consolidated_members(store)
