"""Entry points that run each data quality check against a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmart.mart.views import open_mart
from cohortmart.quality import kpi_gaps, loads, profiles
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables

PROFILED_TABLES = ("roster", "bookings", "registrations", "expert_raw")


def check_roster_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member-term keys with duplicate roster rows or a missing ID, term or entry date."""
    return loads.check_roster_grain(RawTables(spark, data_dir)["roster"]).findings


def check_activity_constraints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return duplicate and null keys in the three feeds. An empty result means the check passed."""
    mart = open_mart(spark, data_dir, settings)
    return loads.check_activity_constraints(mart.feeds().candidates()).findings


def find_load_blockers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return values that would fail a strict monthly run. An empty result means it can proceed."""
    raw = RawTables(spark, data_dir)
    tables = raw["roster"], raw["expert_bookings"], raw["expert_raw"]
    return loads.find_load_blockers(*tables, settings.year).findings


def feed_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the input rows that the member and fact builds drop, deduplicate or load."""
    mart = open_mart(spark, data_dir, settings)
    raw = mart.raw
    return loads.feed_reconciliation(
        raw["roster"],
        raw["bookings"],
        mart.expert_bookings,
        raw["registrations"],
        raw["calendar"],
    )


def expert_refresh_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return expert bookings that reloading the current year would add, remove or change."""
    raw = RawTables(spark, data_dir)
    return loads.diff_expert_refresh(
        raw["expert_bookings"], raw["expert_raw"], settings.year
    )


def orphan_registrations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize registrations per event missing from the calendar. The fact table omits them."""
    mart = open_mart(spark, data_dir, settings)
    return loads.find_orphan_registrations(
        mart.raw["registrations"], mart.raw["calendar"], mart.owners
    )


def profile_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty values, padding and cardinality in the raw feeds' string columns."""
    raw = RawTables(spark, data_dir)
    return profiles.profile_text_columns({name: raw[name] for name in PROFILED_TABLES})


def frequent_booker_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails that account for a disproportionate share of raw feed rows."""
    raw = RawTables(spark, data_dir)
    return profiles.find_frequent_booker_emails(
        raw["bookings"], raw["registrations"], raw["expert_raw"]
    )


def uncounted_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return home-school members enrolled this year but excluded from the membership KPIs."""
    mart = open_mart(spark, data_dir, settings)
    return kpi_gaps.find_excluded_members(mart.raw["roster"], mart.members, settings)


def contested_active_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per month, the active members linked only through emails shared with other members."""
    mart = open_mart(spark, data_dir, settings)
    return kpi_gaps.count_ambiguous_active_members(
        mart.members, mart.activity, settings
    )
