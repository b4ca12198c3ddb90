"""Queries that run each stage of the member and fact builds on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from cohortmart.mart import activity, feeds, identity, members
from cohortmart.mart.views import open_mart
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables


def normalize_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned roster rows that feed the dimension, for tracing a member's values."""
    return members.get_enrolments(RawTables(spark, data_dir)["roster"]).select(
        "contact_id", "term_sort", "team_member_created", *members.TIE_BREAKERS
    )


def attach_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations for known events, joined to the event start time."""
    raw = RawTables(spark, data_dir)
    return feeds.attach_event_time(raw["registrations"], raw["calendar"])


def conform_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all rows of the three feeds in a common schema, before deduplication and linking."""
    candidates = open_mart(spark, data_dir, settings).feeds().candidates()
    return candidates.select(activity.event_key().alias("event_key"), "*")


def resolve_identity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row of the three feeds with its best member match, for tracing deduplication."""
    mart = open_mart(spark, data_dir, settings)
    candidates = mart.feeds().candidates()
    addresses = mart.feeds().addresses()
    return activity.match_candidates(
        candidates, mart.owners, addresses=addresses
    ).select(
        activity.event_key().alias("event_key"),
        "source_system",
        "booker_email_norm",
        "event_at",
        "contact_id",
        coalesce("match_rank", lit(identity.UNMATCHED_RANK)).alias("match_rank"),
    )


def booking_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return advising booking facts, each linked to the member with the best email match."""
    mart = open_mart(spark, data_dir, settings)
    return activity.build_activity(mart.feeds([feeds.ADVISING]), mart.owners)


def registration_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return event registration facts, timestamped at the event start and linked to members."""
    mart = open_mart(spark, data_dir, settings)
    return activity.build_activity(mart.feeds([feeds.EVENTS]), mart.owners)


def member_email_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known email with its resolved member and the number of members who list it."""
    raw = RawTables(spark, data_dir)
    return identity.build_member_email_lookup(members.build_member_dim(raw["roster"]))


def member_term_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned roster, deduplicated to one row per member and term."""
    return members.member_term_history(RawTables(spark, data_dir)["roster"])
