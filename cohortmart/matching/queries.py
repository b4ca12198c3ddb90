"""Match quality and match suggestion queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmart.mart.identity import build_member_email_lookup
from cohortmart.mart.views import open_mart
from cohortmart.matching import emails, names
from cohortmart.settings import DEFAULT_SETTINGS, Settings


def match_rank_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize match rates and ambiguous matches by feed and email match rank."""
    mart = open_mart(spark, data_dir, settings)
    return emails.match_rank_summary(
        mart.activity, build_member_email_lookup(mart.members)
    )


def unmatched_emails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return booking and registration emails that match no member."""
    return emails.unmatched_emails(open_mart(spark, data_dir, settings).activity)


def former_email_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match unlinked activity to emails that members listed in earlier terms."""
    mart = open_mart(spark, data_dir, settings)
    return emails.former_email_matches(mart.raw["roster"], mart.activity)


def mistyped_email_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unmatched emails at edit distance 1 from a member email."""
    mart = open_mart(spark, data_dir, settings)
    return emails.mistyped_email_matches(mart.activity, mart.owners)


def link_unmatched_by_name(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest members, with a confidence score, for activity with an unknown email."""
    mart = open_mart(spark, data_dir, settings)
    return names.link_unmatched_by_name(mart.members, mart.activity)
