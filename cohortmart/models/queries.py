"""Queries that train and apply each model on a directory of raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortmart.mart.views import open_mart
from cohortmart.models import bookings, members, recommend, segments
from cohortmart.reports.queries import member_engagement
from cohortmart.settings import DEFAULT_SETTINGS, Settings
from cohortmart.sources.raw import RawTables


def _quarter_start(settings: Settings) -> datetime:
    return datetime(settings.as_of.year, (settings.as_of.month - 1) // 3 * 3 + 1, 1)


def predict_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the activation probability of this year's new members, as of their join date."""
    mart = open_mart(spark, data_dir, settings)
    return members.predict_activation(
        mart.raw["roster"], mart.member_activity, settings
    )


def predict_member_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability that each Fall member re-enrols in the same academic year."""
    mart = open_mart(spark, data_dir, settings)
    return members.predict_member_return(
        mart.raw["roster"], mart.member_activity, settings
    )


def predict_no_show(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the no-show probability of each expert booking in this quarter or later."""
    expert_raw = RawTables(spark, data_dir)["expert_raw"]
    return bookings.predict_no_show(expert_raw, _quarter_start(settings))


def route_agenda_to_vertical(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the expert vertical from the agenda of each booking in this quarter or later."""
    expert_raw = RawTables(spark, data_dir)["expert_raw"]
    return bookings.route_agenda_to_vertical(expert_raw, _quarter_start(settings))


def engagement_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each member to one of five segments based on programme engagement."""
    return segments.engagement_segments(member_engagement(spark, data_dir, settings))


def recommend_experts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend five new experts per member, based on bookings before this calendar year."""
    mart = open_mart(spark, data_dir, settings)
    roster = mart.raw["roster"]
    cutoff = datetime(settings.as_of.year, 1, 1)
    return recommend.recommend_experts(
        mart.expert_bookings, roster, mart.owners, cutoff
    )
