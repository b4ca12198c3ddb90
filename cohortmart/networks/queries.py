"""Entry points that run the network analyses on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmart.mart.views import open_mart
from cohortmart.networks import connections
from cohortmart.settings import DEFAULT_SETTINGS, Settings


def shared_email_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster member records that are transitively linked by shared email addresses."""
    return connections.shared_email_clusters(
        open_mart(spark, data_dir, settings).members
    )


def teammate_hops_to_active(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each member's nearest recently active member in the teammate graph."""
    mart = open_mart(spark, data_dir, settings)
    activity = mart.member_activity_since(settings.window_start)
    return connections.teammate_hops_to_active(
        mart.raw["roster"], mart.members, activity, settings
    )


def expert_network_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the PageRank centrality of each expert and member in the expert booking graph."""
    mart = open_mart(spark, data_dir, settings)
    return connections.expert_network_rank(mart.expert_bookings, mart.owners)
