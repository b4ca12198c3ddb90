"""Member graph analyses: connected components, shortest paths and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    when,
)

from cohortmart.mart.identity import get_member_emails, match_bookings_to_members
from cohortmart.mart.members import get_team_memberships
from cohortmart.operators.graphs import connected_components, nearest_sources
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.pagerank import bipartite_pagerank
from cohortmart.reports import scope
from cohortmart.settings import Settings
from cohortmart.sources.scratch import materialize


def shared_email_clusters(members: DataFrame, same_name: bool = False) -> DataFrame:
    """Cluster member records linked by shared emails, such as duplicate contacts or shared inboxes.

    Members are linked to the minimum `contact_id` for each email rather than pairwise, so a widely
    shared email adds only one edge per member. Members without an edge are left out of the graph.

    Args:
        same_name: Only link members whose names also match, ignoring case.
    """
    named_members = members.withColumn("name", lower("full_name"))
    match_keys = ["email", "name"] if same_name else ["email"]
    member_emails = get_member_emails(named_members, "name").select(
        "contact_id", *match_keys
    )
    member_emails = member_emails.filter(~array_contains(array(*match_keys), ""))
    shared_emails = (
        member_emails.groupBy(match_keys)
        .agg(F.min("contact_id").alias("least_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup_join(member_emails, shared_emails, match_keys, "inner").select(
        "contact_id", "least_holder"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "contact_id")
    )
    clusters = components.groupBy("component").agg(
        F.min("contact_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = lookup_join(components, clusters, "component")
    return members.join(clustered, "contact_id", "left").select(
        "contact_id",
        coalesce("cluster_id", "contact_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def teammate_hops_to_active(
    roster: DataFrame, members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Find each member's nearest recently active member in the teammate graph, if any."""
    member_ids = members.select("contact_id")
    memberships = get_team_memberships(roster).select("contact_id", "account_id")
    active = scope.active_members(activity.filter(scope.is_recent(settings)))
    nearest = nearest_sources(
        lookup_join(memberships, member_ids, "contact_id", "left_semi"), active
    ).select(
        col("node").alias("contact_id"), "hops", col("source").alias("nearest_active")
    )
    return member_ids.join(nearest, "contact_id", "left")


def expert_network_rank(expert_bookings: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute PageRank for members and experts, weighting edges by distinct booking count."""
    bookings = expert_bookings.dropna(subset=["unique_id", "expert"])
    edges = (
        match_bookings_to_members(bookings, owners, "expert", "unique_id")
        .groupBy("contact_id", "expert")
        .agg(count_distinct("unique_id"))
    )
    return bipartite_pagerank(edges).select(
        when(col("side") == "left", "member").otherwise("expert").alias("node_type"),
        col("node").alias("node_id"),
        col("weight").alias("edge_weight"),
        "score",
    )
