"""Email match quality metrics and suggested members for unmatched emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    flatten,
    isnull,
    lit,
    size,
    struct,
    when,
)

from cohortmart.functions.numbers import sum_if
from cohortmart.mart.identity import UNMATCHED_RANK, get_member_emails
from cohortmart.mart.members import get_enrolments
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.near_matches import one_edit_join
from cohortmart.operators.picks import top_row
from cohortmart.sources.scratch import materialize_if_needed


def match_rank_summary(activity: DataFrame, email_lookup: DataFrame) -> DataFrame:
    """Count records, members and records with a tied email match, per feed and match rank.

    Facts are pre-aggregated by email to avoid skew in the join.
    """
    email_counts = activity.groupBy(
        "source_system", col("booker_email_norm").alias("email"), "student_id"
    ).count()
    rank = coalesce("match_rank", lit(UNMATCHED_RANK)).alias("match_rank")
    rank_counts = (
        email_counts.join(email_lookup, "email", "left")
        .groupBy("source_system", rank)
        .agg(
            F.sum("count").alias("records"),
            count_distinct("student_id").alias("members"),
            sum_if(col("tied_members") > 1, "count").alias("tied_records"),
        )
    )
    feed_total = F.sum("records").over(Window.partitionBy("source_system"))
    return rank_counts.withColumn("share", col("records") / feed_total)


def get_unlinked_activity(activity: DataFrame) -> DataFrame:
    """Return facts that match no member but have a booker email, which is renamed to `email`."""
    unlinked = activity.filter(isnull("student_id") & (col("booker_email_norm") != ""))
    return unlinked.withColumnRenamed("booker_email_norm", "email")


def unmatched_emails(activity: DataFrame) -> DataFrame:
    """Summarize activity per unmatched email, including its most frequent booker name."""
    name = col("booker_name")
    # collect_set is safe here because there are only a few distinct feed names.
    name_counts = (
        get_unlinked_activity(activity)
        .groupBy("email", name)
        .agg(
            count("*").alias("records"),
            collect_set("source_system").alias("feeds"),
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
        )
    )
    most_frequent = F.min(when(name.isNotNull(), struct(-col("records"), name)))
    feeds = array_distinct(flatten(collect_set("feeds")))
    return name_counts.groupBy("email").agg(
        F.sum("records").alias("records"),
        size(feeds).cast("bigint").alias("sources"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        most_frequent["booker_name"].alias("usual_name"),
    )


def former_email_matches(roster: DataFrame, activity: DataFrame) -> DataFrame:
    """Match unlinked facts to members using emails from historical roster rows.

    The dimension keeps only each member's latest emails, so older activity can become unlinked.
    Candidates are ordered by best match rank, then latest term, then lowest `contact_id`.
    """
    email_history = get_member_emails(get_enrolments(roster), "term_sort")
    former_owners = top_row(
        email_history, ["email"], ["match_rank", desc("term_sort"), "contact_id"]
    )
    unlinked = materialize_if_needed(
        get_unlinked_activity(activity).select("event_key", "email")
    )
    return lookup_join(unlinked, former_owners, "email", "inner").select(
        "event_key", "email", "contact_id", "match_rank", "term_sort"
    )


def mistyped_email_matches(activity: DataFrame, owners: DataFrame) -> DataFrame:
    """Pair each unmatched email with every member email at edit distance 1."""
    unmatched = (
        get_unlinked_activity(activity)
        .groupBy("email")
        .agg(count("*").alias("records"))
    )
    member_emails = owners.filter(col("email") != "").select(
        col("email").alias("member_email"), "contact_id"
    )
    return one_edit_join(unmatched, member_emails, "email", "member_email").select(
        "email", "member_email", "contact_id", "records"
    )
