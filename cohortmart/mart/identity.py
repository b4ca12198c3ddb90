"""Identity resolution: map each email address to a single member.

Matching records against all four member email columns would require a cross join. Resolving each
email to one member first gives the same result with a many-to-one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    struct,
)

from cohortmart.functions.text import normalize_email
from cohortmart.mart.members import MEMBER_EMAILS
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import top_row

# Sentinel rank for no match. Matches rank from 1 to 4 in MEMBER_EMAILS order.
UNMATCHED_RANK = 99


def get_member_emails(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per member and email, with the best match rank for that pair.

    Null emails are dropped, but empty strings are treated like any other email. `extra_cols` lists
    additional member columns to include.
    """
    email_arrays = members.select(
        "contact_id", *extra_cols, array(*MEMBER_EMAILS).alias("emails")
    )
    exploded = email_arrays.select(
        "*", explode(array_distinct("emails")).alias("email")
    )
    rank = array_position("emails", col("email")).cast("int")
    return exploded.filter(isnotnull("email")).select(
        "email", "contact_id", rank.alias("match_rank"), *extra_cols
    )


def resolve_email_owners(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Resolve each email to the member with the best rank, breaking ties by lowest contact id."""
    return top_row(
        get_member_emails(members, *extra_cols), ["email"], ["match_rank", "contact_id"]
    )


def build_member_email_lookup(members: DataFrame) -> DataFrame:
    """Build the `resolve_email_owners` mapping with member counts at the best rank and in total."""
    ranks = range(1, len(MEMBER_EMAILS) + 1)
    email_stats = (
        get_member_emails(members)
        .groupBy("email")
        .agg(
            F.min(struct("match_rank", "contact_id")).alias("best"),
            array(*[count_if(col("match_rank") == rank) for rank in ranks]).alias(
                "by_rank"
            ),
            count("*").alias("claimants"),
        )
    )
    tie_count = element_at("by_rank", col("best.match_rank"))
    return email_stats.select(
        "email",
        "best.contact_id",
        "best.match_rank",
        tie_count.alias("tied_members"),
        "claimants",
    )


def match_bookings_to_members(
    bookings: DataFrame, owners: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `contact_id` and `columns` for advising or expert booking rows that match a member."""
    normalized = bookings.select(
        normalize_email("booker_email").alias("email"), *columns
    )
    matched = lookup_join(normalized, owners, "email", "inner")
    return matched.select("contact_id", *normalized.drop("email").columns)
