"""Build the member dimension and the member term history from the per-term roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lead, row_number, unix_date

from cohortmart.functions.periods import year_span_label
from cohortmart.functions.terms import (
    is_malformed_term,
    term_academic_year_start,
    term_label,
    term_sort_key,
)
from cohortmart.functions.text import blank_to_null, full_name, normalize_email
from cohortmart.operators.picks import least_row
from cohortmart.operators.validation import validate_rows

# Member email columns, from highest to lowest priority for linking activity.
ROSTER_EMAILS = (
    "preferred_email",
    "sma_registration_email",
    "permanent_email",
    "secondary_email",
)
MEMBER_EMAILS = tuple(f"{name}_norm" for name in ROSTER_EMAILS)
PROFILE = (*MEMBER_EMAILS, "gender", "race_ethnicity", "school_1", "school_2")

# Break ties between rows with the same term and entry date on the remaining columns, so the
# selected row is deterministic regardless of read order.
TIE_BREAKERS = (
    "team",
    "first_name",
    "last_name",
    *PROFILE,
    "lab_term",
    "term_venture_stage",
)


def find_malformed_roster_rows(roster: DataFrame) -> DataFrame:
    """Return rows to quarantine: the term has a season, so it is in scope, but no valid year."""
    is_malformed = is_malformed_term(col("lab_term"))
    return validate_rows(
        roster, {"lab_term has no readable year": is_malformed}
    ).rejected


def normalize_roster(roster: DataFrame) -> DataFrame:
    """Convert blanks to nulls, normalize emails and add `term_sort`.

    Blanks are converted before trimming, so an email of only spaces becomes an empty string.
    """
    renamed = roster.withColumnsRenamed(
        dict(zip(ROSTER_EMAILS, MEMBER_EMAILS, strict=True))
        | {"school_affiliation_1": "school_1", "school_affiliation_2": "school_2"}
    )
    cleaned_cols = {
        name: (
            normalize_email(blank_to_null(name))
            if name in MEMBER_EMAILS
            else blank_to_null(name)
        )
        for name in ("first_name", "last_name", *PROFILE, "term_venture_stage")
    }
    return renamed.withColumns(
        cleaned_cols | {"term_sort": term_sort_key(col("lab_term"))}
    )


def get_enrolments(roster: DataFrame) -> DataFrame:
    """Return normalized roster rows with a `contact_id` and a spring, summer or fall term."""
    return normalize_roster(roster).filter(
        isnotnull("contact_id") & isnotnull("term_sort")
    )


def get_team_memberships(roster: DataFrame) -> DataFrame:
    """Return roster rows from any term that have a `contact_id` and a team `account_id`."""
    return roster.filter(isnotnull("contact_id") & (col("account_id") != ""))


def _earliest_row() -> Column:
    return least_row("term_sort", "team_member_created", *TIE_BREAKERS)


def _latest_row() -> Column:
    return least_row(
        -col("term_sort"), -unix_date("team_member_created"), *TIE_BREAKERS
    )


def build_member_dim(roster: DataFrame) -> DataFrame:
    """Build the member dimension, with one row per member.

    Initial enrolment attributes come from the earliest roster row and all others from the latest.
    Values are not backfilled, so an email missing from the latest row no longer matches activity.
    Both rows are selected in a single aggregation, so this also works on a streaming roster.
    """
    boundary_rows = (
        get_enrolments(roster)
        .groupBy("contact_id")
        .agg(_earliest_row().alias("earliest"), _latest_row().alias("latest"))
    )
    return _select_dim_columns(boundary_rows)


def build_member_versions(roster: DataFrame, load_number: Column) -> DataFrame:
    """Build the SCD Type 2 history of `build_member_dim`, versioned by load.

    A member gets a new version for each load that adds roster rows for them. It is valid from load
    `valid_from` (inclusive) to `valid_until` (exclusive, null for the current version). Rows are
    pre-aggregated, so each window partition has one row per load regardless of roster size.

    Args:
        load_number: The number of the first load that includes a roster row.
    """
    member_loads = (
        get_enrolments(roster.withColumn("valid_from", load_number))
        .groupBy("contact_id", "valid_from")
        .agg(_earliest_row().alias("earliest"), _latest_row().alias("latest"))
    )
    window = Window.partitionBy("contact_id").orderBy("valid_from")
    running_cols = {name: F.min(name).over(window) for name in ("earliest", "latest")}
    versions = member_loads.withColumns(
        running_cols | {"valid_until": lead("valid_from").over(window)}
    )
    return _select_dim_columns(versions, "valid_from", "valid_until")


def _select_dim_columns(boundary_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the dimension columns from each member's `earliest` and `latest` structs."""
    return boundary_rows.select(
        "contact_id",
        "latest.first_name",
        "latest.last_name",
        full_name("latest.first_name", "latest.last_name").alias("full_name"),
        col("earliest.team").alias("first_team"),
        col("latest.team").alias("last_team"),
        *[f"latest.{name}" for name in PROFILE],
        col("earliest.lab_term").alias("first_term"),
        col("latest.lab_term").alias("last_term"),
        col("earliest.term_venture_stage").alias("first_term_venture_stage"),
        col("latest.term_venture_stage").alias("last_term_venture_stage"),
        col("earliest.team_member_created").alias("join_date"),
        *extra_cols,
    )


def member_term_history(roster: DataFrame) -> DataFrame:
    """Return one row per member and term, preserving the history that the dimension drops.

    Different spellings of a term are merged. Rows are pre-aggregated, so each window partition has
    one row per term regardless of roster size.
    """
    member_terms = (
        get_enrolments(roster)
        .groupBy("contact_id", "term_sort")
        .agg(_latest_row().alias("latest"), count("*").alias("roster_rows"))
    )
    term_sort = col("term_sort")
    window = Window.partitionBy("contact_id").orderBy(term_sort)
    return member_terms.select(
        "contact_id",
        "term_sort",
        term_label(term_sort).alias("term"),
        year_span_label(term_academic_year_start(term_sort)).alias("academic_year"),
        "latest.team",
        "latest.term_venture_stage",
        "latest.school_1",
        "roster_rows",
    ).withColumns(
        {
            "term_number": row_number().over(window),
            "next_term": lead("term").over(window),
        }
    )
