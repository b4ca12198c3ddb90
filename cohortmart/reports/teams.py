"""Activity reports by venture team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cohortmart.functions.numbers import sum_or_zero
from cohortmart.functions.text import blank_to_null
from cohortmart.mart.members import get_enrolments, get_team_memberships
from cohortmart.operators.asof import join_as_of_day
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.operators.running import with_rank
from cohortmart.reports import scope
from cohortmart.settings import Settings


def activity_team_at_time(roster: DataFrame, activity: DataFrame) -> DataFrame:
    """Add team and venture stage to each dated member activity with an as-of join to the roster."""
    enrolments = get_enrolments(roster).withColumnsRenamed(
        {"contact_id": "student_id", "team_member_created": "team_since"}
    )
    attribute_cols = ["team", "term_venture_stage"]
    team_history = top_row(
        enrolments, ["student_id", "team_since"], [desc("term_sort"), *attribute_cols]
    )
    facts = activity.select("event_key", "student_id", "event_at").dropna()
    team_history = team_history.select("student_id", *attribute_cols, "team_since")
    return join_as_of_day(
        facts, team_history, key="student_id", at="event_at", since="team_since"
    )


def team_engagement(
    roster: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Rank this year's teams by member activity. A member counts in full for each of their teams."""
    memberships = (
        get_team_memberships(roster)
        .filter(col("lab_term").isin(settings.year.terms))
        .groupBy("account_id", "contact_id")
        .agg(F.min(blank_to_null("team")).alias("team"))
    )
    activity_counts = scope.aggregate_by_member(
        activity.filter(scope.in_period(settings)), count("*").alias("n")
    )
    team_totals = (
        lookup_join(memberships, activity_counts, "contact_id")
        .groupBy("account_id")
        .agg(
            F.min("team").alias("team"),
            count("*").alias("members"),
            count("n").alias("active_members"),
            sum_or_zero("n").alias("records"),
        )
    )
    return with_rank(team_totals, "team_rank", "records")
