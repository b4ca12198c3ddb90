"""Reports on membership across terms, all built from `member_term_history`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lead,
    max_by,
)

from cohortmart.functions.terms import term_ordinal
from cohortmart.functions.text import fill_null_label
from cohortmart.operators.running import running_total
from cohortmart.reports import scope
from cohortmart.settings import Settings


def _member_term_window() -> WindowSpec:
    return Window.partitionBy("contact_id").orderBy("term_sort")


def membership_by_academic_year(history: DataFrame, settings: Settings) -> DataFrame:
    """Count members per academic year. The KPIs cannot, as they use each member's latest term."""
    member_years = history.groupBy("contact_id", "academic_year").agg(
        max_by(scope.is_home(settings), "term_sort").alias("home"),
        (F.min("term_number") == 1).alias("new"),
        F.min("term_sort").alias("term_sort"),
    )
    yearly_counts = member_years.groupBy("academic_year").agg(
        count("*").alias("members"),
        count_if("home").alias("home_members"),
        count_if("new").alias("new_members"),
        count_if(~col("new")).alias("returning_members"),
        F.min("term_sort").alias("term_sort"),
    )
    members_to_date = running_total("new_members", "term_sort")
    return yearly_counts.withColumn("members_to_date", members_to_date).drop(
        "term_sort"
    )


def term_retention(history: DataFrame) -> DataFrame:
    """Count each term's members who continue next term, return after a gap or never re-enrol."""
    ordinal = term_ordinal(col("term_sort"))
    terms_until_next = col("terms_until_next")
    return (
        history.withColumn(
            "terms_until_next", lead(ordinal).over(_member_term_window()) - ordinal
        )
        .groupBy("term")
        .agg(
            count("*").alias("members"),
            count_if(col("term_number") == 1).alias("first_time"),
            count_if(terms_until_next == 1).alias("continued"),
            count_if(terms_until_next > 1).alias("came_back"),
            count_if(terms_until_next.isNull()).alias("not_seen_again"),
        )
        .withColumn("continuation_rate", col("continued") / col("members"))
    )


def venture_stage_transitions(history: DataFrame) -> DataFrame:
    """Count stage transitions between each member's successive terms, including self-transitions."""
    stages = history.withColumn("from_stage", fill_null_label("term_venture_stage"))
    transitions = (
        stages.withColumn("to_stage", lead("from_stage").over(_member_term_window()))
        .filter(isnotnull("to_stage"))
        .groupBy("from_stage", "to_stage")
        .agg(count("*").alias("moves"), count_distinct("contact_id").alias("members"))
    )
    from_stage_total = F.sum("moves").over(Window.partitionBy("from_stage"))
    return transitions.withColumn("share", col("moves") / from_stage_total)
