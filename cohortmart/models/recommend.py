"""Recommend experts that a member has not booked before and is likely to book.

A booking is modelled in two steps: the member picks a candidate pool (the `shelf` column), which
is either one vertical or all experts, then picks an expert from it in proportion to popularity.
Each pool has the same ranking for every member, so a member's best unbooked experts are near the
top of their own pools. This gives the exact top n without scoring every member-expert pair.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from cohortmart.functions.periods import timestamp_ntz_lit
from cohortmart.functions.text import blank_to_null, normalize_text, fill_null_label
from cohortmart.mart.identity import match_bookings_to_members
from cohortmart.mart.members import get_enrolments
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.operators.running import with_running_aggregate
from cohortmart.sources.scratch import materialize, materialize_if_needed

ALL_EXPERTS = ""
# A vertical pool's weight is the number of its experts the member has booked, plus INDUSTRY_WEIGHT
# if it matches their venture's industry. The all-experts pool always uses ALL_EXPERTS_WEIGHT.
INDUSTRY_WEIGHT = 3.0
ALL_EXPERTS_WEIGHT = 1.0


def recommend_experts(
    expert_bookings: DataFrame,
    roster: DataFrame,
    owners: DataFrame,
    cutoff: datetime,
    n: int = 5,
) -> DataFrame:
    """Rank the top `n` unbooked experts for each member with bookings before `cutoff`."""
    prior_bookings = expert_bookings.filter(
        col("starting_at") < timestamp_ntz_lit(cutoff)
    )
    vertical = blank_to_null(normalize_text("expert_vertical")).alias("vertical")
    member_bookings = match_bookings_to_members(
        prior_bookings.filter(isnotnull("expert")), owners, "expert", vertical
    )
    history = materialize(member_bookings.distinct())
    booked_pairs = history.select("contact_id", "expert").distinct()
    pools = materialize(_build_candidate_pools(history, booked_pairs))
    booked_positions = materialize(_get_booked_positions(booked_pairs, pools))
    pool_weights = materialize_if_needed(
        _compute_pool_weights(booked_positions, roster)
    )

    # Each of a pool's first n unbooked positions is at most n after its start or a booked position.
    pool_starts = pool_weights.select("contact_id", "shelf", lit(0).alias("place"))
    next_positions = explode(sequence(col("place") + 1, col("place") + n))
    candidate_positions = pool_starts.unionByName(booked_positions).withColumn(
        "place", next_positions
    )
    candidates = materialize_if_needed(
        lookup_join(candidate_positions, pools, ["shelf", "place"], "inner")
        .drop("shelf", "place")
        .dropDuplicates(booked_pairs.columns)
        .join(booked_pairs, booked_pairs.columns, "left_anti")
    )
    weights = pool_weights.select(
        "contact_id", col("shelf").alias("vertical"), "weight"
    )
    score = zeroifnull("weight") * col("vertical_share") + ALL_EXPERTS_WEIGHT * col(
        "share"
    )
    rank_window = Window.partitionBy("contact_id").orderBy(score.desc(), "expert")
    return (
        lookup_join(candidates, weights, ["contact_id", "vertical"])
        .select(
            "contact_id",
            row_number().over(rank_window).alias("list_position"),
            "expert",
        )
        .filter(col("list_position") <= n)
    )


def _explode_candidate_pools(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", explode(array("vertical", lit(ALL_EXPERTS))))


def _build_candidate_pools(history: DataFrame, booked_pairs: DataFrame) -> DataFrame:
    """Compute each expert's popularity rank (`place`) and share, overall and in their vertical."""
    vertical_counts = history.groupBy("expert", "vertical").agg(
        count("vertical").alias("uses")
    )
    verticals = top_row(vertical_counts, ["expert"], [desc("uses"), "vertical"])
    experts = materialize_if_needed(
        booked_pairs.groupBy("expert")
        .agg(count("*").alias("members"))
        .join(
            verticals.select("expert", fill_null_label("vertical").alias("vertical")),
            "expert",
        )
    )
    totals = experts.groupBy("vertical").agg(F.sum("members").alias("in_vertical"))
    pools = _explode_candidate_pools(lookup_join(experts, totals, "vertical", "inner"))
    ranked = with_running_aggregate(
        pools, F.sum, ["shelf"], [desc("members"), "expert"], above=lit(1)
    )
    return ranked.select(
        "shelf",
        (zeroifnull("above") + 1).alias("place"),
        "expert",
        "vertical",
        (col("members") / col("in_vertical")).alias("vertical_share"),
        (col("members") / booked_pairs.count()).alias("share"),
    )


def _get_booked_positions(booked_pairs: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the pools and positions of the experts each member has booked."""
    pool_positions = collect_list(struct("shelf", "place")).alias("places")
    joined = lookup_join(
        booked_pairs, pools.groupBy("expert").agg(pool_positions), "expert", "inner"
    )
    return joined.select("contact_id", inline("places"))


def _compute_pool_weights(booked_positions: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute a `weight` per member and candidate pool for members with prior bookings."""
    industry = blank_to_null(normalize_text("primary_industry"))
    industries = (
        get_enrolments(roster)
        .select("contact_id", "term_sort", industry.alias("shelf"))
        .dropna()
    )
    latest_industry = (
        top_row(industries, ["contact_id"], [desc("term_sort"), "shelf"])
        .join(booked_positions.select("contact_id").distinct(), "contact_id")
        .select("contact_id", "shelf", lit(INDUSTRY_WEIGHT).alias("weight"))
    )
    return (
        booked_positions.select("contact_id", "shelf", lit(1.0).alias("weight"))
        .unionByName(latest_industry)
        .groupBy("contact_id", "shelf")
        .agg(F.sum("weight").alias("weight"))
    )
