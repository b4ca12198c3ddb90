"""Approximate aggregations over the full history using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from cohortmart.functions.periods import academic_year_label, hours_between, month_label
from cohortmart.operators.joins import lookup_join
from cohortmart.reports import scope
from cohortmart.settings import Settings
from cohortmart.sources.scratch import materialize_if_needed

# 2**15 registers give a standard error below 0.6%.
HLL_LG_CONFIG_K = 15
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def daily_member_sketches(
    members: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of active home-school members for each day."""
    past_activity = scope.get_dated_member_activity(
        activity.filter(scope.is_past(settings))
    )
    visits = materialize_if_needed(
        past_activity.select("contact_id", col("event_at").cast("date").alias("day"))
    )
    home_members = scope.filter_home_members(members, settings).select("contact_id")
    return (
        lookup_join(visits, home_members, "contact_id", "inner")
        .groupBy("day")
        .agg(hll_sketch_agg(xxhash64("contact_id"), HLL_LG_CONFIG_K).alias("sketch"))
    )


def approx_active_members(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct members per day, month, academic year and overall."""
    day = col("day")
    period_labels = {
        "day": day.cast("string"),
        "month": month_label(day),
        "academic_year": academic_year_label(day),
        "all": lit("all"),
    }
    return (
        daily_sketches.withColumns(period_labels)
        .unpivot("sketch", list(period_labels), "grain", "period_label")
        .groupBy("grain", "period_label")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_members"))
    )


def approx_lead_time_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate lead time quantiles in hours by feed and academic year. Late entries are negative."""
    lead_time_hours = hours_between(col("booked_at"), col("event_at"))
    quantiles = percentile_approx(
        lead_time_hours, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        activity.dropna(subset=["booked_at", "event_at"])
        .groupBy(
            "source_system", academic_year_label(col("event_at")).alias("academic_year")
        )
        .agg(
            count("*").alias("records"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
