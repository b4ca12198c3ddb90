"""Member activation and re-enrolment prediction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lit,
    log1p,
    substring_index,
    zeroifnull,
)

from cohortmart.functions.numbers import sum_if
from cohortmart.functions.periods import timestamp_ntz_lit
from cohortmart.functions.terms import term_at, term_ordinal
from cohortmart.functions.text import blank_to_null, normalize_text, fill_null_label
from cohortmart.mart.members import get_enrolments
from cohortmart.models.logistic import predict_probability
from cohortmart.operators.picks import top_row
from cohortmart.reports import scope
from cohortmart.settings import Settings
from cohortmart.sources.scratch import materialize


def _enrolment_features() -> dict[str, Column]:
    """Return member and venture feature expressions for an enrolment row."""
    status = coalesce(
        blank_to_null("home_affiliation"), blank_to_null("affiliation_from_sso")
    )
    return {
        "leads_team": col("team_lead"),
        "stage": col("term_venture_stage"),
        "in_track": blank_to_null("team_vp_cohort").isNotNull(),
        "status": normalize_text(status),
        "mail_domain": fill_null_label(
            substring_index("preferred_email_norm", "@", -1), ""
        ),
    }


def _first_enrolment_features(roster: DataFrame, keys: list[str]) -> DataFrame:
    """Return the features of the earliest enrolment for each key."""
    columns = ["term_sort", "team_member_created", *_enrolment_features()]
    enrolments = (
        get_enrolments(roster)
        .withColumns(_enrolment_features())
        .select("contact_id", *columns)
    )
    return top_row(enrolments, keys, columns)


def predict_activation(
    roster: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return the activation label and predicted probability for this year's new members.

    Only members whose activation window has closed are scored. Features use only data available
    on the join date: the first enrolment and any prior activity. The model is trained on members
    whose window closed before this academic year began.
    """
    join_date = col("join_date")
    day = col("day")
    window_days = settings.window_days
    in_activation_window = scope.is_in_activation_window("first_at", window_days)
    history_filters = {
        "earlier_activity": day < join_date,
        "activity_just_before": day.between(
            date_sub(join_date, window_days), date_sub(join_date, 1)
        ),
    }
    member_features = materialize(
        _first_enrolment_features(roster, ["contact_id"])
        .withColumnRenamed("team_member_created", "join_date")
        .join(scope.aggregate_daily_activity(activity), "contact_id", "left")
        .groupBy("contact_id", join_date, *_enrolment_features())
        .agg(
            (count_if(in_activation_window) > 0).cast("int").alias("activated"),
            *[
                log1p(sum_if(condition, "records")).alias(name)
                for name, condition in history_filters.items()
            ],
        )
    )
    year_start = settings.year.start.date()
    train_df = member_features.filter(
        join_date < year_start - timedelta(days=window_days)
    )
    scoring_df = member_features.filter(
        (join_date >= year_start) & scope.has_matured(settings, window_days)
    )
    return predict_probability(
        scoring_df, train_df, "activated", [*_enrolment_features(), *history_filters]
    ).select("contact_id", "join_date", "activated", "probability")


def predict_member_return(
    roster: DataFrame, activity: DataFrame, settings: Settings
) -> DataFrame:
    """Return the Spring or Summer re-enrolment label and probability for this year's Fall members.

    Features for a term use only data available at the end of that term. The model is trained on
    terms whose next two terms had both been observed by the end of the Fall.
    """
    enrolments = _first_enrolment_features(roster, ["contact_id", "term_sort"])
    activity_by_term = scope.get_dated_member_activity(activity).groupBy(
        "contact_id", term_at(col("event_at")).alias("term_sort")
    )
    terms = enrolments.withColumn("enrolled", lit(1)).join(
        activity_by_term.count(), ["contact_id", "term_sort"], "full"
    )
    ordinal = col("ordinal")
    window = Window.partitionBy("contact_id").orderBy(ordinal)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    history_features = {
        "season": (col("term_sort") % 10).cast("string"),
        "earlier_terms": log1p(count("enrolled").over(preceding_window)),
        "silent": isnull("count"),
        "term_activity": log1p(zeroifnull("count")),
        "earlier_activity": log1p(zeroifnull(F.sum("count").over(preceding_window))),
    }
    returned = zeroifnull(F.max("enrolled").over(window.rangeBetween(1, 2)))
    member_terms = materialize(
        terms.withColumn("ordinal", term_ordinal(col("term_sort")))
        .withColumns(history_features | {"returned": returned})
        .filter(isnotnull("enrolled"))
    )
    fall_ordinal = term_ordinal(term_at(timestamp_ntz_lit(settings.year.start)))
    scoring_df = member_terms.filter(ordinal == fall_ordinal)
    train_df = member_terms.filter(ordinal + 2 <= fall_ordinal)
    return predict_probability(
        scoring_df, train_df, "returned", [*_enrolment_features(), *history_features]
    ).select("contact_id", "returned", "probability")
