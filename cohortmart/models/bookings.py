"""No-show prediction and vertical classification for expert bookings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    mode,
    regexp_extract_all,
    row_number,
    size,
    struct,
)

from cohortmart.functions.periods import hours_between, timestamp_ntz_lit
from cohortmart.functions.text import blank_to_null, normalize_text
from cohortmart.mart.experts import START, no_show_outcome
from cohortmart.models.logistic import predict_probability
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_needed,
)


def predict_no_show(expert_raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the no-show probability of each booking that starts at or after `cutoff`.

    The model is trained on earlier bookings with a recorded outcome. Features come from each
    booking's latest version and use only booking-time data, not reminders or feedback.
    """
    lead_days = hours_between(col("created"), col(START)) / 24
    features = {
        "lead": log1p(greatest(lead_days, lit(0))),
        "lead_unknown": lead_days.isNull(),
        "location": normalize_text("location_from_slot"),
        "status": normalize_text("student_status"),
        "sent_materials": blank_to_null("pitch_deck_or_other_materials").isNotNull(),
    }
    bookings = materialize(
        expert_raw.filter(isnotnull("unique_id"))
        .withColumns(features | {"starting_at": col(START)})
        .groupBy("unique_id")
        .agg(
            F.max(struct("starting_at", *features)).alias("latest"),
            no_show_outcome().alias("no_show"),
        )
        .select("unique_id", "no_show", "latest.*")
    )
    is_before_cutoff = col("starting_at") < timestamp_ntz_lit(cutoff)
    train_df = bookings.filter(is_before_cutoff & isnotnull("no_show"))
    return predict_probability(
        bookings.filter(~is_before_cutoff), train_df, "no_show", [*features]
    ).select("unique_id", "starting_at", "no_show", "probability")


def route_agenda_to_vertical(expert_raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the vertical of each booking that has an agenda and starts at or after `cutoff`.

    A Naive Bayes model is trained on the agendas and verticals of all other bookings. Words are
    deduplicated per agenda so that very long agendas do not dominate. An agenda with no words in
    the vocabulary falls back to the most common vertical.
    """
    words = array_distinct(
        regexp_extract_all(lower("agenda"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    requests = (
        expert_raw.dropna(subset=["unique_id", START])
        .filter(col("agenda") != "")
        .withColumn("vertical", blank_to_null("primary_vertical_from_expert_from_slot"))
    )
    scoring_df = materialize_if_needed(
        requests.filter(col(START) >= timestamp_ntz_lit(cutoff))
        .groupBy("unique_id")
        .agg(
            F.min("vertical").alias("actual_vertical"),
            F.max(struct(START, "agenda"))["agenda"].alias("agenda"),
        )
    )
    labelled = requests.select("unique_id", "vertical", "agenda").dropna()
    train_requests = lookup_join(
        labelled, scoring_df.select("unique_id"), "unique_id", "left_anti"
    )
    train_df = materialize(train_requests.select("vertical", words.alias("words")))

    (default_vertical,) = train_df.agg(mode("vertical", deterministic=True)).first()
    predictions = _predict_verticals(
        scoring_df.select("unique_id", words.alias("words")), train_df
    )
    predicted_vertical = coalesce("vertical", lit(default_vertical)).alias(
        "predicted_vertical"
    )
    routed = scoring_df.join(predictions, "unique_id", "left")
    return routed.select("unique_id", "actual_vertical", predicted_vertical)


def _predict_verticals(agendas: DataFrame, train_df: DataFrame) -> DataFrame:
    """Classify agendas using Naive Bayes with Laplace (add-one) smoothing.

    Only verticals that share a word with the agenda are considered. The model is a table of counts
    by word and vertical that is joined to the agendas, so the vocabulary size is not limited.
    """
    exploded_word = explode("words").alias("word")
    word_counts = (
        train_df.select("vertical", exploded_word).groupBy("word", "vertical").count()
    )
    # Flag one row per word so that distinct words can be counted with a plain sum.
    is_first_for_word = (
        row_number().over(Window.partitionBy("word").orderBy("vertical")) == 1
    )
    word_counts = word_counts.withColumn("marked", is_first_for_word)
    word_counts, vocab_size = materialize_with_metrics(word_counts, count_if("marked"))
    vertical_stats = train_df.groupBy("vertical").agg(
        log(count("*")).alias("prior"),
        log(F.sum(size("words")) + vocab_size).alias("cost_per_word"),
    )
    evidence = (
        lookup_join(
            agendas.select("unique_id", exploded_word), word_counts, "word", "inner"
        )
        .groupBy("unique_id", "vertical")
        .agg(
            F.sum(log1p("count")).alias("evidence"), count_if("marked").alias("marked")
        )
        .withColumn(
            "known_words", F.sum("marked").over(Window.partitionBy("unique_id"))
        )
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(expr("prior + evidence - known_words * cost_per_word"), 6)
    candidates = lookup_join(
        evidence, materialize_if_needed(vertical_stats), "vertical", "inner"
    )
    return top_row(candidates, ["unique_id"], [score.desc(), "vertical"])
