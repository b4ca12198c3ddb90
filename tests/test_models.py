"""Test models for holdout accuracy, temporal data leakage and edge-case handling."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from cohortmart.mart.identity import match_bookings_to_members
from cohortmart.mart.views import open_mart
from cohortmart.matching import queries as matching
from cohortmart.matching.names import link_unmatched_by_name
from cohortmart.models import bookings, members, queries, recommend
from cohortmart.models.segments import engagement_segments
from cohortmart.plain_sql import load_sql
from cohortmart.reports.engagement import USAGE_COUNT_COLUMNS
from cohortmart.settings import DEFAULT_SETTINGS
from cohortmart.sources.schemas import ACTIVITY, MEMBER_DIM
from cohortmart.sources.scratch import materialize
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    ts,
    multiset,
    make_df,
    plans_run,
    collect_rows,
    write_tables,
)

NEW_YEAR = ts("2026-01-01")
APRIL = ts("2026-04-01")
REQUEST_SCHEMA = (
    "unique_id string, start_local_from_slot timestamp_ntz, "
    "primary_vertical_from_expert_from_slot string, agenda string"
)

# (prediction query, name of the reference SQL for its rows and labels, minimum AUC)
PREDICTION_CASES = [
    (queries.predict_activation, "activation_outcomes", 0.62),
    (queries.predict_member_return, "return_outcomes", 0.58),
    (queries.predict_no_show, "no_show_outcomes", 0.65),
]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def mart(spark, data_root):
    mart = open_mart(spark, str(data_root / "sf0.01"), DEFAULT_SETTINGS)
    mart.members = materialize(mart.members)
    mart.activity = materialize(mart.activity)
    return mart


@pytest.fixture(params=["messy", "tiny", "empty"])
def odd_dir(request, tmp_path, example_dir):
    if request.param == "tiny":
        return example_dir
    return write_tables(
        tmp_path, generate_messy_tables(seed=8) if request.param == "messy" else {}
    )


def area_under_curve(labels, scores):
    ranks, positives = scores.rank(), labels.sum()
    u_statistic = ranks[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def collect_probabilities(predictions):
    return {row[0]: row.probability for row in predictions.collect()}


@pytest.mark.parametrize(("query", "outcomes", "accuracy"), PREDICTION_CASES)
def test_predictions_meet_minimum_holdout_auc(
    spark, large_dir, query, outcomes, accuracy
):
    result = query(spark, large_dir)
    assert_matches_sql(result.drop("probability"), large_dir, load_sql(outcomes))
    scored = result.toPandas().dropna()
    assert area_under_curve(scored.iloc[:, -2], scored.probability) >= accuracy


@pytest.mark.parametrize(("query", "outcomes"), [case[:2] for case in PREDICTION_CASES])
def test_predictions_cover_every_row_of_edge_case_tables(
    spark, odd_dir, query, outcomes
):
    result = query(spark, odd_dir)
    assert_matches_sql(result.drop("probability"), odd_dir, load_sql(outcomes))
    assert all(0 <= row.probability <= 1 for row in result.collect())


def test_activation_prediction_ignores_activity_after_join_date(mart):
    join_dates = mart.members.select(col("contact_id").alias("student_id"), "join_date")
    known_activity = mart.activity.join(join_dates, "student_id").where(
        "join_date < DATE '2025-09-01' OR event_at < join_date"
    )
    baseline, without_future = (
        collect_probabilities(
            members.predict_activation(mart.raw["roster"], activity, DEFAULT_SETTINGS)
        )
        for activity in (mart.activity, known_activity)
    )
    assert without_future == pytest.approx(baseline)


def test_return_prediction_ignores_data_after_fall_term(mart):
    roster = mart.raw["roster"]
    past_inputs = roster.where("lab_term NOT LIKE '2026%'"), mart.activity.where(
        "year(event_at) < 2026"
    )
    baseline = members.predict_member_return(roster, mart.activity, DEFAULT_SETTINGS)
    without_future = members.predict_member_return(*past_inputs, DEFAULT_SETTINGS)
    assert collect_probabilities(without_future) == pytest.approx(
        collect_probabilities(baseline)
    )


def test_no_show_prediction_has_no_target_leakage(mart):
    export = mart.raw["expert_raw"]
    baseline = collect_probabilities(bookings.predict_no_show(export, APRIL))
    leakage_columns = (
        "no_show_tracking",
        "feedback",
        "send_reminder_24h",
        "reminder_sent",
    )
    is_unscored = ~col("unique_id").isin(list(baseline))
    masked = export.withColumns(
        {name: when(is_unscored, col(name)) for name in leakage_columns}
    )
    assert collect_probabilities(
        bookings.predict_no_show(masked, APRIL)
    ) == pytest.approx(baseline)


def test_agenda_routing_meets_minimum_accuracy(spark, large_dir):
    routed = queries.route_agenda_to_vertical(spark, large_dir).toPandas().dropna()
    assert (routed.actual_vertical == routed.predicted_vertical).mean() >= 0.7


def test_routing_covers_every_holdout_agenda_in_edge_case_tables(spark, odd_dir):
    routed = queries.route_agenda_to_vertical(spark, odd_dir)
    assert_matches_sql(
        routed.drop("predicted_vertical"), odd_dir, load_sql("requested_verticals")
    )
    assert routed.where(isnull("predicted_vertical")).isEmpty()


@pytest.mark.parametrize(
    ("lessons", "expected"),
    [
        ([("Food", "bread"), ("Food", "soup"), ("Energy", "solar")], "Energy"),
        ([("Food", "bread")], "Food"),
        ([("Food", "?!")], "Food"),
        ([("", "solar")], None),
    ],
)
def test_routing_uses_full_agenda_text_and_trains_only_on_other_bookings(
    spark, lessons, expected
):
    rows = [(f"old{n}", NEW_YEAR, *sample) for n, sample in enumerate(lessons)]
    rows += [
        ("new", NEW_YEAR, "Leak", "solar"),
        ("new", APRIL, "Leak", "um " * 9000 + "SOLAR"),
    ]
    routed = bookings.route_agenda_to_vertical(
        make_df(spark, REQUEST_SCHEMA, rows), APRIL
    )
    assert routed.collect() == [("new", "Leak", expected)]


def test_routing_uses_rare_tokens_in_large_vocabulary(spark):
    filler = " ".join(f"w{n}" for n in range(80_000))
    rows = [
        ("1", NEW_YEAR, "Food", f"{filler} bread"),
        ("3", APRIL, "Food", "w1 bread"),
    ]
    rows += [
        ("2", NEW_YEAR, "Energy", f"{filler} solar"),
        ("4", APRIL, "Energy", "w1 solar"),
    ]
    routed = bookings.route_agenda_to_vertical(
        make_df(spark, REQUEST_SCHEMA, rows), APRIL
    )
    assert collect_rows(routed) == multiset(
        [("3", "Food", "Food"), ("4", "Energy", "Energy")]
    )


def test_segments_have_low_variance_and_are_ordered_by_usage(spark, large_dir):
    result = queries.engagement_segments(spark, large_dir).toPandas()
    points = np.log1p(result[list(USAGE_COUNT_COLUMNS)].to_numpy())
    segments = result.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[segments]) ** 2).sum() <= 0.27 * total_sum_of_squares
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_equal_usage_shares_a_segment_and_no_segment_is_empty(spark, distinct):
    usage = [0] * 200 * bool(distinct) + list(range(distinct)) * 2
    schema = "contact_id int, " + ", ".join(
        f"{name} bigint" for name in USAGE_COUNT_COLUMNS
    )
    engagement = make_df(
        spark, schema, [(n, count, 0, 0, 0) for n, count in enumerate(usage)]
    )
    pairs = collect_rows(engagement_segments(engagement), "booking_count", "segment")
    assert (pairs.total(), len(pairs)) == (len(usage), distinct)
    assert {segment for _, segment in pairs} == set(range(min(distinct, 5)))


def experts_by_member(mart):
    """Return each member's booked experts, split into before and on or after NEW_YEAR."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    linked = match_bookings_to_members(
        mart.expert_bookings, mart.owners, "expert", "starting_at"
    )
    for member, expert, time in linked.collect():
        if expert is not None and time:
            (history if time < NEW_YEAR else holdout)[member].add(expert)
    return history, holdout


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    history, holdout = experts_by_member(open_mart(spark, large_dir, DEFAULT_SETTINGS))
    popularity = Counter(expert for experts in history.values() for expert in experts)
    ranking = sorted(popularity, key=lambda expert: (-popularity[expert], expert))
    recommendations = defaultdict(set)
    for member, _, expert in queries.recommend_experts(spark, large_dir).collect():
        recommendations[member].add(expert)

    hits = sum(bool(recommendations[member] & holdout[member]) for member in history)
    baseline = {
        m: [e for e in ranking if e not in seen][:5] for m, seen in history.items()
    }
    assert hits > 1.5 * sum(
        bool(holdout[member].intersection(baseline[member])) for member in history
    )


def test_recommendations_match_brute_force_scoring(spark, odd_dir, either_plan):
    mart = open_mart(spark, odd_dir, DEFAULT_SETTINGS)
    history, _ = experts_by_member(mart)
    popularity = Counter(expert for experts in history.values() for expert in experts)
    vertical = {expert: f"v{int(expert[-1]) % 3}" for expert in popularity}
    labelled = mart.expert_bookings.withColumn(
        "expert_vertical", expr("'V' || int(right(expert, 1)) % 3")
    )
    roster = mart.raw["roster"].withColumn("primary_industry", lit("V1"))

    def score(member, expert):
        vertical_experts = [
            other for other in popularity if vertical[other] == vertical[expert]
        ]
        weight = len(history[member].intersection(vertical_experts))
        weight += recommend.INDUSTRY_WEIGHT * (vertical[expert] == "v1")
        vertical_share = popularity[expert] / sum(
            popularity[other] for other in vertical_experts
        )
        overall_share = popularity[expert] / popularity.total()
        return weight * vertical_share + recommend.ALL_EXPERTS_WEIGHT * overall_share

    expected = []
    for member, seen in history.items():
        ranked = sorted(
            (-score(member, expert), expert) for expert in popularity.keys() - seen
        )
        expected += [
            (member, rank, expert) for rank, (_, expert) in enumerate(ranked[:2], 1)
        ]
    result = recommend.recommend_experts(labelled, roster, mart.owners, NEW_YEAR, n=2)
    assert collect_rows(result) == multiset(expected)


def test_name_matching_recovers_held_out_former_email_matches(spark, large_dir):
    suggested = matching.link_unmatched_by_name(spark, large_dir)
    links = dict(suggested.select("event_key", "contact_id").collect())
    ground_truth = matching.former_email_matches(spark, large_dir).select(
        "event_key", "contact_id"
    )
    is_correct = [
        links[key] == member for key, member in ground_truth.collect() if key in links
    ]
    assert len(links) == suggested.count()
    assert len(is_correct) >= 0.85 * ground_truth.count()
    assert np.mean(is_correct) >= 0.97


def test_name_matching_has_low_false_positive_rate_for_non_members(mart):
    is_removed = xxhash64("contact_id") % 5 == 0
    removed_ids = [row.contact_id for row in mart.members.where(is_removed).collect()]
    non_member_facts = mart.activity.where(col("student_id").isin(removed_ids))
    masked_id = when(~col("student_id").isin(removed_ids), col("student_id"))
    links = link_unmatched_by_name(
        mart.members.where(~is_removed),
        mart.activity.withColumn("student_id", masked_id),
    )
    assert (
        links.join(non_member_facts, "event_key").count()
        <= 0.05 * non_member_facts.count()
    )


def test_name_matching_combines_two_ambiguous_features_to_identify_member(spark, mart):
    # Four synthetic members share a name and four share an email token; only one has both.
    people = [("Quin Zarro", "zq48151@a.test")]
    people += [("Quin Zarro", f"other{n}@a.test") for n in range(3)]
    people += [(f"Someone {letter}", f"zq48151.{letter}@a.test") for letter in "xyz"]
    terms = {"first_term": "2026 Spring", "last_term": "2026 Spring"}
    new_members = [
        {"contact_id": f"added{n}", "full_name": name, "preferred_email_norm": email}
        | terms
        for n, (name, email) in enumerate(people)
    ]
    event = {
        "booker_name": "Quin Zarro",
        "booker_email_norm": "zq48151@b.test",
        "event_at": APRIL,
    }
    links = link_unmatched_by_name(
        mart.members.unionByName(make_df(spark, MEMBER_DIM, new_members)),
        mart.activity.unionByName(
            make_df(spark, ACTIVITY, [event | {"event_key": "added"}])
        ),
    )
    assert collect_rows(links.where("event_key = 'added'"), "contact_id") == {
        ("added0",): 1
    }


def test_name_matching_handles_edge_case_tables(spark, odd_dir):
    activity = open_mart(spark, odd_dir, DEFAULT_SETTINGS).activity
    unlinked = {row.event_key for row in activity.where(isnull("student_id")).collect()}
    for row in matching.link_unmatched_by_name(spark, odd_dir).collect():
        assert row.event_key in unlinked and 0.5 <= row.confidence <= 1


def test_match_features_are_shuffled_without_names_or_emails(mart, large_plans):
    with plans_run() as plans:
        link_unmatched_by_name(mart.members, mart.activity)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    feature_inputs = [columns for columns in shuffle_inputs if "clue#" in columns]
    assert feature_inputs
    assert not re.search(
        r"(name|email|student_id|contact_id)#", "".join(feature_inputs)
    )
