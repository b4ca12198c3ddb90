"""Test the generic operators against brute-force implementations on skewed synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from cohortmart.operators import sieve
from cohortmart.operators.asof import join_as_of_day
from cohortmart.operators.frequent import find_frequent_values
from cohortmart.operators.intervals import summarize_overlaps
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.near_matches import one_edit_join
from cohortmart.operators.picks import least_row, top_row
from cohortmart.operators.running import with_rank, with_running_aggregate
from cohortmart.operators.sizing import is_broadcastable
from cohortmart.operators.spells import with_session_start
from cohortmart.operators.validation import check_constraints
from tests.support import (
    ts,
    multiset,
    configured,
    make_df,
    get_query_plan,
    collect_rows,
)

NO_AQE_CONFIG = {"spark.sql.adaptive.enabled": "false"}


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    keys = [("hot", 1)] * 60 + [(None, 1)] * 40 + [("absent", 1)] * 40
    keys += [(f"k{n}", n % 2) for n in range(40)]
    facts = make_df(spark, "a string, b int", keys).repartition(5)
    lookup_rows = [("hot", 1, -1), (None, 1, -2)] + [(f"k{n}", 1, n) for n in range(30)]
    lookup = make_df(spark, "a string, b int, value int", lookup_rows)
    joined = lookup_join(facts, lookup, ["a", "b"], how)
    expected = facts.join(lookup, ["a", "b"], how)
    assert joined.columns == expected.columns
    assert collect_rows(joined) == collect_rows(expected)


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("exact_copies", [False, True])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, large_plans, hot_key, exact_copies
):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    if exact_copies:
        facts = spark.range(90_000, numPartitions=64).select(key.alias("key"))
    else:
        facts = spark.range(90_000, numPartitions=1).withColumn("key", key)
    lookup = spark.range(90_000).groupBy(col("id").alias("key")).count()
    with configured(spark, NO_AQE_CONFIG | {"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(facts, lookup, "key").filter(zeroifnull("count") < 2)
        assert max_partition_size(joined) < 15_000


def test_hot_key_partitioning_is_deterministic_when_retry_reorders_rows(
    spark, large_plans
):
    facts = spark.range(3000, numPartitions=3).withColumn("key", lit(1))
    lookup = make_df(spark, "key int, value string", [(1, "found")])

    def get_partition_assignments(order):
        joined = lookup_join(facts.sortWithinPartitions(order), lookup, "key")
        return collect_rows(joined, "id", "value", spark_partition_id())

    with configured(spark, NO_AQE_CONFIG):
        ascending = get_partition_assignments(asc("id"))
        descending = get_partition_assignments(desc("id"))
    assert ascending == descending
    assert len({partition for *_, partition in ascending}) > 1


def test_lookup_join_matches_hot_keys_of_different_integer_types(spark, large_plans):
    facts = make_df(spark, "id int", [(1,)] * 50).repartition(8)
    lookup = make_df(spark, "id bigint, value string", [(1, "found")])
    assert collect_rows(lookup_join(facts, lookup, "id")) == multiset(
        [(1, "found")] * 50
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_fact_table_avoids_shuffling_large_lookup(spark, how):
    facts = make_df(spark, "id bigint", [(5,), (5,), (-1,), (None,)])
    lookup = spark.range(5_000_000).withColumn("double", col("id") * 2)
    joined = lookup_join(facts, lookup, "id", how)
    assert not is_broadcastable(lookup) and "SortMergeJoin" not in get_query_plan(
        joined
    )
    assert collect_rows(joined) == collect_rows(facts.join(lookup, "id", how))


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_is_broadcastable_ignores_filters_and_rejects_unknown_sizes(spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9).filter("id = 1"))
    assert not is_broadcastable(spark.sparkContext.emptyRDD().toDF("id int"))


def test_top_row_and_least_row_sort_nulls_last_and_return_whole_rows(spark):
    rows = [
        (1, None, "a"),
        (1, 2, None),
        (1, 2, "z"),
        (1, 3, "a"),
        (2, None, None),
        (None, 5, "n"),
    ]
    df = make_df(spark, "key int, first int, second string", rows)
    expected = multiset([(1, 2, "z"), (2, None, None), (None, 5, "n")])
    top_df = top_row(df, ["key"], ["first", "second"])
    least_df = df.groupBy("key").agg(least_row("first", "second").alias("row"))
    assert "Partial" in get_query_plan(top_df)
    assert (
        collect_rows(top_df)
        == collect_rows(least_df, "key", "row.first", "row.second")
        == expected
    )


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates(spark, either_plan, aggregate, combine):
    rng = random.Random(1)
    values = [rng.choice([None, rng.randint(-9, n)]) for n in range(200)]
    rows = [(rng.choice("aaaabc"), n, value) for n, value in enumerate(values)]
    df = make_df(spark, "key string, position int, value int", rows)

    def compute_expected(key, position):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        return combine(preceding) if preceding else None

    result = with_running_aggregate(
        df, aggregate, ["key"], ["position"], before=col("value")
    )
    assert collect_rows(result) == multiset(
        (*row, compute_expected(*row[:2])) for row in rows
    )


def test_ties_share_a_rank_and_leave_gaps(spark, either_plan):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice([0, rng.randrange(30)])) for _ in range(150)]
    ranked = with_rank(
        make_df(spark, "key string, score int", rows), "rank", "score", ["key"]
    )
    expected = [
        (k, s, 1 + sum(k == key and score > s for key, score in rows)) for k, s in rows
    ]
    assert collect_rows(ranked) == multiset(expected)


def test_as_of_join_returns_latest_change_including_null_values(spark, either_plan):
    times = [
        ts("2026-01-09 23:59"),
        ts("2026-01-10"),
        ts("2026-03-01"),
        ts("2026-03-01"),
        None,
    ]
    facts = [("a", time) for time in times] + [("b", times[2]), (None, times[2])]
    first = ("first", date(2026, 1, 10))
    second = (None, date(2026, 2, 1))
    changes = [("a", *first), ("a", *second), ("b", "undated", None), (None, *first)]
    joined = join_as_of_day(
        make_df(spark, "key string, time timestamp_ntz", facts),
        make_df(spark, "key string, value string, since date", changes),
        *("key", "time", "since"),
    )
    matches = [(None, None), first, second, second, *[(None, None)] * 3]
    assert collect_rows(joined) == multiset(
        fact + change for fact, change in zip(facts, matches)
    )


def test_session_continues_when_gap_equals_threshold(spark, either_plan):
    gaps = [
        timedelta(hours=5),
        timedelta(0),
        timedelta(days=2),
        timedelta(days=2, seconds=1),
    ]
    times = list(accumulate(gaps, initial=ts("2026-01-01 09:00")))
    rows = [("a", time) for time in times] + [
        ("b", times[3]),
        ("b", None),
        (None, times[0]),
    ]
    df = make_df(spark, "key string, time timestamp_ntz", rows)
    starts = [times[0]] * 4 + [times[4], times[3]]
    assert collect_rows(
        with_session_start(df, "start", "key", "time", gap_days=2)
    ) == multiset((*row, start) for row, start in zip(rows, starts))


def brute_force_overlaps(rows):
    intervals = {row for row in rows if None not in row and row[2] < row[3]}
    for group, item, start, end in intervals:
        overlaps = {
            i for g, i, s, e in intervals if g == group and s < end and start < e
        } - {item}
        if overlaps:
            yield item, group, start, end, len(overlaps), min(overlaps)


def run_overlap_summary(spark, rows):
    df = make_df(spark, "room int, booking int, opens int, closes int", rows)
    return summarize_overlaps(df, *df.columns)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(*[st.integers(0, n) for n in (1, 5, 25, 25)]), max_size=40))
def test_overlaps_of_arbitrary_intervals(spark, rows):
    assert collect_rows(run_overlap_summary(spark, rows)) == multiset(
        brute_force_overlaps(rows)
    )


def test_overlaps_with_many_versions_and_skewed_lengths(spark, either_plan):
    rng = random.Random(3)
    rows = [(None, 1, 0, 9), (0, None, 0, 9), (0, 1, None, 9)]
    for _ in range(600):
        start = rng.randrange(900)
        length = rng.choice([0, 1, 1, 2, 3, 10, 40, 700])
        booking = rng.choice([5, rng.randrange(90)])
        rows.append((rng.choice([0, 0, 1]), booking, start, start + length))
    assert collect_rows(run_overlap_summary(spark, rows)) == multiset(
        brute_force_overlaps(rows)
    )


def test_overlap_summary_does_not_enumerate_pairs(spark):
    count = 30_000
    overlapping_df = spark.range(count).selectExpr(
        "0 g", "id", "id s", f"id + {count} e"
    )
    result = summarize_overlaps(overlapping_df, "g", "id", "s", "e")
    other_count = count - 1
    assert collect_rows(result, "others", "least_other") == {
        (other_count, 0): other_count,
        (other_count, 1): 1,
    }


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_finds_all_single_edits(spark, left, right):
    input_dfs = make_df(spark, "l string", zip([*left, None])), make_df(
        spark, "r string", zip(right)
    )
    expected = [pair for pair in product(left, right) if one_edit_apart(*pair)]
    assert collect_rows(one_edit_join(*input_dfs, "l", "r")) == multiset(expected)


def test_one_edit_join_on_all_short_strings(spark, either_plan):
    texts = [
        "".join(letters) for n in range(6) for letters in product("ab🙂", repeat=n)
    ]
    assert_finds_all_single_edits(spark, texts, texts)


def test_one_edit_join_at_every_position_of_long_strings(spark, either_plan):
    rng = random.Random(4)
    originals = [
        "".join(rng.choices("abc.@", k=length)) for length in (7, 8, 9, 23, 41, 150)
    ]
    edits = [("", 1), ("x", 0), ("x", 1), ("xy", 1), ("", 2)]
    variants = {
        text[:i] + inserted + text[i + delete_count :]
        for text in originals
        for i in range(len(text) + 1)
        for inserted, delete_count in edits
    }
    assert_finds_all_single_edits(spark, sorted(variants), originals)


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = (
        ["hot"] * 330 + ["edge"] * 10 + ["under"] * 9 + [f"rare{n}" for n in range(651)]
    )
    df = make_df(spark, "value string", zip(values + [None] * 500))
    expected = [(value, n, 1000) for value, n in Counter(values).items() if n >= 10]
    assert collect_rows(find_frequent_values(df, "value", one_in=100)) == multiset(
        expected
    )


def test_constraint_check_reports_duplicate_keys_and_nulls(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, None), (None, "c")]
    df = make_df(spark, "id int, name string", rows)
    result = check_constraints(df, ["id"], ["name"])
    assert not result.passed()
    assert collect_rows(result.findings) == multiset(
        [(2, 2, 0), (3, 1, 1), (None, 1, 1)]
    )
    assert check_constraints(df.filter("id = 1"), ["id"], ["name"]).passed()


@pytest.mark.parametrize(("words", "most"), [(sieve.WORDS, 510), (64, 1000), (1, 5000)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df, key = spark.range(5000), xxhash64("id")
    bloom = sieve.BloomFilter(df.filter("id < 500").select(key))
    matched = collect_rows(bloom.passing(df, key))
    unmatched = collect_rows(bloom.others(df, key))
    assert matched + unmatched == collect_rows(df)
    assert multiset((n,) for n in range(500)) <= matched and len(matched) <= most
