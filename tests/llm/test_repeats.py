"""Test suffix arrays against naive sorting, and passage removal against brute-force counting."""

import hashlib
import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmart.llm import queries
from cohortmart.llm.repeats import remove_repeats
from cohortmart.llm.suffix_array import common_prefix_lengths, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    make_document_rows,
    generate_text,
    reference_remove_repeats,
)
from tests.support import multiset

OUTPUT_COLUMNS = "spans", "kept_bytes", "kept_text"


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**64 - 1]), max_size=25), st.integers(1, 4))
def test_suffix_arrays_are_sorted(period, repeats):
    symbols = period * repeats + period[:3]
    suffix_array = build_suffix_array(np.array(symbols, np.uint64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    prefix_lengths = common_prefix_lengths(
        np.array(symbols, np.uint64), suffix_array, 5
    )
    for a, b, length in zip(suffix_array, suffix_array[1:], prefix_lengths[1:]):
        assert length == max(
            n for n in range(6) if symbols[a : a + n] == symbols[b : b + n]
        )


def assert_matches_reference(spark, rows, window, **options):
    docs_df = make_documents_df(spark, rows, *OUTPUT_COLUMNS)
    actual = assert_input_columns_preserved(
        remove_repeats(docs_df, window, **options), docs_df, *OUTPUT_COLUMNS
    )
    expected = []
    for (doc_id, text), (spans, retained_segments) in zip(
        rows, reference_remove_repeats([t for _, t in rows], window)
    ):
        decoded_text = text and "".join(
            segment.decode(errors="ignore") for segment in retained_segments
        )
        expected.append(
            (doc_id, tuple(spans), b"".join(retained_segments), decoded_text)
        )
    actual_tuples = ((r.doc_id, tuple(map(tuple, r.spans)), *r[-2:]) for r in actual)
    assert multiset(actual_tuples) == multiset(expected)


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    a, b, c, d = (random.Random(seed).randbytes(150).hex() for seed in "abcd")
    long_text = generate_text(15_000, "long")
    texts = [
        *(f"{n}{a[:199]}{n}" for n in "xy"),
        *(f"{n}{b[:200]}{n}" for n in "xy"),
        *(c[:150], c[150:], c),
        *(f"é{d}é", f"ũ{d}è"),
        *("z" * 200, "y" * 201, "-" * 70_000, "ab" * 150, ("q" * 90 + "r") * 9),
        f"{generate_text(60, 1)} between {generate_text(60, 1)}",
        *(long_text, long_text[20_000:40_000], generate_text(300, 2)),
    ]
    assert_matches_reference(spark, make_document_rows([*EDGE_CASE_TEXTS, *texts]), 200)


def test_removes_frequent_passage_when_skewed_routes_are_split(spark, large_plans):
    passage = generate_text(70, "licence")
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(40 - n, -n)}"
        for n in range(40)
    ]
    assert_matches_reference(spark, make_document_rows(texts), 200, route_segments=3)


@pytest.mark.parametrize(("window", "route_segments"), [(16, 4096), (51, 1)])
def test_matches_reference_on_low_entropy_texts(spark, window, route_segments):
    rng = random.Random(window)
    fragments = ["a" * (window // 16), "b", "ab" * (window // 16), "é"]
    texts = [
        "".join(rng.choices(fragments, [4, 4, 8, 1], k=rng.randrange(400)))
        for _ in range(60)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, route_segments=route_segments
    )


def test_preserves_unique_text_between_duplicate_passages(spark):
    """Use enough texts that, in a few, both copies of the passage span exactly one segment."""
    rng = random.Random(5)

    def generate_letters(count):
        return "".join(rng.choices(string.ascii_letters, k=count))

    texts = [
        generate_letters(16 + n % 3).join(generate_letters(20) for _ in range(3))
        for n in range(6000)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 16)


def test_handles_empty_corpus(spark):
    assert_matches_reference(spark, [], 200)


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    expected = []
    reference_results = reference_remove_repeats(sample_texts.values())
    for (doc_id, text), (spans, retained_segments) in zip(
        sample_texts.items(), reference_results
    ):
        removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(b"".join(retained_segments)).hexdigest()
        expected.append((doc_id, len(text.encode()), removed_bytes, len(spans), digest))
    assert multiset(queries.repeated_passages(spark, sample_dir).collect()) == multiset(
        expected
    )
