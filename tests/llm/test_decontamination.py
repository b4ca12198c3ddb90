"""Test benchmark contamination detection against brute-force alignment, using synthetic items."""

import random

import pyarrow.parquet as pq
import pytest

from cohortmart.llm import queries
from cohortmart.llm.decontamination import SpacedSeeds, flag_contaminated, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import multiset, make_df

OUTPUT_COLUMNS = "contaminated", "n_items", "overlap"
BENCHMARK_WORDS = [f"word{n}" for n in range(30)]


def flag(spark, rows, items):
    docs_df = make_documents_df(spark, rows, *OUTPUT_COLUMNS)
    result_df = flag_contaminated(
        docs_df, make_df(spark, "item_id bigint, text string", items)
    )
    return assert_input_columns_preserved(result_df, docs_df, *OUTPUT_COLUMNS)


def replace_words(words, *positions):
    return " ".join("other" if n in positions else word for n, word in enumerate(words))


def test_split_words_normalizes_case_punctuation_and_compatibility_forms():
    text = "“Straße”, ﬁn_DE—ÉTÉ 中文x2 \xa0"
    assert (
        b" ".join(split_words(text.encode())).decode() == "strasse fin de été 中 文 x2"
    )


def test_overlaps_match_hand_computed_values(spark):
    short_item = "eight little words make up this whole item"
    long_text = generate_text(60_000, "long")
    items = [
        *[(1, replace_words(BENCHMARK_WORDS))] * 2,
        (2, short_item),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    items += [
        (None, generate_text(20, "twin")),
        (7, generate_text(20, "twin")),
        (6, generate_text(20, "twin")),
    ]
    cases = dict.fromkeys(EDGE_CASE_TEXTS) | {
        replace_words(BENCHMARK_WORDS[:12]): None,
        replace_words(BENCHMARK_WORDS[12:24]): None,
        replace_words(BENCHMARK_WORDS[5:18], 2, 6, 10): None,
        replace_words(short_item.split(), 7): None,
        "too short": None,
        replace_words(BENCHMARK_WORDS[5:18], 4, 8): (1, (1, 13 / 30, 0, 12)),
        " | ".join(BENCHMARK_WORDS).upper(): (1, (1, 1.0, 0, 29)),
        f"So: {short_item}! {replace_words(BENCHMARK_WORDS[:15])}": (2, (2, 1.0, 1, 8)),
        f"{long_text} {replace_words(BENCHMARK_WORDS, 3, 9, 16, 22)}": (
            1,
            (1, 1.0, 60_000, 60_029),
        ),
        generate_text(20, "twin"): (3, (6, 1.0, 0, 19)),
    }
    rows = make_document_rows(list(cases))
    expected = [
        (doc_id, bool(cases.get(text)), *(cases.get(text) or (0, None)))
        for doc_id, text in rows
    ]
    assert multiset((r.doc_id, *r[-3:]) for r in flag(spark, rows, items)) == multiset(
        expected
    )


def has_ngram_overlap(doc_words, item_words):
    starts = (
        (a, b) for a in range(len(doc_words) - 12) for b in range(len(item_words) - 12)
    )
    return any(
        sum(doc_words[a + n] != item_words[b + n] for n in range(13)) <= 2
        for a, b in starts
    )


def test_spaced_seeds_match_brute_force_alignment(spark, large_plans):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(13, 24)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randrange(70)) for _ in range(150)]
    expected = [sum(has_ngram_overlap(text, item) for item in items) for text in texts]
    assert 20 < sum(map(bool, expected)) < 130
    actual = flag(
        spark,
        *(list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)),
    )
    assert multiset((row.doc_id, row.n_items) for row in actual) == multiset(
        enumerate(expected)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert not flag(spark, [], [(1, replace_words(BENCHMARK_WORDS))])
    assert [
        row.contaminated
        for row in flag(spark, [(1, replace_words(BENCHMARK_WORDS))], [])
    ] == [False]


def test_report_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize_text(text):
        return b" ".join(split_words(text.encode()))

    items = list(
        map(
            normalize_text,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = [
        (doc_id, any(map(normalize_text(text).count, items)))
        for doc_id, text in sample_texts.items()
    ]
    assert any(flagged for _, flagged in expected)
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    assert multiset(row[:2] for row in actual) == multiset(expected)
