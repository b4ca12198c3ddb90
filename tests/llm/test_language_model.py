"""Test word counts, the Bloom filter, and unigram and n-gram scores against in-memory counts."""

import random
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from cohortmart.llm import queries
from cohortmart.llm.bloom import build_shard, concat_shards
from cohortmart.llm.language_model import (
    NgramSettings,
    score_documents,
    sum_counts,
    train_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    split_lowercase_words,
    make_document_rows,
    generate_text,
)
from tests.support import configured

END_TOKEN = None
OUTPUT_COLUMNS = "n_tokens", "n_known", "base_score", "score"
TRAINING_ROWS = make_document_rows(
    [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, "long"),
        *(generate_text(40, n) for n in range(30)),
    ]
)
SCORING_ROWS = [
    *TRAINING_ROWS,
    (100, "Never SEEN before"),
    (101, generate_text(200, "new")),
]


def reference_tokenize(text):
    return [*split_lowercase_words(text), END_TOKEN]


def extract_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *reference_tokenize(text)]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


class ReferenceModel:
    """In-memory reference implementation of the scoring formulas, backed by exact n-gram counts."""

    def __init__(self, texts, order=1):
        self.order = order
        self.counts = Counter(
            ngram
            for text in texts
            for ngrams in extract_ngrams(text, order)
            for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + len(unigram_counts) + 1

    def base(self, text):
        counts = [self.counts[token,] for token in reference_tokenize(text)]
        score = sum(log10((count + 1) / self.total) for count in counts)
        return len(counts), sum(map(bool, counts)), pytest.approx(score, abs=1e-6)

    def quantised(self, ngram):
        return (
            self.counts[ngram]
            and (3 * 2 ** (self.counts[ngram].bit_length() - 1) - 1) / 2
        )

    def score(self, text):
        log_probability = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text, self.order):
            probability = (self.quantised(unigram) + 1) / self.total
            for ngram in higher_order_ngrams:
                if context_count := self.quantised(ngram[:-1]):
                    weight = 0.5 * context_count / (context_count + 50)
                    probability += weight * (
                        self.quantised(ngram) / context_count - probability
                    )
            log_probability += log10(probability)
        return log_probability


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(1).permutation(200_000).astype(np.uint32)
    counts = np.random.default_rng(2).zipf(2, 100_000)
    levels = (
        concat_shards([build_shard(keys[:100_000], counts, 10)]).probe(keys).astype(int)
    )
    errors = levels - [*(int(count).bit_length() for count in counts), *[0] * 100_000]
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


def test_broadcast_and_joined_counts_give_the_same_scores(spark, large_plans):
    settings = NgramSettings(order=3, bits_per_insertion=2000, shard_ngrams=5000)
    model = train_model(make_documents_df(spark, TRAINING_ROWS), settings)
    docs_df = make_documents_df(spark, SCORING_ROWS, *OUTPUT_COLUMNS)
    reference = ReferenceModel((text for _, text in TRAINING_ROWS), order=3)
    assert model.shards > 10 and model.words.tokens == reference.tokens
    for limits in [(model.size_bytes, 10**6), (model.size_bytes - 1, 4)]:
        rows = assert_input_columns_preserved(
            score_documents(docs_df, model, "text", *limits), docs_df, *OUTPUT_COLUMNS
        )
        assert len(rows) == len(SCORING_ROWS)
        assert [row[-4:-1] for row in rows] == [
            reference.base(row.text) for row in rows
        ]
        assert [row.score for row in rows] == pytest.approx(
            [reference.score(row.text) for row in rows]
        )


def test_non_broadcast_scoring_scores_each_row_once_when_duplicates_span_batches(spark):
    training_rows = [(n, generate_text(40, n)) for n in range(10)]
    settings = NgramSettings(bits_per_insertion=2000, shard_ngrams=100)
    model = train_model(make_documents_df(spark, training_rows), settings)
    reference = ReferenceModel((text for _, text in training_rows), order=2)
    scoring_rows = [*training_rows, (10, None), (11, "")] * 3
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        docs_df = make_documents_df(spark, scoring_rows).repartition(3)
        rows = score_documents(docs_df, model, max_broadcast_bytes=0).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(scoring_rows)
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(row.text) for row in rows]
    )
    assert (
        score_documents(
            make_documents_df(spark, []), model, max_broadcast_bytes=0
        ).collect()
        == []
    )


def test_shared_passage_counts_are_aggregated_across_shard_batches(spark):
    training_rows = [
        (n, f"{generate_text(n % 4, n)} {generate_text(20, 'common')}")
        for n in range(60)
    ]
    settings = NgramSettings(bits_per_insertion=2000, shard_ngrams=100)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model = train_model(make_documents_df(spark, training_rows), settings)
    reference = ReferenceModel((text for _, text in training_rows), order=2)
    rows = score_documents(make_documents_df(spark, training_rows), model).collect()
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(row.text) for row in rows]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**30])
def test_unigram_model_matches_reference(spark, max_broadcast_bytes):
    training_rows = [(n, generate_text(30, n)) for n in range(5)]
    docs_df = make_documents_df(spark, training_rows)
    reference = ReferenceModel(text for _, text in training_rows)
    model = train_model(docs_df, NgramSettings(order=1, bits_per_insertion=2000))
    rows = score_documents(
        docs_df, model, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(row.text) for row in rows]
    )


def test_sum_counts_uses_bounded_memory_for_hot_keys():
    partial_counts = (
        (np.arange(1000), np.full(1000, 2**31, np.uint32)) for _ in range(2000)
    )
    tracemalloc.start()
    try:
        keys, counts = sum_counts(partial_counts, waiting_entries=5000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert dict(zip(keys, counts)) == dict.fromkeys(range(1000), 2000 * 2**31)
    assert peak_bytes < 4 * 2**20


def test_word_order_is_learned_for_held_out_text(spark):
    rng = random.Random(1)

    def generate_ordered_words():
        return [
            f"w{n % 50}"
            for n in np.cumsum(rng.choices([1, 2], k=100)) + rng.randrange(50)
        ]

    training_df = make_documents_df(
        spark, [(n, " ".join(generate_ordered_words())) for n in range(200)]
    )
    words = generate_ordered_words()
    docs_df = make_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    scores = dict(
        score_documents(docs_df, train_model(training_df))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] > 100 * log10(1 / 6) and scores[2] < 100 * log10(1 / 50)


def test_handles_empty_training_and_scoring_data(spark):
    empty_df = make_documents_df(spark, [])
    model = train_model(empty_df)
    assert score_documents(make_documents_df(spark, [(1, "a b")]), model).first()[
        -4:
    ] == (3, 0, 0.0, 0.0)
    assert score_documents(empty_df, model).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        (text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids),
        order=2,
    )
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(sample_texts)
    ]
    for row in rows:
        text = sample_texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == reference.base(text)
        assert row.train_tokens == reference.tokens
        assert row.score == pytest.approx(reference.score(text), rel=0.03, abs=3)
