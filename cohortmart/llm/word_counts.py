"""Exact corpus word counts and unigram scores with add-one (Laplace) smoothing.

Text is split on ASCII whitespace, and ASCII letters are lowercased. Every text, including a null or
empty one, ends with an end-of-text token, represented by the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, length, lit, log10

from cohortmart.llm.batches import batches_of, list_array
from cohortmart.llm.rows import to_utf8_bytes
from cohortmart.operators.joins import lookup_join
from cohortmart.sources.scratch import materialize, materialize_with_metrics, temporary

BATCH_BYTES = 4 * 2**20
# Each task pre-aggregates counts across batches and flushes at this many distinct words.
WORDS_PER_TASK = 400_000
# Longer words always go through the join, which bounds the broadcast in bytes as well as rows.
MAX_BROADCAST_WORD_BYTES = 64


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: `codes` index into `words`, and `offsets` mark text boundaries."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize binary texts, appending a space to each to produce the empty end-of-text token."""
    trimmed = pc.ascii_rtrim_whitespace(
        pc.ascii_lower(texts.cast(pa.string(), safe=False))
    )
    padded = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    token_lists = pc.ascii_split_whitespace(padded)
    dict_array = token_lists.flatten().dictionary_encode()
    words = dict_array.dictionary.cast(pa.binary())
    return Tokens(words, dict_array.indices.to_numpy(), token_lists.offsets.to_numpy())


@dataclass(frozen=True)
class WordCounts:
    """A materialized `table` of `word` and `count`, with the token total and vocabulary size."""

    table: DataFrame
    tokens: int
    distinct: int

    @property
    def add_one_total(self) -> int:
        """The add-one smoothing denominator, including one extra entry for unknown words."""
        return self.tokens + self.distinct + 1


def count_words(docs: DataFrame, text_col: str = "text") -> WordCounts:
    """Count tokens across all rows, including duplicates. Empty input yields zero tokens."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for tokens in (tokenize(batch["data"]) for batch in batches):
            buffer.append(
                pa.record_batch(
                    {"word": tokens.words, "count": np.bincount(tokens.codes)}
                )
            )
            by_word = pa.Table.from_batches(buffer).group_by("word", use_threads=False)
            merged = by_word.aggregate([("count", "sum")]).rename_columns(
                ["word", "count"]
            )
            buffer = merged.to_batches()
            if len(merged) >= WORDS_PER_TASK:
                yield from buffer
                buffer = []
        yield from buffer

    texts = docs.select(to_utf8_bytes(text_col).alias("data"))
    partial_counts = texts.mapInArrow(count_batches, "word binary, count bigint")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    with batches_of(docs.sparkSession, BATCH_BYTES):
        counts, num_tokens, vocab_size = materialize_with_metrics(
            counts, F.sum("count"), count("*")
        )
    return WordCounts(counts, num_tokens or 0, vocab_size)


def add_one_scores(
    texts: DataFrame, counts: WordCounts, max_broadcast_words: int
) -> DataFrame:
    """Score `data` and materialize `n_tokens`, `n_known` and `base_score` per distinct `owner`.

    Up to `max_broadcast_words` of the most frequent words are broadcast, which keeps hot keys out
    of the join between the remaining tokens and the counts table. The limit affects performance
    only, never the result.
    """
    spark = texts.sparkSession
    broadcast_counts = spark.sparkContext.broadcast(
        _get_most_frequent_words(counts, max_broadcast_words)
    )

    def score_common_words(data: pa.Array) -> pa.Array:
        tokens, (words, frequencies) = tokenize(data), broadcast_counts.value.columns
        word_counts = (
            frequencies.take(pc.index_in(tokens.words, words)).fill_null(0).to_numpy()
        )
        is_rare = (word_counts == 0)[tokens.codes]
        rare_words = list_array(
            tokens.sum_by_text(is_rare), tokens.words.take(tokens.codes[is_rare])
        )
        lengths = np.diff(tokens.offsets).astype(np.int64)
        log_sums = tokens.sum_by_text(np.log10(word_counts + 1)[tokens.codes])
        return pa.StructArray.from_arrays(
            [lengths, log_sums, rare_words], ["n", "logs", "rare"]
        )

    score_udf = arrow_udf(
        score_common_words, "n bigint, logs double, rare array<binary>"
    )
    partial_scores = texts.select("owner", score_udf("data").alias("part")).select(
        "owner", "part.*"
    )
    with batches_of(spark, BATCH_BYTES), temporary(
        partial_scores.dropDuplicates(["owner"])
    ) as deduped:
        broadcast_counts.destroy()
        rare_tokens = deduped.select("owner", explode("rare").alias("word"))
        rare_tokens = lookup_join(rare_tokens, counts.table, "word", "inner")
        terms = deduped.selectExpr(
            "owner", "n", "n - size(rare) AS known", "logs"
        ).union(rare_tokens.selectExpr("owner", "0", "1", "log10(count + 1)"))
        score = F.sum("logs") - F.sum("n") * log10(lit(counts.add_one_total))
        count_aggs = F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known")
        return materialize(
            terms.groupBy("owner").agg(*count_aggs, score.alias("base_score"))
        )


def _get_most_frequent_words(counts: WordCounts, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent words, excluding any too long to broadcast.

    Words must exceed the lowest count threshold that satisfies the limit. N tokens have fewer than
    sqrt(2 N) distinct counts, so the histogram is small enough to collect to the driver.
    """
    histogram = counts.table.groupBy("count").agg(count("*").alias("words")).toArrow()
    frequencies, num_words = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    threshold = frequencies[np.cumsum(num_words) > limit].max(initial=0)
    is_eligible = (col("count") > int(threshold)) & (
        length("word") <= MAX_BROADCAST_WORD_BYTES
    )
    return counts.table.filter(is_eligible).toArrow().combine_chunks()
