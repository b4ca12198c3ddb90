"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training data is counted and stored, so the filter grows with the corpus. A
filter within the size limit is broadcast to the executors. For a larger one, the lookups are
shuffled to the filter's shards instead. Both strategies produce the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, length

from cohortmart.llm.batches import (
    batches_of,
    map_texts,
    lengths_to_offsets,
    pack_numbers,
    group_sorted_batches,
    unpack_numbers,
)
from cohortmart.llm.bloom import (
    ShardedBloomFilter,
    build_shard,
    expected_count,
    concat_shards,
    get_shard_ids,
)
from cohortmart.llm.hashing import GOLDEN_RATIO_64, hash_byte_strings, mix64
from cohortmart.llm.rows import digest, pack_row, unpack_row, to_utf8_bytes
from cohortmart.llm.word_counts import (
    BATCH_BYTES,
    Tokens,
    WordCounts,
    add_one_scores,
    count_words,
    tokenize,
)
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.sizing import shuffle_partitions
from cohortmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    temporary,
)

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_BROADCAST_WORDS = 2**18
# If the shard count exceeds both this and the shuffle partition count, tasks build several shards.
FILTER_BUILD_TASKS = 1024
# Sentinel key for an n-gram that would extend into the previous text.
NO_NGRAM = 0
KEY = np.dtype("<u4")
COUNT = np.dtype("<u4")
LEVEL = np.dtype("u1")


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters and Bloom filter sizing for an n-gram model.

    A token's probability interpolates its n-gram's relative frequency with the next lower-order
    estimate, down to an add-one smoothed unigram. A context seen c times gets the weight
    `trust * c / (c + patience)`. The first token of a text uses the end token as its context.

    Attributes:
        bits_per_insertion: Sets the filter size. 10 gives a false positive rate of about 1 in 60.
        shard_ngrams: N-gram occurrences per shard, which bounds the memory of a counting task.
    """

    order: int = 2
    trust: float = 0.5
    patience: float = 50.0
    bits_per_insertion: int = 10
    shard_ngrams: int = 2**21

    def __post_init__(self):
        if self.order < 1 or not 0 <= self.trust < 1 or self.patience <= 0:
            raise ValueError(
                "order and patience must be positive, and trust from 0 to below 1"
            )


@dataclass(frozen=True)
class BloomModel:
    """A trained model: a materialized `table` of (`shard`, `bits`) rows and exact word counts."""

    table: DataFrame
    shards: int
    size_bytes: int
    words: WordCounts
    settings: NgramSettings


def train_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings(), text_col: str = "text"
) -> BloomModel:
    """Train a model by counting the words and n-grams of all rows, including duplicates.

    Each batch is pre-aggregated before the shuffle and emits one packed row per shard, so a
    frequent n-gram costs one entry per batch. Each shard merges its partial counts incrementally,
    so memory scales with its distinct n-grams rather than the number of batches. Null text is
    treated as empty, and empty input produces an empty model.
    """
    word_counts = count_words(docs, text_col)
    num_shards = word_counts.tokens * settings.order // settings.shard_ngrams + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, counts = _count_ngram_keys(batch["data"], settings.order)
            yield _pack_counts(
                keys[keys != NO_NGRAM], counts[keys != NO_NGRAM], num_shards
            )

    def build_filter_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in group_sorted_batches(batches, "shard"):
            keys, counts = sum_counts(
                map(_unpack_counts, shard_batches), settings.shard_ngrams
            )
            bits = build_shard(keys, counts, settings.bits_per_insertion)
            yield pa.record_batch({"shard": [shard_id], "bits": [bits]})

    counts_schema = "shard bigint, keys binary, counts binary"
    partial_counts = docs.select(to_utf8_bytes(text_col).alias("data")).mapInArrow(
        count_ngrams, counts_schema
    )
    num_partitions = min(num_shards, max(FILTER_BUILD_TASKS, shuffle_partitions(docs)))
    sorted_counts = partial_counts.repartition(
        num_partitions, "shard"
    ).sortWithinPartitions("shard")
    table = sorted_counts.mapInArrow(build_filter_shards, "shard bigint, bits binary")
    with batches_of(docs.sparkSession, BATCH_BYTES):
        table, size_bytes = materialize_with_metrics(table, F.sum(length("bits")))
    return BloomModel(table, num_shards, size_bytes or 0, word_counts, settings)


def sum_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]], waiting_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by 32-bit key and return the distinct keys with their totals.

    The buffer is merged whenever it has accumulated at least `waiting_entries` new entries.
    """

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        # Sorting keys packed with their indices is several times faster than argsort.
        indexed_keys = keys.astype(np.uint64) << 32 | np.arange(
            len(keys), dtype=np.uint64
        )
        indices, keys = (
            np.sort(indexed_keys).astype("<u8", copy=False).view(KEY).reshape(-1, 2).T
        )
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[starts], np.add.reduceat(counts[indices], starts, dtype=np.int64)

    buffer, num_pending = [], 0
    for keys, counts in partial_counts:
        if num_pending >= waiting_entries:
            buffer, num_pending = [merge_counts(buffer)], 0
        buffer.append((keys, counts))
        num_pending += len(keys)
    return merge_counts(buffer)


def score_documents(
    docs: DataFrame,
    model: BloomModel,
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `base_score` and `score` for each text, including its end token.

    `score` is the model's log10 probability, and `base_score` is the log10 probability under an
    add-one unigram model with exact counts. `n_known` counts the tokens seen in training. Null text
    is scored as empty, identical texts get the same score, and every row is returned. Other columns
    are preserved unless a result column overwrites them. The broadcast limits never affect results.
    """
    rows = pack_row(docs, owner=digest(to_utf8_bytes(text_col)))
    texts = rows.select("owner", to_utf8_bytes(col("row")[text_col]).alias("data"))
    unigram_scores = add_one_scores(texts, model.words, max_broadcast_words)
    can_broadcast = model.size_bytes <= max_broadcast_bytes
    with batches_of(docs.sparkSession, BATCH_BYTES):
        ngram_scores = (
            _score_with_broadcast if can_broadcast else _score_with_shuffle
        )(texts, model)
    scores = materialize(unigram_scores.join(ngram_scores, "owner"))
    release(unigram_scores, ngram_scores)
    return unpack_row(
        lookup_join(rows, scores, "owner", spread_by=["owner"]), *scores.columns[1:]
    )


def _score_with_broadcast(texts: DataFrame, model: BloomModel) -> DataFrame:
    add_one_total = model.words.add_one_total
    settings = model.settings
    bits_by_shard = dict(model.table.toLocalIterator())
    bloom_filter = concat_shards(
        [bits_by_shard.pop(shard_id, None) for shard_id in range(model.shards)]
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(tuple(bloom_filter))

    def score_texts(data: pa.Array) -> pa.Array:
        probe = ShardedBloomFilter(*broadcast_filter.value).probe
        return pa.array(
            _log_probabilities(tokenize(data), probe, add_one_total, settings)
        )

    scored = texts.select(
        "owner", map_texts(col("data"), score_texts, "double").alias("score")
    )
    scores = materialize(scored.dropDuplicates(["owner"]))
    broadcast_filter.destroy()
    return scores


def _score_with_shuffle(texts: DataFrame, model: BloomModel) -> DataFrame:
    """Score texts by shuffling each batch's distinct n-gram keys to the filter shards for lookup.

    The `lot` column identifies an input batch, so assigning it needs no shuffle. One task writes a
    batch's texts and lookup requests to the same table, so they stay consistent even if a retry
    changes the batch boundaries.

    A batch's sorted keys can be recomputed from its texts, so responses contain only frequency
    levels. Each shard's bits are sent as a row with a null `lot`, which sorts before the requests.
    """
    num_shards = model.shards
    add_one_total = model.words.add_one_total
    settings = model.settings

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            filter(len, batches), TaskContext.get().partitionId() << 32
        ):
            keys, _ = _count_ngram_keys(batch["data"], settings.order)
            shard_ids, lengths = np.unique(
                get_shard_ids(keys, num_shards), return_counts=True
            )
            batch_texts = pa.table({"owner": batch["owner"], "data": batch["data"]})
            requests = pa.table(
                {"shard": shard_ids, "keys": pack_numbers(lengths, keys.astype(KEY))}
            )
            combined = pa.concat_tables(
                [batch_texts, requests], promote_options="default"
            )
            yield from combined.append_column(
                "lot", pa.repeat(batch_id, len(combined))
            ).to_batches()

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in group_sorted_batches(batches, "shard"):
            shard_filter = concat_shards([None])
            for batch in shard_batches:
                if batch["lot"].null_count:
                    shard_filter = concat_shards([batch["keys"][0].as_py()])
                    batch = batch[1:]
                lengths, keys = unpack_numbers(batch["keys"], KEY)
                levels = pack_numbers(lengths, shard_filter.probe(keys))
                yield batch.select(["shard", "lot"]).append_column("data", levels)

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        _, levels = unpack_numbers(
            responses.sort_by("shard")["data"].combine_chunks(), LEVEL
        )

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            return levels[np.unique(keys, return_inverse=True)[1]]

        tokens = tokenize(batch["data"].combine_chunks())
        scores = _log_probabilities(tokens, lookup_levels, add_one_total, settings)
        return pa.table({"owner": batch["owner"], "score": scores})

    texts_and_requests = texts.mapInArrow(
        build_requests,
        "owner binary, data binary, shard bigint, keys binary, lot bigint",
    )
    response_schema = "shard bigint, lot bigint, data binary"
    with temporary(texts_and_requests) as staged:
        requests = staged.filter(isnotnull("shard")).select("shard", "lot", "keys")
        staged_texts = staged.filter(isnull("shard")).select("lot", "owner", "data")
        shard_inputs = requests.union(
            model.table.selectExpr("shard", "null", "bits")
        ).repartition("shard")
        responses = shard_inputs.sortWithinPartitions("shard", "lot").mapInArrow(
            probe_shards, response_schema
        )
        with temporary(responses) as staged_responses:
            cogrouped = staged_texts.groupBy("lot").cogroup(
                staged_responses.groupBy("lot")
            )
            scored = cogrouped.applyInArrow(score_batch, "owner binary, score double")
            return materialize(scored.dropDuplicates(["owner"]))


def _hash_words(tokens: Tokens) -> np.ndarray:
    return hash_byte_strings(tokens.words.to_numpy(zero_copy_only=False))


def _count_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of all n-grams up to `order`, with their counts."""
    tokens = tokenize(texts)
    return np.unique(
        _ngram_keys(tokens, _hash_words(tokens), order), return_counts=True
    )


def _ngram_keys(tokens: Tokens, word_keys: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix whose row k holds the key of the (k + 1)-gram ending at each token."""
    token_keys = word_keys[tokens.codes]
    positions = np.arange(len(token_keys)) - np.repeat(
        tokens.offsets[:-1], np.diff(tokens.offsets)
    )
    keys = [token_keys]
    for context_length in range(1, order):
        next_order_keys = mix64(np.roll(keys[-1], 1) * GOLDEN_RATIO_64 + token_keys)
        keys.append(
            np.where(positions >= context_length - 1, next_order_keys, NO_NGRAM)
        )
    return np.stack(keys)


def _log_probabilities(
    tokens: Tokens,
    probe: Callable[[np.ndarray], np.ndarray],
    add_one_total: int,
    settings: NgramSettings,
) -> np.ndarray:
    """Return each text's log10 probability. Calls `probe` once to get the keys' frequency levels."""
    word_keys = _hash_words(tokens)
    higher_order_keys = _ngram_keys(tokens, word_keys, settings.order)[1:]
    word_levels, ngram_levels = np.split(
        probe(np.append(word_keys, higher_order_keys)), [len(word_keys)]
    )
    levels = word_levels[tokens.codes]
    probability = (expected_count(levels) + 1) / add_one_total
    for keys, probed_levels in zip(
        higher_order_keys, ngram_levels.reshape(higher_order_keys.shape)
    ):
        context_levels = np.roll(levels, 1) * (keys != NO_NGRAM)
        # An n-gram cannot outnumber its prefix or suffix, so capping corrects most false positives.
        levels = np.minimum(probed_levels, np.minimum(context_levels, levels))
        context_counts = expected_count(context_levels)
        residual = expected_count(levels) - context_counts * probability
        probability += settings.trust * residual / (context_counts + settings.patience)
    return tokens.sum_by_text(np.log10(np.minimum(probability, 1)))


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack keys and counts into one row per shard.

    Most n-grams occur only once, so these singletons are placed last and their counts omitted.
    """
    shard_ids = get_shard_ids(keys, num_shards)
    is_repeated = counts > 1
    unique_shard_ids, starts, lengths = np.unique(
        shard_ids, return_index=True, return_counts=True
    )
    ordered_keys = keys.astype(KEY)[
        np.argsort(2 * shard_ids - is_repeated, kind="stable")
    ]
    stored_counts = pack_numbers(
        np.add.reduceat(is_repeated, starts), counts[is_repeated].astype(COUNT)
    )
    columns = unique_shard_ids, pack_numbers(lengths, ordered_keys), stored_counts
    return pa.record_batch(list(columns), ["shard", "keys", "counts"])


def _unpack_counts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    key_lengths, keys = unpack_numbers(rows["keys"], KEY)
    count_lengths, stored_counts = unpack_numbers(rows["counts"], COUNT)
    singleton_offsets = np.repeat(
        lengths_to_offsets(key_lengths - count_lengths)[:-1], count_lengths
    )
    counts = np.ones(len(keys), COUNT)
    counts[singleton_offsets + np.arange(len(stored_counts))] = stored_counts
    return keys, counts
