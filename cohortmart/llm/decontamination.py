"""Detect benchmark contamination in training data using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it tolerates
substitutions there. Benchmark and training seeds are joined, and each hit is verified by comparing
its context word by word. A bounded-size Bloom filter drops most non-matching seeds before the join.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_or,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cohortmart.llm.batches import list_array, lengths_to_offsets, slices
from cohortmart.llm.hashing import hash_byte_strings, mix64
from cohortmart.llm.rows import (
    digest,
    evaluate_once,
    pack_row,
    unpack_row,
    to_utf8_bytes,
)
from cohortmart.operators.joins import lookup_join
from cohortmart.sources.scratch import materialize, materialize_with_metrics, temporary

# Sentinel for positions before the start or after the end of a text.
PADDING_WORD = 0
SLICE_BYTES = 2**18
# Cap the filter at 2 ** 22 8-byte words. Saturation only lets more false positives reach the join.
MAX_FILTER_ADDRESS_BITS = 22
FILTER_BIT_FIELDS = (0, 6, 12)

ASCII_SEPARATORS = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
# Each kana or Chinese character counts as a word; non-alphanumeric characters are separators.
IDEOGRAPH_OR_SEPARATOR = re.compile(r"[^\x00-\x7f](?:(?<=([぀-ヿ㐀-鿿]))|(?<!\w))")


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: `window` aligned words with at most `substitutions` mismatches.

    The masks must be lossless: for any placement of the substitutions, at least one must match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if not all(
            re.fullmatch("1([01]*1)?", m) and len(m) <= self.window for m in self.masks
        ):
            raise ValueError(
                "a mask has ones at both ends and is no longer than the window"
            )
        shifted = [
            int(m, 2) << i for m in self.masks for i in range(self.window - len(m) + 1)
        ]
        for mismatches in combinations(
            [1 << i for i in range(self.window)], self.substitutions
        ):
            if all(mask & sum(mismatches) for mask in shifted):
                raise ValueError("these masks would miss some overlaps")

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SpacedSeeds = SpacedSeeds(),
    text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag, matched item count (`n_items`) and largest overlap to each row.

    Words are alphanumeric runs, compared after NFKC normalization and case folding. An item shorter
    than the window must match exactly and in full. Items shorter than every mask are too short to
    indicate contamination and never match, nor does null or empty text on either side. Each row is
    evaluated on its text alone, regardless of ID, and an empty benchmark flags nothing. Input
    columns pass through unless replaced by an output column of the same name.

    Args:
        benchmark: DataFrame with `item_id` and `text`. Duplicate rows count as one item.

    Returns:
        `docs` with `contaminated`, `n_items` and `overlap`. `overlap` is null for clean rows.
        Otherwise it holds the `item_id` with the highest `share` of its words in overlaps (lowest
        ID on ties), and the row's `first_word` and `last_word` positions that overlap that item.
    """
    packed_docs = pack_row(docs, owner=digest(to_utf8_bytes(text_col)))
    overlaps = _find_overlaps(
        docs.select(to_utf8_bytes(text_col).alias("data")), benchmark, config
    )
    top_match = F.min(
        struct(-col("overlap.share"), isnull("overlap.item_id"), "overlap")
    )
    overlap_summary = overlaps.groupBy("owner").agg(
        F.count("*").alias("n_items"), top_match["overlap"].alias("overlap")
    )
    return unpack_row(
        lookup_join(
            packed_docs, materialize(overlap_summary), "owner", spread_by=["owner"]
        ),
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "overlap",
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    """Return one `overlap` per distinct text (keyed by its `owner` digest) and matching item."""
    item = struct("item_id", digest(to_utf8_bytes("text")).alias("version")).alias(
        "item"
    )
    item_seeds = _extract_seeds(
        benchmark.select(item, to_utf8_bytes("text").alias("data")).distinct(), config
    )
    item_seeds = item_seeds.toDF(
        "item", "seed", "item_at", "item_words", "item_context"
    )
    item_seeds, num_seeds = materialize_with_metrics(item_seeds, F.count("*"))
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, num_seeds)
    )

    with temporary(
        _extract_seeds(
            texts.select(digest("data").alias("owner"), "data"), config, bloom
        )
    ) as doc_seeds:
        hits = lookup_join(doc_seeds, item_seeds, "seed", "inner", spread_by=["owner"])
        verified = hits.select("*", inline(_verified_range(config)))
        pairs = verified.groupBy("owner", "item", "item_words").agg(
            collect_set(expr("struct(item_at + low AS a, item_at + high AS b)")).alias(
                "parts"
            ),
            F.min(col("at") + col("low")).alias("first_word"),
            F.max(col("at") + col("high")).alias("last_word"),
        )
        positions = flatten(
            transform("parts", lambda span: sequence(span["a"], span["b"]))
        )
        coverage = (size(array_distinct(positions)) / col("item_words")).alias("share")
        overlap = struct("item.item_id", coverage, "first_word", "last_word")
        overlaps = materialize(pairs.select("owner", overlap.alias("overlap")))
    bloom.destroy()
    return overlaps


def _verified_range(config: SpacedSeeds) -> Column:
    """Verify a seed hit and return at most one (`low`, `high`) word range, relative to the hit."""

    def compare_words(word: Column, item_word: Column) -> Column:
        is_padding = (word == PADDING_WORD) | (item_word == PADDING_WORD)
        return when(is_padding, ".").when(word == item_word, "=").otherwise("x")

    def make_range(low: Column, high: Column) -> Column:
        return array(struct(low.alias("low"), high.alias("high")))

    def verify_alignment(alignment: Column) -> Column:
        def count_matches(span: Column) -> Column:
            return length(span) - length(replace(span, lit("=")))

        def window_matches(start: Column) -> Column:
            span = substring(alignment, start + config.reach + 1, config.window)
            return ~span.contains(".") & (
                count_matches(span) >= config.window - config.substitutions
            )

        def merge_windows(starts: Column) -> Column:
            last = array_max(starts) + config.window - 1
            return when(size(starts) > 0, make_range(array_min(starts), last))

        item_len = col("item_words")
        pos = col("item_at")
        exact_match = when(
            count_matches(alignment) == item_len, make_range(-pos, item_len - pos - 1)
        )
        windows = F.filter(sequence(lit(-config.reach), lit(0)), window_matches)
        return when(item_len < config.window, exact_match).otherwise(
            evaluate_once(windows, merge_windows)
        )

    return evaluate_once(
        concat_ws("", zip_with("context", "item_context", compare_words)),
        verify_alignment,
    )


def split_words(data: bytes) -> list[bytes]:
    """Normalize UTF-8 text and split it into words for matching."""
    if not data.isascii():
        text = unicodedata.normalize("NFKC", data.decode(errors="replace")).casefold()
        data = IDEOGRAPH_OR_SEPARATOR.sub(r" \1 ", text).encode()
    return data.lower().translate(ASCII_SEPARATORS).split()


def _extract_seeds(
    texts: DataFrame, config: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Extract each `seed` and its context from (key, data) rows, with optional Bloom filtering."""
    padding = np.full(config.window, PADDING_WORD, np.uint64)
    context_offsets = np.arange(-config.reach, config.window)

    def compute_seeds(keys: pa.Array, data: pa.Array) -> Iterator[list]:
        hashed_texts = [
            hash_byte_strings(split_words(text)) for text in data.to_pylist()
        ]
        lengths = np.array([len(text) for text in hashed_texts], np.int64)
        hashes = np.concatenate(
            [padding, *(part for text in hashed_texts for part in (text, padding))]
        )
        starts = lengths_to_offsets(lengths + len(padding)) + len(padding)
        count = len(hashes) - len(padding)
        for mask in config.masks:
            factors = (
                mix64(
                    np.arange(len(mask), dtype=np.uint64)
                    + hash_byte_strings([mask.encode()])
                )
                | 1
            )
            seeds = sum(
                hashes[n : n + count] * factors[n]
                for n, m in enumerate(mask)
                if m == "1"
            )
            pos = (
                np.arange(count)
                if bloom is None
                else _probe_bloom_filter(seeds, bloom.value)
            )
            pos = pos[
                (hashes[pos] != PADDING_WORD)
                & (hashes[pos + len(mask) - 1] != PADDING_WORD)
            ]
            row = np.searchsorted(starts, pos, side="right") - 1
            context_hashes = hashes[pos[:, None] + context_offsets].view(np.int64)
            context = list_array(
                np.full(len(pos), len(context_offsets)), context_hashes.ravel()
            )
            candidate_seeds = seeds[pos].view(np.int64)
            yield [
                keys.take(row),
                candidate_seeds,
                pos - starts[row],
                lengths[row],
                context,
            ]

    def spaced_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, data in (batch.columns for batch in batches):
            for chunk in slices(data, SLICE_BYTES):
                for columns in compute_seeds(keys[chunk], data[chunk]):
                    yield pa.record_batch(
                        columns, [key.name, "seed", "at", "words", "context"]
                    )

    key = texts.schema[0]
    fields = "seed bigint, at bigint, words bigint, context array<bigint>"
    return texts.mapInArrow(
        spaced_seeds, f"{key.name} {key.dataType.simpleString()}, {fields}"
    )


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a Bloom filter where a seed's high bits select a word and its low bits set 3 bits."""
    address_bits = min(num_seeds.bit_length() + 2, MAX_FILTER_ADDRESS_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in FILTER_BIT_FIELDS
    )
    address = shiftrightunsigned("seed", 64 - address_bits)
    addresses, masks = (
        seeds.groupBy(address).agg(bit_or(expr(mask_sql))).toArrow().columns
    )
    words = np.zeros(2**address_bits, np.int64)
    words[addresses.to_numpy()] = masks.to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that pass the Bloom filter, including false positives."""
    probed_words = words.take((seeds >> (65 - len(words).bit_length())).view(np.int64))
    indices = np.flatnonzero(probed_words != 0)
    for shift in FILTER_BIT_FIELDS:
        indices = indices[
            probed_words[indices] >> (seeds[indices] >> shift & 63) & 1 == 1
        ]
    return indices
