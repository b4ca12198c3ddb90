"""A log-frequency Bloom filter (Talbot and Osborne, 2007) over unsigned 64-bit keys.

A count c is quantised to the level 1 + floor(log2 c), and the key is inserted once for each level
up to that. A lookup probes successive levels until one misses. It never underestimates the level,
and the probability of overestimating by j levels decays geometrically in j.

The filter is sharded: a key's high 32 bits select the shard, and its low 32 bits are inserted there.
All bits of an insertion fall in one 64-bit word, so a probe costs one memory access.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from cohortmart.llm.batches import lengths_to_offsets
from cohortmart.llm.hashing import mix64

BITS_PER_PATTERN = 5
# Keys are probed in batches of this size so they stay in the CPU cache across levels.
KEY_BATCH_SIZE = 2**14


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each key. Shards are range-partitioned in key order."""
    return _scale_to_range(keys.astype(np.uint64, copy=False), num_shards)


def build_shard(keys: np.ndarray, counts: np.ndarray, bits_per_insertion: int) -> bytes:
    """Size and build a shard from the low 32 bits of distinct keys and their positive counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_insertion // 64 + 1, "<u8"
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_bits(keys, level, len(words)))
    return words.tobytes()


class ShardedBloomFilter(NamedTuple):
    """A Bloom filter with all shards concatenated in `words` and their offsets in `bounds`."""

    words: np.ndarray
    bounds: np.ndarray

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Estimate the level of each key using repeated membership probes."""
        starts = range(0, len(keys) or 1, KEY_BATCH_SIZE)
        return np.concatenate(
            [self._levels(keys[n : n + KEY_BATCH_SIZE]) for n in starts]
        )

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = get_shard_ids(keys, len(self.bounds) - 1)
        keys = keys.astype(np.uint32)
        offsets = self.bounds[shard_ids]
        shard_sizes = (self.bounds[shard_ids + 1] - offsets).astype(np.uint64)
        levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        for level in count(1):
            word_idx, mask = _locate_bits(keys[active], level, shard_sizes[active])
            active = active.compress(
                self.words.take(offsets[active] + word_idx) & mask == mask
            )
            if not active.size or level > 64:
                return levels
            levels[active] = level


def concat_shards(shards: Sequence[bytes | None]) -> ShardedBloomFilter:
    """Concatenate shards in order into one filter, treating missing shards as empty."""
    buffers = [shard or bytes(8) for shard in shards]
    return ShardedBloomFilter(
        np.frombuffer(b"".join(buffers), "<u8"),
        lengths_to_offsets([len(s) // 8 for s in buffers]),
    )


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range for each quantisation level."""
    return np.concatenate([[0], (3 * 2.0 ** np.arange(64) - 1) / 2])[levels]


def _locate_bits(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.astype(np.uint64) | np.uint64(level << 32))
    mask = np.zeros(len(keys), np.uint64)
    for i in range(BITS_PER_PATTERN):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return _scale_to_range(hashes, num_words), mask


def _scale_to_range(hashes: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Map the high 32 bits of each hash to [0, limit), preserving order."""
    return ((hashes >> 32) * limit >> 32).view(np.int64)
