"""Vectorised 64-bit hashing that is deterministic across processes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bijection to uint64 values. Each output bit depends on all input bits."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_byte_strings(byte_strings: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64)
