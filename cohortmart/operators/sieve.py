"""A Bloom filter for separating out rows with no possible key match before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

from cohortmart.sources.scratch import materialize

# Maximum number of 64-bit words (rows) to broadcast. Gives 4% false positives at four million keys.
WORDS = 2**19


class BloomFilter:
    """A Bloom filter over a single-column table of 64-bit key hashes, stored as a bounded table.

    There are no false negatives, and the false positive rate grows with the number of keys. Rows
    with the same key always get the same result, so the filter affects how much data a downstream
    exact step processes, but never that step's output.
    """

    def __init__(self, hashes: DataFrame):
        word_index, bitmask = _locate_bits(hashes[0])
        words = hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        self._words = materialize(words)

    def flag(self, df: DataFrame, key_hash: Column, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each row's key might be in the filter."""
        word_index, bitmask = _locate_bits(key_hash)
        joined = df.withColumn("_word", word_index).join(
            broadcast(self._words), "_word", "left"
        )
        might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.withColumn(flag_col, might_contain).drop("_word", "_bits")

    def passing(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.flag(df, key_hash, "_passes").filter("_passes").drop("_passes")

    def others(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.flag(df, key_hash, "_passes").filter("NOT _passes").drop("_passes")


def _locate_bits(key_hash: Column) -> tuple[Column, Column]:
    """Derive a word index from the hash's low bits and a three-bit mask from its high bits."""
    one = lit(1).cast("bigint")
    a, b, c = (
        call_function(
            "shiftleft", one, shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (46, 52, 58)
    )
    return key_hash.bitwiseAND(WORDS - 1), a.bitwiseOR(b).bitwiseOR(c)
