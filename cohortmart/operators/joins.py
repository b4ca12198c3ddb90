"""A many-to-one join that handles skew by salting hot keys.

A single front-desk email or showcase event can account for much of a feed. Adaptive query execution
does not split a skewed key when the other side comes directly from an aggregation on that key, as
most lookups here do, so hot keys are salted explicitly.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from cohortmart.operators.sizing import (
    input_bytes,
    is_broadcastable,
    shuffle_partitions,
)

# A key is salted when its rows exceed this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.25
SAMPLE_BYTES = 4 * 2**20
MIN_SAMPLE_FRACTION = 0.001


class HotKeySample:
    """Lazily detect and cache the hot keys of a DataFrame.

    Reuse one instance across all joins and iterations whose keys come from the same DataFrame.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self._keys = list(keys)

    @cached_property
    def hot(self) -> DataFrame | None:
        return _hot_keys(self.rows, self._keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    sample_from: DataFrame | HotKeySample | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join facts, whose keys may be skewed or null, to a lookup with one row per key.

    If either side is broadcastable, the required lookup rows are broadcast to avoid a large
    shuffle. Otherwise both sides are shuffled: each hot key is salted across as many tasks as it
    needs, and only the lookup rows for those keys are replicated. Hot key detection eagerly runs
    one job over the facts' key columns when the join is built.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        sample_from: The upstream source of the facts' keys, if it is cheaper to scan, or a
            `HotKeySample` of it shared by several joins.
        spread_by: The columns hashed to compute the salt. Defaults to all fact columns, which
            prevents column pruning in the scan.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the copies made of hot lookup rows")
    keys = [keys] if isinstance(keys, str) else list(keys)
    source = facts if sample_from is None else sample_from
    sample = source if isinstance(source, HotKeySample) else HotKeySample(source, *keys)
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if is_broadcastable(sample.rows):
        filtered_lookup = lookup.join(
            broadcast(facts.select(keys).distinct()), keys, "left_semi"
        )
        return facts.join(broadcast(filtered_lookup), keys, how)
    if sample.hot is None:
        return facts.join(lookup, keys, how)
    salted_facts, salted_lookup = _salt_join_inputs(
        facts, lookup, keys, sample.hot, spread_by or facts.columns
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt_join_inputs(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact one `_salt` and replicate each lookup row for every salt of its key."""
    key_hash = xxhash64(
        *[col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key_hash", key_hash)
        return hashed.join(broadcast(hot_keys), "_key_hash", "left").drop("_key_hash")

    max_salt = zeroifnull(col("_pieces") - 1)
    # Hashing the partition id spreads out exact duplicates. The salt must be stable across task
    # retries to avoid losing or duplicating rows; a random salt would depend on row order.
    row_hash = F.hash(*spread_by, spark_partition_id())
    salted_facts = with_salt_count(facts).withColumn(
        "_salt", zeroifnull(pmod(row_hash, "_pieces"))
    )
    salted_lookup = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    return salted_facts.drop("_pieces"), salted_lookup.drop("_pieces")


def _hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return each hot key's hash and salt count, or None if there are no hot keys.

    A hot key holds more than 1 / `max_hot_keys` of the rows, so the result size is bounded by the
    session's shuffle partition count. Sampling affects only load balance, never the join result.
    """
    max_hot_keys = round(shuffle_partitions(facts) / HOT_PARTITION_SHARE)
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(input_bytes(facts), 1))
    )
    sample = facts.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    top_keys = (
        sample.rollup("key_hash").count().orderBy(desc("count")).limit(max_hot_keys + 1)
    )
    counts = dict(top_keys.collect())
    total = counts.pop(None, 0)
    salt_counts = {
        key: math.ceil(n * max_hot_keys / total)
        for key, n in counts.items()
        if n * max_hot_keys > total
    }
    if not salt_counts:
        return None
    records = json.dumps(
        [
            {"_key_hash": key, "_pieces": num_salts}
            for key, num_salts in salt_counts.items()
        ]
    )
    parsed = from_json(lit(records), "array<struct<_key_hash: bigint, _pieces: int>>")
    return facts.sparkSession.range(1, numPartitions=1).select(inline(parsed))
