"""Near-duplicate clustering with SimHash (Charikar, 2002), using exact tiled comparisons.

Distinct fingerprints are grouped into tiles by popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are within
the radius are paired. NumPy compares each pair using XOR and bit counts.

This alone is quadratic, so large corpora are blocked into zones before tiling: fingerprints within
radius r agree on k of any r + k disjoint bit fields, and a zone (blocking key) is one value of k
fields (Manku, Jain and Das Sarma, 2007). Field width grows with the corpus, and k increases once
the fields fill the fingerprint, which keeps zone sizes stable without missing any match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cohortmart.llm.batches import map_texts
from cohortmart.llm.rows import digest, pack_row, to_utf8_bytes
from cohortmart.operators.graphs import connected_components
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import least_row, top_row
from cohortmart.operators.sizing import shuffle_partitions
from cohortmart.sources.scratch import materialize, materialize_with_metrics

BITS = 64
SHINGLE_BATCH_SIZE = 2**15
# Rows of one tile compared against the other tile per batch, sized to fit in the CPU cache.
STRIP_ROWS = 32


@dataclass(frozen=True)
class SimHash:
    """Configuration for fingerprinting and comparing texts.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        radius: Maximum Hamming distance at which two fingerprints match.
        seed: XXH64 seed for hashing shingles.
        tile_rows, zone_rows: Target sizes. These affect performance only, not the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_rows: int = 2048
    zone_rows: int = 32768

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"shingles need a word, and the radius must be from 0 to {BITS - 1}"
            )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, `fingerprint`, `component_id` and `group_size` of each input row.

    A group is a connected component of matching rows, and `component_id` is its smallest ID. Null,
    empty and blank texts have fingerprint 0 and are matched like any other. Rows with a null or
    duplicate ID are grouped by their own text; `component_id` is null only if every ID in the group
    is null. Other columns are ignored, and empty input returns no rows.
    """
    signatures = _compute_signatures(docs, config, id_col, text_col)
    grouped = lookup_join(
        signatures.drop("row_key"),
        _cluster_fingerprints(signatures, config),
        "fingerprint",
        "inner",
    )
    component_id = col("leader.id").alias("component_id")
    return grouped.select(
        col("id").alias(id_col), "fingerprint", component_id, "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per `near_duplicate_groups` group, choosing the smallest ID.

    Null IDs sort last. Ties are broken by a hash of the text and then by the remaining columns, so
    the result is independent of input order.
    """
    groups = _cluster_fingerprints(
        _compute_signatures(docs, config, id_col, text_col), config
    )
    leaders = groups.filter("fingerprint = leader.fingerprint").select("leader.row_key")
    keyed = pack_row(docs, row_key=_row_key(id_col, text_col))
    deduplicated = top_row(
        keyed, ["row_key"], [col("row").dropFields(text_col).cast("string")]
    )
    return deduplicated.join(materialize(leaders), "row_key", "left_semi").select(
        "row.*"
    )


def fingerprint(text: Column | str, config: SimHash = SimHash()) -> Column:
    """Compute the SimHash as a signed long: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every shingle occurrence counts.
    """

    def majority_bits(data: bytes) -> np.ndarray:
        words = data.lower().split()
        width = min(config.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
        )
        hashes = map(xxh64_intdigest, shingles, repeat(config.seed))
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while (batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")).size:
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, BITS)
                .sum(0, dtype=np.uint16)
            )
            num_shingles += batch.size
        return 2 * bit_counts > num_shingles

    def fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array([majority_bits(data) for data in texts.to_pylist()], bool)
        return pa.array(np.packbits(bits).view("<i8"))

    return map_texts(to_utf8_bytes(text), fingerprints, "bigint")


def _row_key(id_col: str, text_col: str) -> Column:
    return digest(
        concat(
            digest(to_utf8_bytes(col(id_col).cast("string"))), to_utf8_bytes(text_col)
        )
    )


def _compute_signatures(
    docs: DataFrame, config: SimHash, id_col: str, text_col: str
) -> DataFrame:
    return materialize(
        docs.select(
            col(id_col).alias("id"),
            _row_key(id_col, text_col).alias("row_key"),
            fingerprint(text_col, config).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(signatures: DataFrame, config: SimHash) -> DataFrame:
    """Return each distinct `fingerprint` with its component's `leader` and `group_size`."""
    distinct = signatures.groupBy("fingerprint").agg(
        least_row("id", "row_key", "fingerprint").alias("leader"),
        F.count("*").alias("group_size"),
    )
    distinct, count = materialize_with_metrics(distinct, F.count("*"))
    edges = _compare_tiles(
        build_tile_pairs(distinct.select("fingerprint"), count, config), config.radius
    )
    components = materialize(
        connected_components(edges).toDF("fingerprint", "component")
    )
    component_stats = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("leader").alias("leader"), F.sum("group_size").alias("group_size"))
    )
    clustered = lookup_join(components, component_stats, "component", "inner").drop(
        "component"
    )
    return clustered.unionByName(distinct.join(components, "fingerprint", "left_anti"))


def build_tile_pairs(fingerprints: DataFrame, count: int, config: SimHash) -> DataFrame:
    """Build candidate pairs of `left` and `right` tiles from `count` distinct fingerprints.

    Tiles are paired by key before their contents are joined in, so the pairs of a skewed zone are
    distributed across as many tasks as the zone has tiles.
    """
    cell_keys = ["zone", "ones"]
    tile_keys = ["zone", "ones", "piece"]
    blocked = fingerprints.withColumn("zone", explode(_blocking_keys(count, config)))
    blocked = blocked.withColumn("ones", bit_count("fingerprint"))
    tile_counts = blocked.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / config.tile_rows).alias("pieces")
    )
    bucket = pmod(xxhash64("fingerprint"), "pieces")
    bucketed = lookup_join(
        blocked, materialize(tile_counts), cell_keys, "inner"
    ).withColumn("piece", bucket)
    tiles = materialize(
        bucketed.groupBy(tile_keys).agg(collect_list("fingerprint").alias("right"))
    )

    candidate_popcounts = explode(
        sequence("left_ones", col("left_ones") + config.radius)
    )
    left_tiles = tiles.toDF("zone", "left_ones", "left_piece", "left")
    pairs = (
        left_tiles.drop("left")
        .withColumn("ones", candidate_popcounts)
        .join(tiles.select(tile_keys), cell_keys)
    )
    pairs = pairs.filter("left_ones < ones OR left_piece <= piece")
    pairs_with_left = pairs.join(left_tiles, ["zone", "left_ones", "left_piece"])
    partitioned = pairs_with_left.repartition(shuffle_partitions(tiles), *tile_keys)
    return partitioned.join(tiles, tile_keys).select("left", "right")


def build_blocking_masks(count: int, config: SimHash) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius agree under at least one.

    Each mask replicates all `count` fingerprints, so masks are added only when the comparisons
    saved by smaller zones outweigh that cost. A small corpus gets a single all-zero mask.
    """

    def max_field_width(num_matching: int) -> int:
        return BITS // (config.radius + num_matching) if num_matching else 0

    def estimate_cost(num_matching: int) -> int:
        zone_rows = max(
            count >> num_matching * max_field_width(num_matching), config.zone_rows
        )
        return comb(config.radius + num_matching, num_matching) * zone_rows

    num_matching = min(range(BITS - config.radius + 1), key=estimate_cost)
    target_bits = (count // config.zone_rows).bit_length()
    width = min(ceil(target_bits / max(num_matching, 1)), max_field_width(num_matching))
    fields = [(2**width - 1) << i * width for i in range(config.radius + num_matching)]
    return [sum(subset) for subset in combinations(fields, num_matching)]


def _blocking_keys(count: int, config: SimHash) -> Column:
    """Return a fingerprint's zone key for each mask. Hash collisions only merge zones."""
    masks = (
        np.array(build_blocking_masks(count, config), np.uint64).view(np.int64).tolist()
    )
    bits = col("fingerprint")
    return array(
        *[xxhash64(lit(i), bits.bitwiseAND(mask)) for i, mask in enumerate(masks)]
    )


def _compare_tiles(pairs: DataFrame, radius: int) -> DataFrame:
    """Compare each tile pair and emit edges that preserve the connectivity of its matches."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
                matches = _find_pairs_within_radius(left, right, radius)
                if matches.size:
                    yield pa.record_batch(
                        list(_to_star_edges(matches).view(np.int64)), ["a", "b"]
                    )

    return pairs.mapInArrow(compare_tiles, "a bigint, b bigint")


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    match_indices = []
    for offset in range(0, len(left), STRIP_ROWS):
        distances = np.bitwise_count(left[offset : offset + STRIP_ROWS, None] ^ right)
        match_indices.append(np.flatnonzero(distances <= radius) + offset * len(right))
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    pairs = np.stack([left[rows], right[columns]])
    return pairs[:, pairs[0] != pairs[1]]


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce the pairs to one edge from each node to the minimum node in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[endpoints.reshape(2, -1)])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    is_non_root = nodes != nodes[parent]
    return np.stack([nodes[is_non_root], nodes[parent[is_non_root]]])
