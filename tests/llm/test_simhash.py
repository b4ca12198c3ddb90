"""Test SimHash fingerprints, tiles and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from cohortmart.llm import queries
from cohortmart.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    build_tile_pairs,
    build_blocking_masks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    reference_connected_components,
    make_documents_df,
    make_document_rows,
    generate_text,
    reference_simhash,
)
from tests.support import multiset, make_df


def make_near_duplicate_chain(steps):
    """Yield texts that change one word at a time, so the first and last match only transitively."""
    words = generate_text(400, "drift").split()
    for step in range(steps):
        words[step * 7] = f"changed{step}"
        yield " ".join(words)


UNRELATED_TEXTS = (
    generate_text(40_000, "long"),
    generate_text(50, 1).upper(),
    generate_text(50, 2),
)
ROWS = make_document_rows(
    [*EDGE_CASE_TEXTS, *make_near_duplicate_chain(40), *UNRELATED_TEXTS]
)


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(fingerprints)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (n for n in member_ids if n is not None), default=None
        ), len(member_ids)


def test_groups_edge_case_rows_across_many_blocks_and_tiles(spark, large_plans):
    docs_df = make_documents_df(spark, ROWS, "fingerprint", "component_id")
    actual = near_duplicate_groups(docs_df, SimHash(tile_rows=2, zone_rows=2)).collect()
    expected = list(expected_groups(ROWS))
    assert multiset((r[0], r[1] % 2**64, *r[2:]) for r in actual) == multiset(expected)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 3
        for a in expected
        for b in expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(spark, [*ROWS, (None, "only copies without an id")] * 2)
    actual = assert_input_columns_preserved(drop_near_duplicates(docs_df), docs_df)
    representatives = {
        row for row, group in zip(ROWS, expected_groups(ROWS)) if group[0] == group[2]
    }
    assert multiset(row[:2] for row in actual) == multiset(
        [*representatives, (None, "only copies without an id")]
    )


@pytest.mark.parametrize(("zone_rows", "growth"), [(10**6, 1), (20, 1), (20, 10**6)])
def test_tile_pairs_cover_all_near_duplicates_and_prune_by_popcount(
    spark, zone_rows, growth
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    fingerprints = {
        c ^ sum(1 << b for b in rng.sample(range(64), n))
        for c in centres
        for n in range(5)
    }
    signed_df = make_df(
        spark, "fingerprint bigint", [(v - (v >> 63 << 64),) for v in fingerprints]
    )
    candidate_pairs = set()
    config = SimHash(tile_rows=8, zone_rows=zone_rows)
    for tile_pair in build_tile_pairs(
        signed_df, len(fingerprints) * growth, config
    ).collect():
        left, right = ([value % 2**64 for value in tile] for tile in tile_pair)
        assert 0 <= right[0].bit_count() - left[0].bit_count() <= 3
        candidate_pairs |= {frozenset([a, b]) for a in left for b in right}
    assert candidate_pairs >= {
        frozenset([a, b])
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= 3
    }


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("count", [0, 10**5, 10**6, 4 * 10**9, 10**11, 10**13])
def test_blocking_masks_bound_block_size_without_missing_pairs(count, radius):
    config = SimHash(radius=radius)
    masks = build_blocking_masks(count, config)
    assert len(masks) <= 20 and max(masks) < 2**64
    assert all(count >> mask.bit_count() <= 4 * config.zone_rows for mask in masks)
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert not all(mask & flipped_bits for mask in masks)


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    expected = expected_groups(list(sample_texts.items()))
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert multiset(actual) == multiset(
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in expected
    )
