"""Suffix array construction by linear grouping (Baier, 2016) and repeated window detection.

Runs within a single task on one bounded block of text. The `repeats` module builds the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cohortmart.llm.batches import lengths_to_offsets

# Bytes per symbol. Symbols are big-endian integers, so numeric order matches byte order.
SYMBOL_BYTES = 8


def sliding_symbol_view(data: bytes | memoryview) -> np.ndarray:
    """Return a view whose element i is the symbol starting at byte i."""
    return np.ndarray(len(data) - SYMBOL_BYTES + 1, ">u8", data, strides=(1,))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, without symbol renaming or recursion."""
    group, previous_smaller = _group_by_lyndon_prefix(symbols)
    return np.array(_emit_groups(group, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group start index and its previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    Each processed group appends its Lyndon prefix to those of its members' previous smaller
    suffixes, which move to the end of their own groups, ordered by the number of appends.
    The empty suffix is stored last, alone in group 0, so it also acts as a sentinel at position -1.
    """
    by_symbol = np.argsort(symbols, kind="stable")
    initial_ranks = np.zeros(len(symbols) + 1, np.int64)
    initial_ranks[by_symbol] = np.arange(1, len(initial_ranks))
    sorted_symbols = symbols[by_symbol]
    group_starts = np.concatenate(
        [[0], np.searchsorted(sorted_symbols, sorted_symbols) + 1]
    )[initial_ranks]
    order = [len(symbols), *by_symbol.tolist()]
    rank = initial_ranks.tolist()
    group = group_starts.tolist()
    group_sizes = np.bincount(group_starts, minlength=len(initial_ranks)).tolist()
    previous_smaller = [-1] * len(order)

    end = len(order)
    while end > 1:
        current_group = group[order[end - 1]]
        append_counts: dict[int, int] = {}
        for suffix in sorted(order[current_group:end]):
            previous = suffix - 1
            while group[previous] >= current_group:
                previous = previous_smaller[previous]
            previous_smaller[suffix] = previous
            if group_sizes[group[previous]] > 1:
                append_counts[previous] = append_counts.get(previous, 0) + 1
        end = current_group
        if not append_counts:
            continue
        subgroups: dict[tuple[int, int], list[int]] = {}
        for suffix, count in append_counts.items():
            subgroups.setdefault((count, group[suffix]), []).append(suffix)
        for (_, old_group), members in sorted(subgroups.items(), reverse=True):
            if len(members) == group_sizes[old_group]:
                continue
            group_sizes[old_group] -= len(members)
            new_group = old_group + group_sizes[old_group]
            group_sizes[new_group] = len(members)
            for new_rank, suffix in enumerate(members, new_group):
                displaced = order[new_rank]
                old_rank = rank[suffix]
                order[old_rank], rank[displaced] = displaced, old_rank
                order[new_rank], rank[suffix], group[suffix] = (
                    suffix,
                    new_rank,
                    new_group,
                )
    return group, previous_smaller


def _emit_groups(group: list[int], previous_smaller: list[int]) -> list[int]:
    """Fill each group from its start, scanning the suffix array left to right as it is built.

    Group members are ordered by the suffixes that follow their common Lyndon prefix. Suffixes
    whose prefix ends just before a given suffix form a chain of previous-smaller pointers.
    """
    order = [len(group) - 1] * len(group)
    next_free = list(range(len(group)))
    for next_suffix in order:
        suffix = next_suffix - 1
        while pending_group := group[suffix]:
            order[next_free[pending_group]] = suffix
            next_free[pending_group] += 1
            group[suffix] = 0
            suffix = previous_smaller[suffix]
    return order


def common_prefix_lengths(
    symbols: np.ndarray, order: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP array: symbols each suffix shares with its predecessor, up to `max_length`."""
    lcp = np.zeros(len(order), np.int64)
    ranks = np.arange(1, len(order))
    for depth in range(max_length):
        ranks = ranks[np.maximum(order[ranks], order[ranks - 1]) + depth < len(symbols)]
        ranks = ranks[
            symbols[order[ranks] + depth] == symbols[order[ranks - 1] + depth]
        ]
        lcp[ranks] += 1
    return lcp


def find_repeated_ranges(
    segments: Sequence[bytes], leads: Sequence[int], copies: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each segment's first repeated window and the end of its last (0 if none).

    A window consists of a few head bytes, whole symbols and a few tail bytes. Windows with the same
    whole symbols are adjacent in the suffix array, where their heads and tails are then compared.

    Args:
        leads: Byte offset of each segment's first symbol. Identical windows must get equal heads.
        copies: Number of occurrences in the corpus that each segment represents.
    """
    lengths = np.array([len(s) for s in segments])
    leads = np.array(leads)
    copies = np.array(copies)
    bounds = lengths_to_offsets(lengths)
    counts = (lengths - leads) // SYMBOL_BYTES
    symbol_at = sliding_symbol_view(b"".join(segments))
    segment_idx = np.repeat(np.arange(len(segments)), counts)
    symbol_idx = np.arange(len(segment_idx)) - lengths_to_offsets(counts)[segment_idx]
    position = bounds[segment_idx] + leads[segment_idx] + SYMBOL_BYTES * symbol_idx
    symbols = symbol_at[position].astype(np.uint64)

    order = build_suffix_array(symbols)
    lcp = common_prefix_lengths(symbols, order, window // SYMBOL_BYTES)
    segment_idx = segment_idx[order]
    position = position[order]
    offset = position - bounds[segment_idx]
    last_offset = lengths[segment_idx] - window

    low, high = lengths.copy(), np.zeros_like(lengths)
    for head in range(SYMBOL_BYTES):
        interval = np.cumsum(lcp < (window - head) // SYMBOL_BYTES, dtype=np.uint64)
        ranks = np.flatnonzero((offset >= head) & (offset - head <= last_offset))
        start = position[ranks] - head
        tail = start + window - SYMBOL_BYTES
        keys = np.stack([symbol_at[start], symbol_at[tail], interval[ranks]])
        ranks = ranks[_totals_by_key(keys, copies[segment_idx[ranks]]) > 1]
        np.minimum.at(low, segment_idx[ranks], offset[ranks] - head)
        np.maximum.at(high, segment_idx[ranks], offset[ranks] - head + window)
    return np.minimum(low, high), high


def _totals_by_key(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each column of `keys`, the total weight of all identical columns."""
    order = np.lexsort(keys)
    group_ids = np.zeros(len(order), np.int64)
    group_ids[order[1:]] = np.cumsum(np.diff(keys[:, order]).any(axis=0))
    return np.bincount(group_ids, weights)[group_ids]
