"""Byte-pair merges as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that
the merges produce. A word is encoded by finding the unique path that matches it, and a path is
decoded by emitting its labels.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from cohortmart.llm.batches import lengths_to_offsets

NO_TOKEN = -1
# One vectorized step over all words costs about as much as this many single-word steps.
SMALL_BATCH_WORDS = 32
POSITION_BATCH_SIZE = 2**16


class Automaton(NamedTuple):
    """Transition tables of the BPE automaton.

    All transitions with the same label share a target, so states are indexed by incoming token. The
    start state is stored last, at index `NO_TOKEN`. Each state has a transition for almost every
    token, so its row stores only the gaps.

    Attributes:
        row, column: Each state's row offset and each token's column. Their sum is a cell index.
        gaps: Sorted bounds of the half-open cell ranges that have no transition.
        length: The length of each token in symbols.
        shorter: For each token, the longest token that is a proper prefix of it.
        spelled, first_symbol, first_child, children: A trie of token symbol sequences. Stores each
            node's token and its children, starting at the lowest symbol, with 0 for no child.
    """

    row: np.ndarray
    column: np.ndarray
    gaps: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    spelled: np.ndarray
    first_symbol: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def walk(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        scalar_threshold: int = SMALL_BATCH_WORDS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning flat token IDs and per-word offsets.

        In each vectorized step, every word tries its longest untried token or backtracks from a
        dead end. Only one path reaches each position, so the step count is linear in word length.
        Once at most `scalar_threshold` words remain (the longest), they are finished one at a time.
        """
        longest, outgoing, incoming = np.full((3, len(symbols)), NO_TOKEN, np.int32)
        for start in range(0, len(symbols), POSITION_BATCH_SIZE):
            positions = np.arange(start, min(start + POSITION_BATCH_SIZE, len(symbols)))
            self._note_longest_tokens(symbols, offsets, positions, longest)
        pos, end = (
            bounds[np.diff(offsets) > 0] for bounds in (offsets[:-1], offsets[1:])
        )
        token = longest[pos]
        while pos.size > scalar_threshold:
            state = incoming[pos]
            backtracks = token == NO_TOKEN
            in_gap = (
                self.gaps.searchsorted(self.row[state] + self.column[token], "right")
                & 1
            )
            advances = ~backtracks & (in_gap == 0)
            token = np.where(backtracks, state, token)
            pos = pos - backtracks * self.length[token]
            outgoing[pos] = np.where(advances, token, NO_TOKEN)
            pos = pos + advances * self.length[token]
            active = pos < end
            pos = pos[active]
            end = end[active]
            token = token[active]
            advances = advances[active]
            incoming[pos[advances]] = token[advances]
            token = np.where(advances, longest[pos], self.shorter[token])
        for word in zip(pos.tolist(), end.tolist(), token.tolist()):
            self._finish_word(*word, *map(memoryview, (longest, outgoing, incoming)))
        token_starts = np.flatnonzero(outgoing != NO_TOKEN)
        return outgoing[token_starts], token_starts.searchsorted(offsets)

    def _finish_word(
        self,
        pos: int,
        end: int,
        token: int,
        longest: memoryview,
        outgoing: memoryview,
        incoming: memoryview,
    ) -> None:
        """Finish encoding a single word from `pos`, trying `token` first."""
        tables = self.row, self.column, self.gaps, self.length, self.shorter
        row, column, gaps, length, shorter = map(memoryview, tables)
        while True:
            state = incoming[pos]
            if token == NO_TOKEN:
                pos -= length[state]
                outgoing[pos], token = NO_TOKEN, shorter[state]
            elif bisect_right(gaps, row[state] + column[token]) & 1:
                token = shorter[token]
            else:
                outgoing[pos] = token
                pos += length[token]
                if pos == end:
                    return
                incoming[pos], token = token, longest[pos]

    def _note_longest_tokens(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        start: np.ndarray,
        longest: np.ndarray,
    ) -> None:
        """Fill `longest` with the longest token match at each start, within word boundaries."""
        remaining = offsets[offsets.searchsorted(start, "right")] - start
        node, depth = np.zeros_like(start), 0
        while start.size:
            child_offset = self.first_child[node]
            slot = child_offset + symbols[start + depth] - self.first_symbol[node]
            in_range = (slot >= child_offset) & (slot < self.first_child[node + 1])
            node = self.children.take(slot, mode="clip") * in_range
            depth = depth + 1
            token = self.spelled[node]
            longest[start] = np.where(token == NO_TOKEN, longest[start], token)
            active = np.flatnonzero((node > 0) & (remaining > depth))
            start = start[active]
            node = node[active]
            remaining = remaining[active]


def compile_merges(
    vocabulary: Mapping[str, int],
    alphabet: Sequence[str],
    merges: Sequence[Sequence[str]],
) -> Automaton:
    """Compile BPE merge rules into an automaton.

    Starts from one state with a self-loop per symbol and applies the merges in order. Merging u + v
    adds a uv transition alongside every path u, v. It then redirects the u transitions to a copy of
    their target state with no transition for v, and hence none for later extensions of v. A merge
    adds nothing if earlier merges have already removed its path.

    Args:
        alphabet: The single-symbol tokens. Input words are sequences of indices into this list.
    """
    rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
    merge_ranks = {uv: rank for rank, (_, _, uv) in enumerate(rules)}
    for rank, (u, v, uv) in enumerate(rules):
        if (
            merge_ranks[uv] != rank
            or max(merge_ranks.get(u, -1), merge_ranks.get(v, -1)) >= rank
        ):
            raise ValueError(
                "each token must be made by one merge, before any merge that uses it"
            )
    vocab_size = max(vocabulary.values()) + 1
    token_symbols = {
        vocabulary[text]: (symbol,) for symbol, text in enumerate(alphabet)
    }

    # Reserve `width[t]` columns from `column[t]` for t and its extensions from later merges.
    width = [1] * vocab_size
    column = [0] * vocab_size
    next_free = 0
    for u, _, uv in reversed(rules):
        width[u] += width[uv]
    for token in token_symbols:
        column[token], next_free = next_free, next_free + width[token]

    states = [array("i")]
    target = [0] * (vocab_size + 1)
    for u, v, uv in rules:
        v_columns = (column[v], column[v] + width[v])
        u_gaps = states[target[u]]
        width[u] -= width[uv]
        column[uv] = column[u] + width[u]
        if (
            u in token_symbols
            and v in token_symbols
            and not bisect_right(u_gaps, column[v]) & 1
        ):
            token_symbols[uv], target[uv] = (
                token_symbols[u] + token_symbols[v],
                target[v],
            )
            target[u] = len(states)
            states.append(_with_gap(u_gaps, *v_columns))

    stride = vocab_size + 1
    gaps = [
        np.array(states[state], np.int64) + state * stride
        for state in sorted(set(target))
    ]
    tables = np.array(target) * stride, np.array(column), np.concatenate(gaps)
    return Automaton(*tables, *_index_spellings(token_symbols, vocab_size))


def _with_gap(row: array, low: int, high: int) -> array:
    """Return a copy of `row` with the column range [low, high) merged into its gaps."""
    left = bisect_left(row, low)
    right = bisect_right(row, high)
    bounds = [bound for bound, index in ((low, left), (high, right)) if index % 2 == 0]
    return row[:left] + array("i", bounds) + row[right:]


def _index_spellings(
    token_symbols: dict[int, tuple[int, ...]], vocab_size: int
) -> list[np.ndarray]:
    """Build the `length`, `shorter` and trie tables of `Automaton`, in field order."""
    length = [0] * vocab_size
    shorter = [NO_TOKEN] * vocab_size
    node_tokens = [NO_TOKEN]
    edges = [{}]
    for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
        node = 0
        for symbol in token_symbols[token]:
            if node_tokens[node] != NO_TOKEN:
                shorter[token] = node_tokens[node]
            node = edges[node].setdefault(symbol, len(edges))
            if node == len(edges):
                edges.append({})
                node_tokens.append(NO_TOKEN)
        node_tokens[node], length[token] = token, len(token_symbols[token])
    spans = [
        range(min(edge_map, default=0), max(edge_map, default=-1) + 1)
        for edge_map in edges
    ]
    children = [
        edge_map.get(symbol, 0)
        for edge_map, span in zip(edges, spans)
        for symbol in span
    ]
    trie = (
        node_tokens,
        [span.start for span in spans],
        lengths_to_offsets([*map(len, spans)]),
        children,
    )
    return [np.array(table) for table in (length, shorter, *trie)]
