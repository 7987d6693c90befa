"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match is fast and often produces the same tokens as BPE. The result can be verified
locally: a token sequence is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Words
with a pair that fails this check fall back to the standard merge algorithm.
"""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from topicsieve.llm import arrays

# Longer words almost always fail verification, so they are merged individually in O(n log n).
LONG_WORD_THRESHOLD = 64

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE vocabulary of `size` ids: base `symbols` and ranked (left, right, result) `merges`."""

    def __init__(
        self, size: int, symbols: Iterable[int], merges: list[tuple[int, int, int]]
    ):
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, result in merges:
            if (
                result in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            token_symbols[result] = token_symbols[left] + token_symbols[right]

        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        self._size = size
        self._pairs = pd.Index(left * size + right)
        self._rank, self._left, self._right = np.full((3, size), -1)
        self._rank[self._results] = np.arange(len(merges))
        self._left[self._results], self._right[self._results] = left, right
        self._build_trie(token_symbols)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as a flat symbol array. Return the tokens and per-word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        word_idx = arrays.parent_indices(lengths)
        needs_fallback = lengths > LONG_WORD_THRESHOLD
        slots = self.propose(
            symbols, starts[~needs_fallback], offsets[1:][~needs_fallback]
        )

        filled = np.flatnonzero(slots >= 0)
        pair_idx = np.flatnonzero(word_idx[filled[:-1]] == word_idx[filled[1:]])
        left = filled[pair_idx]
        right = filled[pair_idx + 1]
        needs_fallback[word_idx[left[~self.compatible(slots[left], slots[right])]]] = (
            True
        )

        slots[needs_fallback[word_idx]] = -1
        self._merge(symbols, starts[needs_fallback], lengths[needs_fallback], slots)
        filled = np.flatnonzero(slots >= 0)
        return slots[filled], np.searchsorted(filled, offsets)

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the greedy longest-match token starting at each position, or -1 if none does."""
        slots = np.full(len(symbols), -1)
        while (unfinished := starts < ends).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            next_starts = starts.copy()
            active = np.arange(len(starts))
            node = np.zeros(len(starts), int)
            pos = starts
            while len(active):
                node = 1 + self._edges.get_indexer(node * self._size + symbols[pos])
                pos, token = pos + 1, self._token_at[node]
                matched = np.flatnonzero(token >= 0)
                slots[starts[active[matched]]] = token[matched]
                next_starts[active[matched]] = pos[matched]
                remaining = np.flatnonzero((node > 0) & (pos < ends[active]))
                active = active[remaining]
                node = node[remaining]
                pos = pos[remaining]
            starts = next_starts
        return slots

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated text.

        Undoes the merges at the pair's boundary in reverse order. A pair is incompatible if, at
        any step, a merge across the boundary would have taken priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        limit = np.full(len(left), _NO_MERGE)
        while len(pairs):
            crosses_boundary = self._rank_of(left, right) < limit
            is_compatible[pairs[crosses_boundary]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            # Ties go to the leftmost merge, so a boundary merge precedes one in the right token.
            undo_left = left_rank > right_rank
            limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~crosses_boundary & (right >= 0))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            limit = limit[active]
        return is_compatible

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The bitmask maps -1 (not found) to `_NO_MERGE`."""
        ranks = self._pairs.get_indexer((left * self._size + right).ravel())
        return ranks.reshape(left.shape) & _NO_MERGE

    def _merge(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        """Run exact BPE and write each word's tokens into `slots` at the word's start offset.

        Words of equal length are batched into a matrix. After one merge each, they move to the
        batch for the next shorter length.
        """
        is_long = lengths > LONG_WORD_THRESHOLD
        for start, length in zip(starts[is_long], lengths[is_long], strict=True):
            tokens = self._merge_long(symbols[start : start + length])
            slots[start : start + len(tokens)] = tokens

        max_length = lengths[~is_long].max(initial=1)
        word_starts = np.empty(0, int)
        words = np.empty((0, max_length), int)
        for length in range(max_length, 0, -1):
            new_starts = starts[lengths == length]
            word_starts = np.concatenate([word_starts, new_starts])
            words = np.concatenate(
                [words, symbols[new_starts[:, None] + np.arange(length)]]
            )
            if length == 1:
                break
            ranks = self._rank_of(words[:, :-1], words[:, 1:])
            best_column = ranks.argmin(1)
            best_rank = ranks[np.arange(len(words)), best_column]
            done = best_rank == _NO_MERGE
            slots[word_starts[done, None] + np.arange(length)] = words[done]
            word_starts = word_starts[~done]
            words = words[~done].ravel()
            merge_idx = np.arange(len(word_starts)) * length + best_column[~done]
            words[merge_idx] = self._results[best_rank[~done]]
            words = np.delete(words, merge_idx + 1).reshape(-1, length - 1)
        slots[word_starts] = words[:, 0]

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Encode one word using a min-heap of adjacent pairs, skipping stale entries."""
        tokens = [*symbols.tolist(), -1]
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap: list[tuple[int, int]] = []

        def push_pair(i):
            pair = (
                tokens[i] * self._size + tokens[next_pos[i]]
                if 0 <= i < next_pos[i] < end
                else -1
            )
            if pair in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), i))

        for i in range(end):
            push_pair(i)
        while heap:
            rank, i = heapq.heappop(heap)
            result = int(self._results[rank])
            right_pos = next_pos[i]
            if (tokens[i], tokens[right_pos]) == (
                self._left[result],
                self._right[result],
            ):
                tokens[i], tokens[right_pos] = result, -1
                next_pos[i], prev_pos[next_pos[right_pos]] = next_pos[right_pos], i
                push_pair(prev_pos[i])
                push_pair(i)
        return [token for token in tokens if token >= 0]

    def _build_trie(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build a trie of the tokens that encode to themselves; BPE never outputs any others."""
        lengths = np.array([len(symbols) for symbols in token_symbols.values()])
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        symbols = np.concatenate(list(token_symbols.values()))
        slots = np.full(len(symbols), -1)
        self._merge(symbols, starts, lengths, slots)

        edges, terminals = {}, {}
        for (token, path), first_token in zip(
            token_symbols.items(), slots[starts].tolist(), strict=True
        ):
            if first_token == token:
                node = 0
                for symbol in path:
                    node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
                terminals[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[list(terminals)] = list(terminals.values())
