"""Apply byte-pair encoding (BPE) merges to a batch of words in vectorised rounds.

The symbols of all words are stored in one flat array. Each round takes the segmented minimum of the
pair ranks, merges the leftmost lowest-ranked pair of every word at once, and compacts the array by
dropping consumed symbols and finished words. Rounds repeat until no word has a mergeable pair.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from piecework.llm.arrays import sizes_to_offsets

TOMBSTONE = -1
# A word needs one round per merge, which is quadratic for long words (e.g. a megabyte of one
# letter). Above this length, a per-word heap applies the same merges in the same order instead.
MAX_ROUND_SYMBOLS = 256

_NO_PAIR = -1
_HALF_BITS = 32


class MergeTable:
    """A lookup table from a pair of adjacent symbols to its merge rank and merged symbol."""

    def __init__(self, table: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            [left << _HALF_BITS | right for left, right in table], np.int64
        )
        self._results = np.array([result for _, result in table.values()], np.int64)
        self._never = max((rank for rank, _ in table.values()), default=0) + 1
        # A failed lookup returns index -1, which selects the sentinel rank at the end.
        self._ranks = np.array(
            [*(rank for rank, _ in table.values()), self._never], np.int64
        )

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply the merges to concatenated words whose lengths are given by ``sizes``.

        Each token is stored at its first symbol's position; other positions hold ``TOMBSTONE``.
        """
        merged = np.full(len(symbols), TOMBSTONE)
        is_long = sizes > MAX_ROUND_SYMBOLS
        positions = np.flatnonzero(~np.repeat(is_long, sizes))
        self._in_rounds(symbols[positions], sizes[~is_long], positions, merged)
        if is_long.any():
            entries = zip(self._ranks.tolist(), self._results.tolist())
            table = dict(zip(self._pairs.tolist(), entries))
            offsets = sizes_to_offsets(sizes)
            for word_slice in map(slice, offsets[:-1][is_long], offsets[1:][is_long]):
                merged[word_slice] = _merge_with_heap(
                    symbols[word_slice].tolist(), table
                )
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << _HALF_BITS | right)

    def _in_rounds(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        pairs = self._find(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(sizes) - 1] = _NO_PAIR
        while len(sizes):
            starts = sizes_to_offsets(sizes)[:-1]
            best = np.minimum.reduceat(
                self._ranks[pairs] << _HALF_BITS | np.arange(len(pairs)), starts
            )
            has_merge = best >> _HALF_BITS < self._never
            keep = np.repeat(has_merge, sizes)
            merged[positions[~keep]] = symbols[~keep]

            idx = best[has_merge] & (2**_HALF_BITS - 1)
            starts = starts[has_merge]
            sizes = sizes[has_merge]
            symbols[idx] = self._results[pairs[idx]]
            pairs[idx] = _NO_PAIR
            with_next = idx[idx + 2 < starts + sizes]
            with_prev = idx[idx > starts]
            pairs[with_next] = self._find(symbols[with_next], symbols[with_next + 2])
            pairs[with_prev - 1] = self._find(
                symbols[with_prev - 1], symbols[with_prev]
            )

            keep[idx + 1] = False
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            pairs = pairs[keep]
            positions = positions[keep]
            sizes = sizes - 1


def _merge_with_heap(
    symbols: list[int], table: Mapping[int, tuple[int, int]]
) -> list[int]:
    size = len(symbols)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def find_merge(pos: int) -> tuple[int, int, int] | None:
        if pos < 0 or symbols[pos] == TOMBSTONE or next_pos[pos] == size:
            return None
        entry = table.get(symbols[pos] << _HALF_BITS | symbols[next_pos[pos]])
        return entry and (entry[0], pos, entry[1])

    heap = list(filter(None, map(find_merge, range(size))))
    heapq.heapify(heap)
    while heap:
        _, pos, result = merge = heapq.heappop(heap)
        if merge == find_merge(pos):
            symbols[pos], symbols[next_pos[pos]] = result, TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for new_merge in filter(None, (find_merge(prev_pos[pos]), find_merge(pos))):
                heapq.heappush(heap, new_merge)
    return symbols
