"""Wu-Manber multi-pattern search over word sequences.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching" (1994), with words as the
alphabet. The search hashes the last few words of a window, called a *block*. The shift table gives
the distance the window can advance before that block could be part of any pattern, so most words
are never hashed. When the shift is zero, the block hash selects a bucket of patterns. Each bucket
is sorted by a hash of the whole pattern, so lookups stay fast even when thousands of patterns
share a prefix.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np

from piecework.llm.arrays import find_equal_pairs, mix64
from piecework.llm.words import TokenizedTexts

_BLOCK_WORDS = 3
_SLOTS_PER_BLOCK = 8
_MAX_SLOT_BITS = 24
# Each cursor scans a chunk of this many words, and all cursors advance in lockstep.
_CHUNK_WORDS = 192


def _block_hashes(words: TokenizedTexts, ends: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(size, 0, -1):
        hashes = mix64(hashes + words.hashes(ends - offset))
    return hashes


class _PatternTables:
    """Shift and hash tables for a group of patterns, built on prefixes as long as the shortest one."""

    def __init__(
        self,
        patterns: TokenizedTexts,
        starts: np.ndarray,
        sizes: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        self.span = int(sizes[pattern_ids].min())
        self.block = min(_BLOCK_WORDS, (self.span + 1) // 2)
        max_shift = self.span - self.block + 1
        slot_bits = (_SLOTS_PER_BLOCK * len(pattern_ids) * max_shift).bit_length()
        self.slot_bits = min(slot_bits, _MAX_SLOT_BITS)
        self.shifts = np.full(
            2**self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        ends = starts[pattern_ids] + self.span
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(patterns, ends - shift)] = shift
        self._buckets = {}
        for size in np.unique(sizes[pattern_ids]).tolist():
            same_size_ids = pattern_ids[sizes[pattern_ids] == size].astype(np.int32)
            keys = self._keys(patterns, starts[same_size_ids], size)
            order = np.argsort(keys)
            self._buckets[size] = keys[order], same_size_ids[order]

    def candidates(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of candidate matches as two rows: start word indices and pattern ids."""
        window_starts = self._stops(words)
        suffix_hashes = self._suffixes(words, window_starts)
        for size, (keys, pattern_ids) in self._buckets.items():
            nearest_keys = keys.take(np.searchsorted(keys, suffix_hashes), mode="clip")
            starts = window_starts[
                ((nearest_keys ^ suffix_hashes) >> 32 == 0)
                & (window_starts + size <= len(words))
            ]
            start_indices, key_indices = find_equal_pairs(
                keys, self._keys(words, starts, size)
            )
            yield np.stack([starts[start_indices], pattern_ids[key_indices]])

    def _stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start indices of the windows that the shift table cannot rule out."""
        cursors = np.arange(self.span, len(words) + 1, _CHUNK_WORDS)
        limits = np.minimum(cursors + _CHUNK_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends) - self.span

    def _slots(self, words: TokenizedTexts, ends: np.ndarray) -> np.ndarray:
        return _block_hashes(words, ends, self.block) >> (64 - self.slot_bits)

    def _suffixes(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return _block_hashes(words, starts + self.span, self.block) << 32

    def _keys(self, words: TokenizedTexts, starts: np.ndarray, size: int) -> np.ndarray:
        """Return keys with the bucket hash in the high 32 bits and the pattern hash in the low 32."""
        return (
            self._suffixes(words, starts)
            | _block_hashes(words, starts + size, size) >> 32
        )


class WuManberMatcher:
    """Matches multiple patterns, each given as a word range ``[start, end)`` of ``source``.

    The shortest pattern limits the maximum shift, so patterns are grouped by length in powers of
    two, with separate tables for each group.
    """

    def __init__(self, source: TokenizedTexts, start: np.ndarray, end: np.ndarray):
        self.sizes = (end - start).astype(np.int32)
        self._text, offsets = source.single_spaced()
        self._spans = np.array([offsets[start], offsets[end] - 1], np.uint32)
        size_classes = np.log2(self.sizes).astype(int)
        pattern_groups = (
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        )
        self._tables = [
            _PatternTables(source, start, self.sizes, pattern_ids)
            for pattern_ids in pattern_groups
        ]

    def search(self, words: TokenizedTexts) -> np.ndarray:
        """Return all matches as two rows: start word indices in ascending order, and pattern ids."""
        batches = (
            batch for tables in self._tables for batch in tables.candidates(words)
        )
        starts, pattern_ids = matches = np.hstack(
            [np.empty((2, 0), np.int64), *batches]
        )
        if not len(starts):
            return matches
        ends = starts + self.sizes[pattern_ids]
        pattern_texts = map(
            self._text.__getitem__, map(slice, *self._spans[:, pattern_ids].tolist())
        )
        is_exact_match = np.fromiter(
            map(operator.eq, words.phrases(starts, ends), pattern_texts), bool
        )
        matches = matches[
            :, is_exact_match & (words.text_of(starts) == words.text_of(ends - 1))
        ]
        return matches[:, np.argsort(matches[0])]
