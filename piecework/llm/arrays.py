"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# The two multipliers of the SplitMix64 finalizer, and its odd increment.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=np.int64
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def find_equal_pairs(
    keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join ``probes`` to the sorted ``keys``, returning probe indices and key indices."""
    first_match = np.searchsorted(keys, probes)
    match_counts = np.searchsorted(keys, probes, "right") - first_match
    return sizes_to_segment_ids(match_counts), ranges(first_match, match_counts)


class SpanHasher:
    """Computes a 64-bit polynomial rolling hash of any span of symbol hashes in constant time."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._prefixes = np.zeros(size, np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._prefixes[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
