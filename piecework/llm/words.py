"""Vectorized word tokenization and hashing for batches of texts.

All separators are ASCII, so UTF-8 text can be split at the byte level without decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from piecework.llm.arrays import sizes_to_offsets, mix64, ranges

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_SPACE = ord(" ")


class WordSplitConfig:
    """Rules for splitting text into words.

    ``separators`` and ``marks`` are regex character classes over bytes. Consecutive marks (such as
    punctuation) form a separate word. If ``fold_case`` is true, A-Z are lowercased.
    """

    def __init__(self, separators: bytes, fold_case: bool, marks: bytes | None = None):
        all_bytes = bytes(range(256))
        self.spelling = re.sub(
            separators, b" ", all_bytes.lower() if fold_case else all_bytes
        )
        mark_bytes = set(b"".join(re.findall(marks, all_bytes))) if marks else set()
        self.kinds = bytes(
            0 if b == _SPACE else 2 if b in mark_bytes else 1 for b in self.spelling
        )


_WHITE_SPACE = rb"[\x20\x09-\x0D]"
_NOT_ALPHANUMERIC = rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

WHITESPACE_SPLIT = WordSplitConfig(_WHITE_SPACE, fold_case=False)
WHITESPACE_SPLIT_CASEFOLD = WordSplitConfig(_WHITE_SPACE, fold_case=True)
ALPHANUMERIC_SPLIT = WordSplitConfig(_NOT_ALPHANUMERIC, fold_case=True)
WORD_PUNCT_SPLIT = WordSplitConfig(
    rb"[\x20\x09]", fold_case=False, marks=_NOT_ALPHANUMERIC
)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte offset ``origins[t]`` and
    has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], split_config: WordSplitConfig):
        raw = b" ".join([b"", *texts, b" " * _LANE_BYTES])
        self.data = raw.translate(split_config.spelling)
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        byte_classes = np.frombuffer(raw.translate(split_config.kinds), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each given word (all by default), reading eight bytes at a time."""
        starts = self.starts[word_indices]
        sizes = self.ends[word_indices] - starts
        hashes = mix64(self._lanes(starts, sizes)) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > _LANE_BYTES)
        extra_lanes = (sizes[long_words] - 1) // _LANE_BYTES
        lane_words = np.repeat(long_words, extra_lanes)
        lane_offsets = _LANE_BYTES * ranges(1, extra_lanes)
        lane_hashes = mix64(
            self._lanes(
                starts[lane_words] + lane_offsets, sizes[lane_words] - lane_offsets
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(lane_hashes + lane_offsets.astype(np.uint64)),
            sizes_to_offsets(extra_lanes)[:-1],
        )
        return mix64(hashes)

    def windows(self, size: int, or_whole: bool = False) -> tuple[np.ndarray, ...]:
        """Return the start indices, end indices and per-text counts of all ``size``-word windows.

        Windows never cross text boundaries. If ``or_whole`` is true, a text with at least one but
        fewer than ``size`` words is treated as a single window.
        """
        sizes = np.clip(self.counts, 1 if or_whole else size, size)
        window_counts = np.maximum(self.counts - sizes + 1, 0)
        starts = ranges(self.bounds[:-1], window_counts)
        return starts, starts + np.repeat(sizes, window_counts), window_counts

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words in the index range ``[start, end)``, joined by single spaces."""
        return b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return ``phrase`` for many spans at once, at the cost of one pass over all the texts."""
        text, offsets = self.single_spaced()
        spans = map(
            slice, offsets[starts].tolist(), np.maximum(offsets[ends] - 1, 0).tolist()
        )
        return map(text.__getitem__, spans)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their byte offsets (including spaces)."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != _SPACE
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def _lanes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return unaligned_view[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
