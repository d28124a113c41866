"""Batch-level sparse suffix array operations, run on the executors by ``passages``.

A *window* is a word sequence of the minimum passage length. Its *head* is its minimizer, the
short n-gram with the smallest hash, and its *anchor* is the position of that n-gram. Identical
windows select the same anchor, and adjacent windows usually do, so only the suffixes starting at
anchors need to be sorted. An anchor's *context* is the span covered by all windows that selected it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from piecework.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    run_start_mask,
    mix64,
    sizes_to_segment_ids,
    ranges,
)
from piecework.llm.frames import ColumnBatch, to_list_array, to_struct_array
from piecework.llm.words import WHITESPACE_SPLIT, TokenizedTexts

_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, doubling the window on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class SparseSuffixMatcher:
    """Finds repeated windows of ``window`` words using minimizers of ``head`` words.

    At most ``run_limit`` suffixes per minimizer are sorted together, which limits the skew caused
    by very frequent passages.
    """

    window: int
    head: int
    run_limit: int

    def sample(self, texts: Sequence[bytes]) -> ColumnBatch:
        """Return each text's anchors, with their context bounds and the hashes used as sort keys."""
        words = TokenizedTexts(texts, WHITESPACE_SPLIT)
        span_hasher = SpanHasher(words.hashes())
        positions = np.arange(max(len(words) - self.head + 1, 0))
        head_hashes = span_hasher(positions, positions + self.head)
        packed_keys = (mix64(head_hashes) & ~_POSITION_MASK) | positions.astype(
            np.uint64
        )
        window_starts, end, _ = words.windows(self.window)
        minimizers = (
            _sliding_window_min(packed_keys, self.window - self.head + 1)[window_starts]
            & _POSITION_MASK
        )
        is_new_anchor = run_start_mask(minimizers)
        start = window_starts[is_new_anchor]
        anchor = minimizers[is_new_anchor].astype(np.int64)
        end = end[np.roll(is_new_anchor, -1)]
        text_offset = words.bounds[words.text_of(anchor)]
        anchors = to_struct_array(
            head=head_hashes[anchor].view(np.int64),
            context=span_hasher(start, end).view(np.int64),
            start=start - text_offset,
            anchor=anchor - text_offset,
            end=end - text_offset,
        )
        return {
            "anchors": to_list_array(anchors, np.searchsorted(anchor, words.bounds))
        }

    def compare_heads(self, batches: Iterator[dict]) -> Iterator[ColumnBatch]:
        """Compare adjacent anchors in batches sorted by head, context and position.

        An anchor with the same context as the previous one is a full duplicate, flagged ``later``.
        The first anchor of a context is flagged ``unsettled`` if its head has other contexts, or
        may have in another batch. These anchors are assigned a ``run``, the group in which their
        matches will be extended. A run is flagged ``partial`` if its head may have other runs.
        """
        for batch in batches:
            is_distinct = run_start_mask(
                batch["doc"], batch["variant"], batch["anchor"]
            )
            batch = {name: column[is_distinct] for name, column in batch.items()}
            is_duplicate = ~run_start_mask(batch["head"], batch["context"])
            context_starts = np.flatnonzero(~is_duplicate)
            head_ids = np.cumsum(run_start_mask(batch["head"][context_starts])) - 1
            context_counts = np.bincount(head_ids)
            is_partial = context_counts > self.run_limit
            is_partial[[0, -1]] = True

            run_starts = context_starts[
                np.arange(len(context_starts))
                - ranges(0, context_counts) % self.run_limit
            ]
            run_ids = np.zeros(len(context_starts), np.uint64)
            for column in ("doc", "variant", "anchor"):
                run_ids = mix64(run_ids + batch[column][run_starts].astype(np.uint64))
            context_ids = np.cumsum(~is_duplicate) - 1
            batch["run"] = run_ids.view(np.int64)[context_ids]
            batch["partial"] = is_partial[head_ids][context_ids]
            batch["unsettled"] = (
                ~is_duplicate
                & (is_partial | (context_counts > 1))[head_ids][context_ids]
            )
            batch["later"], batch["repeated"] = is_duplicate, is_duplicate | np.roll(
                is_duplicate, -1
            )
            keep_mask = batch["repeated"] | batch["unsettled"]
            yield {name: column[keep_mask] for name, column in batch.items()}

    def fetch(self, texts: Sequence[bytes], anchors: pa.Array) -> ColumnBatch:
        """Return each anchor's context text, split at the anchor into ``before`` and ``suffix``."""
        words = TokenizedTexts(texts, WHITESPACE_SPLIT)
        anchor_counts = anchors.value_lengths().to_numpy()
        flat_anchors = anchors.flatten()
        text_offset = np.repeat(words.bounds[:-1], anchor_counts)
        start, anchor, end = (
            text_offset + flat_anchors.field(n).to_numpy()
            for n in ("start", "anchor", "end")
        )
        phrases = list(words.phrases(np.append(start, anchor), np.append(anchor, end)))
        suffixes = to_struct_array(
            run=flat_anchors.field("run"),
            partial=flat_anchors.field("partial"),
            anchor=flat_anchors.field("anchor"),
            before=phrases[: len(flat_anchors)],
            # The trailing space keeps suffixes with the same leading words adjacent in byte order.
            suffix=[suffix + b" " for suffix in phrases[len(flat_anchors) :]],
        )
        return {"suffixes": to_list_array(suffixes, sizes_to_offsets(anchor_counts))}

    def extend(self, batches: Iterator[dict]) -> Iterator[ColumnBatch]:
        """Extend matches between sorted suffixes in both directions and yield the repeated spans.

        Each window has some words to the left of its anchor and the rest to the right. Two windows
        are equal if all adjacent suffixes between theirs share a long enough prefix and their
        words to the left also match. For a partial run, the first occurrence of each window is
        also emitted with a ``window`` hash, so that it can be matched against other runs.
        """
        for batch in batches:
            left = TokenizedTexts(batch["before"], WHITESPACE_SPLIT)
            right = TokenizedTexts(batch["suffix"], WHITESPACE_SPLIT)
            right_hashes = right.hashes()
            left_lengths = np.arange(self.window - self.head + 1)
            too_short = (
                self._common_prefixes(right_hashes, right.counts)[:, None]
                < self.window - left_lengths
            )
            lcp_intervals = np.cumsum(too_short, axis=0)

            min_left_length = self.window - right.counts
            window_counts = left.counts - min_left_length + 1
            row_ids = sizes_to_segment_ids(window_counts)
            left_length = ranges(min_left_length, window_counts)
            left_end = left.bounds[row_ids + 1]
            right_start = right.bounds[row_ids]
            left_span_hashes = SpanHasher(left.hashes())(
                left_end - left_length, left_end
            )
            interval_ids = (
                lcp_intervals[row_ids, left_length] * len(left_lengths) + left_length
            )
            is_duplicate, is_repeated = self._rank(
                batch, row_ids, interval_ids, left_span_hashes
            )

            start = batch["anchor"][row_ids] - left_length
            is_new_span = run_start_mask(row_ids, is_duplicate, is_repeated)
            rightmost = np.flatnonzero(is_new_span & is_repeated)
            leftmost = np.roll(is_new_span, -1) & is_repeated
            yield self._spans(
                batch,
                row_ids[rightmost],
                start[leftmost],
                start[rightmost],
                is_duplicate[rightmost],
                None,
            )

            is_partial = batch["partial"] | np.isin(batch["run"], batch["run"][[0, -1]])
            candidates = np.flatnonzero(is_partial[row_ids] & ~is_duplicate)
            right_end = right_start[candidates] + self.window - left_length[candidates]
            window_hashes = mix64(left_span_hashes[candidates]) + SpanHasher(
                right_hashes
            )(right_start[candidates], right_end)
            yield self._spans(
                batch,
                row_ids[candidates],
                start[candidates],
                start[candidates],
                is_duplicate[candidates],
                window_hashes,
            )

    def _common_prefixes(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in words, of each suffix and its predecessor."""
        padded = np.zeros((len(word_counts), self.window), np.uint64)
        padded[sizes_to_segment_ids(word_counts), ranges(0, word_counts)] = word_hashes
        return np.append(
            0, np.logical_and.accumulate(padded[1:] == padded[:-1], axis=1).sum(axis=1)
        )

    @staticmethod
    def _rank(
        batch: dict, row_ids: np.ndarray, *content_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the windows that also occur at an earlier position, and at any other position."""
        sort_keys = [batch[name] for name in ("anchor", "variant", "doc")]
        position_order = np.lexsort(sort_keys)
        row_ranks = np.empty(len(position_order), np.int64)
        row_ranks[position_order] = np.cumsum(
            run_start_mask(*(column[position_order] for column in sort_keys))
        )
        ranks = row_ranks[row_ids]
        order = np.lexsort((ranks, *content_keys))
        is_group_start = run_start_mask(*(column[order] for column in content_keys))
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(is_group_start) - 1
        earliest = ranks[order[is_group_start]][group_ids]
        latest = ranks[order[np.roll(is_group_start, -1)]][group_ids]
        return ranks > earliest, latest > earliest

    def _spans(
        self,
        batch: dict,
        row_ids: np.ndarray,
        first_start: np.ndarray,
        last_start: np.ndarray,
        is_duplicate: np.ndarray,
        window_hashes: np.ndarray | None,
    ) -> ColumnBatch:
        return {
            "doc": batch["doc"][row_ids],
            "variant": batch["variant"][row_ids],
            "start": first_start,
            "end": last_start + self.window,
            "later": is_duplicate,
            "window": (
                pa.nulls(len(row_ids))
                if window_hashes is None
                else window_hashes.view(np.int64)
            ),
        }
