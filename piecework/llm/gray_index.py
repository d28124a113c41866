"""A hierarchical index of Gray-ordered 64-bit fingerprints for Hamming-distance search.

Based on Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015). Fingerprints adjacent in Gray order share many
bits. Each node stores the bits common to all fingerprints in its subtree, and its children store
only their additional bits. A search accumulates the distance as it descends and prunes a subtree
as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from piecework.llm.arrays import run_start_mask, mix64, sizes_to_segment_ids, ranges

_FAN_OUT = 4
_PROBE_BATCH_SIZE = 2**16
# Cumulative sampling rates: by the end of each pass, 1 in N fingerprints has been sampled.
_PASSES = (256, 64, 16, 4, 1)


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each value in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


@dataclass
class _TreeLevel:
    """The nodes at one tree height. ``children`` holds their offsets into the level below."""

    masks: np.ndarray
    patterns: np.ndarray
    last_leaves: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per group of fingerprints. Searches only match within a group."""

    def __init__(self, groups: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), groups))
        self.fingerprints = fingerprints[order]
        self._trees = tree_ids = np.cumsum(run_start_mask(groups[order])) - 1
        full_masks = np.full(len(order), 2**64 - 1, np.uint64)
        self._levels = [
            _TreeLevel(full_masks, self.fingerprints, np.arange(len(order)))
        ]
        while not run_start_mask(tree_ids).all():
            first_children = np.flatnonzero(
                ranges(0, np.bincount(tree_ids)) % _FAN_OUT == 0
            )
            self._levels.append(self._factor_out(self._levels[-1], first_children))
            tree_ids = tree_ids[first_children]

    @staticmethod
    def _factor_out(child_level: _TreeLevel, first_children: np.ndarray) -> _TreeLevel:
        """Build the parent level, moving the bits shared by siblings up into their parent."""
        children = np.append(first_children, len(child_level.masks))
        parents = sizes_to_segment_ids(np.diff(children))
        patterns = child_level.patterns[first_children]
        matching_bits = child_level.masks & ~(child_level.patterns ^ patterns[parents])
        masks = np.bitwise_and.reduceat(matching_bits, first_children)
        child_level.masks &= ~masks[parents]
        return _TreeLevel(
            masks, patterns, child_level.last_leaves[children[1:] - 1], children
        )

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all pairs within ``max_distance``.

        Each pair holds two indices into ``fingerprints``, lower index first.
        """
        positions = np.arange(len(self.fingerprints))
        return self._search(positions, positions, max_distance)

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, with the same connected components as ``links``.

        A cluster of near-duplicates has far more pairs than are needed to connect it. Probes are
        therefore drawn in growing samples, and once a component covers most of a tree, its members
        are no longer used as probes. The remaining fingerprints then search the whole tree, which
        finds every edge into that component (Sutton, Ben-Nun and Barak, "Optimizing parallel graph
        connectivity computation via subgraph sampling", 2018).
        """
        positions = np.arange(len(self.fingerprints))
        roots = positions.copy()
        sample_hashes = mix64(self.fingerprints)
        tree_sizes = np.bincount(self._trees)[self._trees]
        searched_after = np.full(len(positions), len(positions))
        for modulus in _PASSES:
            in_majority = 2 * np.bincount(roots)[roots] > tree_sizes
            has_majority = np.bincount(self._trees, in_majority)[self._trees] > 0
            after = np.where(has_majority, -1, positions)
            probes = np.flatnonzero(
                (sample_hashes % modulus == 0) & ~in_majority & (after < searched_after)
            )
            searched_after[probes] = after[probes]
            for a, b in self._search(probes, after, max_distance):
                roots = _unite(roots, a, b)
        is_linked = roots != positions
        return self.fingerprints[is_linked], self.fingerprints[roots[is_linked]]

    def _search(
        self, probes: np.ndarray, after: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, match) pairs from the same tree where ``match > after[probe]``.

        The traversal is depth-first, so memory use stays low even when few probes are pruned.
        """
        initial_distances = np.zeros(len(probes), np.uint8)
        stack = [
            (len(self._levels) - 1, probes, self._trees[probes], initial_distances)
        ]
        while stack:
            height, probes, nodes, distances = stack.pop()
            level = self._levels[height]
            diff_bits = (
                self.fingerprints[probes] ^ level.patterns[nodes]
            ) & level.masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            keep = (distances <= max_distance) & (
                level.last_leaves[nodes] > after[probes]
            )
            probes = probes[keep]
            nodes = nodes[keep]
            distances = distances[keep]
            if height == 0:
                yield probes, nodes
                continue
            for start in range(0, len(probes), _PROBE_BATCH_SIZE):
                batch = slice(start, start + _PROBE_BATCH_SIZE)
                first_child = level.children[nodes[batch]]
                sizes = level.children[nodes[batch] + 1] - first_child
                repeated = probes[batch].repeat(sizes), distances[batch].repeat(sizes)
                stack.append(
                    (height - 1, repeated[0], ranges(first_child, sizes), repeated[1])
                )


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair in ``a`` and ``b`` and return the lowest index in every node's component."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
