"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import timedelta
from itertools import combinations, count


def compute_batch_outcomes(
    feed: Iterable[tuple], stored_keys: Iterable[tuple]
) -> list[tuple]:
    """Simulate sequential batch inserts. Rows are a batch id plus six columns; keys are (ts, vin)."""
    batches = defaultdict(list)
    for batch_id, *reading in feed:
        batches[batch_id].append(reading)
    existing_keys, outcomes = set(stored_keys), []
    for batch_id, rows in sorted(batches.items()):
        batch_keys = {(ts, vin) for ts, vin, *_ in rows}
        if any(None in row or len(row[1]) > 20 or len(row[4]) > 100 for row in rows):
            outcome = "invalid"
        elif len(batch_keys) < len(rows):
            outcome = "repeated_key"
        elif batch_keys & existing_keys:
            outcome = "stored_key"
        else:
            outcome = "accepted"
            existing_keys |= batch_keys
        outcomes.append((batch_id, len(rows), outcome))
    return outcomes


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def find_incidents(lost_readings: list[tuple]) -> list[tuple]:
    """Cluster lost (ts, vin, location) readings into incidents by comparing every pair."""
    edges = (
        (a, b)
        for a, b in combinations(lost_readings, 2)
        if (a[1] == b[1] or a[2] == b[2]) and abs(a[0] - b[0]) <= timedelta(minutes=5)
    )
    incidents = []
    for rows in find_connected_components(lost_readings, edges):
        timestamps, vins, locations = zip(*rows)
        incidents.append(
            (
                *min(rows)[:2],
                max(timestamps),
                len(rows),
                len(set(vins)),
                len(set(locations)),
            )
        )
    return incidents


def minimax_ranges(values: Iterable, parts: int) -> list[tuple]:
    """Split values into at most ``parts`` ranges by linear search for the minimum capacity."""
    value_counts = sorted(Counter(values).items())
    if not value_counts:
        return []
    for capacity in count(max(weight for _, weight in value_counts)):
        ranges = []
        for value, weight in value_counts:
            if not ranges or ranges[-1][-1] + weight > capacity:
                ranges.append((len(ranges) + 1, value, value, 0, 0))
            range_id, low, _, distinct_count, row_count = ranges[-1]
            ranges[-1] = (range_id, low, value, distinct_count + 1, row_count + weight)
        if len(ranges) <= parts:
            return ranges


def compute_roc_auc(positives: list[float], negatives: list[float]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    positive_counts = Counter(positives)
    negative_counts = Counter(negatives)
    wins = negatives_below = 0
    for score in sorted(positive_counts | negative_counts):
        wins += positive_counts[score] * (negatives_below + negative_counts[score] / 2)
        negatives_below += negative_counts[score]
    return wins / len(positives) / len(negatives)
