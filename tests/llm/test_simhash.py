from random import Random

import numpy as np
import pytest

from piecework.llm import gray_index
from piecework.llm.gray_index import GrayIndex, gray_rank
from piecework.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from piecework.sources import scratch
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    collect_sorted,
    create_documents_df_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def generate_clustered_fingerprints(count, centres, bit_positions=range(64)):
    """Return distinct fingerprints, each a cluster centre with up to six of ``bit_positions`` flipped."""
    rng = Random(count)
    centre_fingerprints = [rng.getrandbits(64) for _ in range(centres)]
    masks = (
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(7)))
        for _ in range(count)
    )
    return sorted({rng.choice(centre_fingerprints) ^ mask for mask in masks})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 3, 9])
def test_index_pairs_match_brute_force_within_each_group(distance):
    fingerprints = np.array(generate_clustered_fingerprints(900, centres=5), np.uint64)
    index = GrayIndex(fingerprints % 3, fingerprints)
    indexed = index.fingerprints.tolist()
    actual = [
        pair for a, b in index.links(distance) for pair in zip(b.tolist(), a.tolist())
    ]
    near_pairs = brute_force.find_near_duplicate_pairs(
        dict(enumerate(indexed)), distance
    )
    assert sorted(actual) == [
        (a, b) for a, b in near_pairs if indexed[a] % 3 == indexed[b] % 3
    ]


@pytest.mark.parametrize("centres, bits", [(1, 12), (1, 24), (1, 64), (2, 14), (7, 10)])
def test_spanning_links_preserve_connected_components(centres, bits):
    fingerprints = generate_clustered_fingerprints(1200, centres, range(bits))
    groups = np.array([fingerprint % 7 == 0 for fingerprint in fingerprints])
    src, dst = GrayIndex(groups, np.array(fingerprints, np.uint64)).spanning_links(3)
    near_pairs = brute_force.find_near_duplicate_pairs(
        dict(zip(fingerprints, fingerprints))
    )
    same_group_pairs = [(x, y) for x, y in near_pairs if (x % 7 == 0) == (y % 7 == 0)]
    expected = brute_force.find_connected_components(fingerprints, same_group_pairs)
    assert (
        brute_force.find_connected_components(
            fingerprints, zip(src.tolist(), dst.tolist())
        )
        == expected
    )


def test_spanning_links_skip_most_pairs_in_dense_cluster(monkeypatch):
    index = GrayIndex(np.zeros(2**12), np.arange(2**12, dtype=np.uint64))
    pair_counts = []
    original_unite = gray_index._unite
    monkeypatch.setattr(
        gray_index,
        "_unite",
        lambda r, a, b: pair_counts.append(len(a)) or original_unite(r, a, b),
    )
    assert len(index.spanning_links(3)[0]) == 2**12 - 1
    assert 20 * sum(pair_counts) < sum(len(a) for a, _ in index.links(3))


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = np.array(
        generate_clustered_fingerprints(500, 1, range(20, 64))
        + generate_clustered_fingerprints(60, 9),
        np.uint64,
    )
    fingerprints = fingerprints.view(np.int64).tolist()
    edges_df = link_fingerprints(
        create_df(spark, "fingerprint long", zip(fingerprints)), cell_capacity=40
    )
    expected = brute_force.find_connected_components(
        fingerprints,
        brute_force.find_near_duplicate_pairs(dict(zip(fingerprints, fingerprints))),
    )
    assert (
        brute_force.find_connected_components(fingerprints, edges_df.collect())
        == expected
    )
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100


def test_groups_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    words = generate_text("drifting", 900).split()
    sliding_windows = [
        " ".join(words[start : start + 600]) for start in range(0, 120, 2)
    ]
    texts = [
        *sliding_windows,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        *["the same"] * 30,
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints)
    )
    actual = collect_sorted(
        group_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    )
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ] == [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
    ]
    rows += [(None, "twice"), (None, "no id"), (7, None), (8, "")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_documents_df_with_ids(spark, rows))
    ).collect()
    expected = {rows[1], (5, "twice"), (5, "same id"), (None, "no id"), (7, None)}
    assert (
        len(deduplicated) == len(expected)
        and {(row.doc_id, row.text) for row in deduplicated} == expected
    )
    assert_columns_preserved(deduplicated[0])


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
