"""Test that key sets too large to broadcast do not cause a full-table shuffle."""

import pytest

from piecework.fleet import LAYOUT
from piecework.operators.fragment import split
from piecework.operators.rebuild import rebuild
from piecework.sources import sieve
from piecework.sources.pieces import read_pieces, save_pieces
from piecework.workflows import repair
from tests.support import (
    assert_same_rows,
    bag,
    create_df,
    create_logs_df,
    measured,
    reading,
)

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_loses_no_rows_at_any_saturation(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    df = create_df(spark, "n int", [(n,) for n in [None, *range(3000)] * 2])
    matching_keys = [(n,) for n in range(0, 3000, 10)]
    keys_df = create_df(
        spark, "n long", [*matching_keys, *matching_keys, (None,), (2**40,)]
    )
    candidates, non_matches = map(bag, sieve.split_by_bloom_filter(df, keys_df))
    assert candidates + non_matches == bag(df)
    assert {*matching_keys, (None,)}.isdisjoint(non_matches)
    assert_same_rows(sieve.semi_join_keys(df, keys_df), matching_keys * 2)


def test_delete_avoids_full_table_shuffle(spark, store):
    store.save("t", spark.range(10_000).selectExpr("id", "id % 3 AS part"), ["part"])
    with measured(spark) as metrics, store.transaction() as txn:
        deleted_rows = txn.delete("t", spark.range(0, 10_000, 50)).collect()
    assert_same_rows(deleted_rows, [(n, n % 3) for n in range(0, 10_000, 50)])
    assert_same_rows(store.read("t"), [(n, n % 3) for n in range(10_000) if n % 50])
    assert metrics.shuffled_rows < 2_000


def test_repair_shuffles_full_pieces_only_for_planning_and_verification(spark, store):
    source_rows = [reading(n) for n in range(1, 3001)]
    corrupted_rows = [reading(1, speed=1, temp=1), *source_rows[2:], reading(9000)]
    save_pieces(store, split(create_logs_df(spark, corrupted_rows), LAYOUT))
    with measured(spark) as metrics:
        repair_plan_df = repair.repair_from_source(
            store, LAYOUT, create_logs_df(spark, source_rows)
        )
    assert_same_rows(
        repair_plan_df.select("repair_action"),
        [("replace",), ("insert",), ("delete",)] * 2,
    )
    assert_same_rows(rebuild(read_pieces(store.snapshot(), LAYOUT)), source_rows)
    assert metrics.shuffled_rows < 6.5 * len(source_rows)
