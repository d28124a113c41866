"""Migrate pieces to new key ranges or column groups.

The original pieces are never modified. The new pieces are committed atomically once complete.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    KeyRange,
    Layout,
    Pieces,
    find_first_overlap,
)
from piecework.operators import mending
from piecework.operators.fragment import UNPLACED, fragment_for_key, split_columns
from piecework.operators.keyed import skew_safe_join, union_all
from piecework.operators.ranges import RangeColumns, range_join
from piecework.sources.pieces import read_pieces, replace_pieces
from piecework.sources.scratch import broadcast_if_small, materialize
from piecework.sources.store import Store, Transaction
from piecework.workflows.repair import VerificationError

UNPLACED_ROWS = "Unplaced"
MOVEMENTS = "Movements"
IRREGULAR = "Irregular"

# Up to this many disjoint ranges are inlined as a single expression to avoid a shuffle.
INLINE_RANGE_LIMIT = 64


def refragment(
    store: Store, pieces: Pieces, ranges_df: DataFrame, range_cols: RangeColumns
) -> DataFrame:
    """Write each row to every matching fragment in ``ranges_df``, or to ``Unplaced`` if none match.

    Returns the row count and distinct value count for each pair of old and new fragments. The new
    pieces are committed only if their row counts match these exactly.
    """
    old_pieces = pieces.map(
        lambda df: df.withColumnRenamed(FRAGMENT_COL, "old_fragment")
    )
    reassigned = _assign_fragments(old_pieces, ranges_df, range_cols)
    reassigned_df = reassigned.stacked_whole()
    is_assigned = F.col(FRAGMENT_COL).isNotNull()
    movements_df = reassigned_df.groupBy(
        GROUP_COL,
        "old_fragment",
        F.coalesce(FRAGMENT_COL, F.lit(UNPLACED)).alias("new_fragment"),
    ).agg(
        F.count("*").alias("record_count"),
        F.count_distinct(range_cols.value).alias("value_count"),
    )
    with store.transaction() as txn:
        replace_pieces(
            txn, reassigned.map(lambda df: df.where(is_assigned).drop("old_fragment"))
        )
        txn.replace(UNPLACED_ROWS, reassigned_df.where(~is_assigned).drop(FRAGMENT_COL))
        txn.replace(MOVEMENTS, movements_df)
        _verify_counts(txn, pieces.layout)
    return txn.read(MOVEMENTS)


def _assign_fragments(
    pieces: Pieces, ranges_df: DataFrame, range_cols: RangeColumns
) -> Pieces:
    ranges_df = ranges_df.select(FRAGMENT_COL, range_cols.low, range_cols.high)
    inline_ranges = tuple(
        KeyRange(*row) for row in ranges_df.take(INLINE_RANGE_LIMIT + 1)
    )
    if len(inline_ranges) <= INLINE_RANGE_LIMIT and not find_first_overlap(
        inline_ranges
    ):
        fragment_expr = fragment_for_key(replace(pieces.layout, ranges=inline_ranges))
        return pieces.map(lambda df: df.withColumn(FRAGMENT_COL, fragment_expr))
    values_df = union_all(df.select(range_cols.value) for _, df in pieces).distinct()
    assignments_df = range_join(values_df, ranges_df, range_cols).select(
        range_cols.value, FRAGMENT_COL
    )
    fragment_lookup = broadcast_if_small(materialize(assignments_df))
    return pieces.map(lambda df: df.join(fragment_lookup, range_cols.value, "left"))


def _verify_counts(txn: Transaction, layout: Layout) -> None:
    expected_df = txn.read(MOVEMENTS).select(GROUP_COL, "new_fragment", "record_count")
    actual_df = (
        read_pieces(txn, layout).stacked().select(GROUP_COL, FRAGMENT_COL, F.lit(-1))
    )
    mismatches_df = (
        expected_df.union(actual_df)
        .where(F.col("new_fragment") != UNPLACED)
        .groupBy(GROUP_COL, "new_fragment")
        .agg(F.sum("record_count").alias("shortfall"))
        .where(F.col("shortfall") != 0)
    )
    if not mismatches_df.isEmpty():
        raise VerificationError("the new pieces do not hold the rows that were moved")


def regroup(store: Store, pieces: Pieces, layout: Layout) -> Pieces:
    """Rewrite the pieces using the column groups of ``layout`` and return the stored result.

    A key is migrated only if it appears exactly once in every old group; otherwise its rows cannot
    be matched unambiguously. All rows for the remaining keys are written to ``Irregular``.
    """
    key_cols = layout.piece_key
    merged_df = materialize(mending.merge_groups_by_key(pieces))
    valid_df = merged_df.where(F.col("reason").isNull())
    invalid_keys = merged_df.where(F.col("reason").isNotNull()).select(
        *key_cols, "reason"
    )
    with store.transaction() as txn:
        regrouped = Pieces(layout, split_columns(valid_df, layout, [FRAGMENT_COL]))
        replace_pieces(txn, regrouped, scattered=True)
        txn.replace(
            IRREGULAR, skew_safe_join(pieces.stacked_whole(), invalid_keys, key_cols)
        )
    return read_pieces(txn, layout)
