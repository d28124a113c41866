"""Compute repairs for corrupted or incomplete pieces. ``workflows.repair`` applies the results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import any_of
from piecework.layout import GROUP_COL, ColumnGroup, Layout, Pieces
from piecework.operators.audit import count_rows_per_key, holds, is_complete
from piecework.operators.fragment import fragment_for_key, split_by_key_range
from piecework.operators.graph import resolve_chains
from piecework.operators.keyed import (
    last_per_key,
    skew_safe_join,
    subtract_rows,
    union_all,
)
from piecework.operators.rebuild import rebuild_skew_safe
from piecework.operators.timeline import asof_join_backward
from piecework.sources.scratch import materialize


def build_repair_plan(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Return each key that needs repair in a piece, with its ``stored_rows`` and ``repair_action``.

    The action is ``insert`` for a missing key, ``delete`` for an unexpected key, and ``replace``
    for a key that is duplicated or whose values differ from the source.
    """
    layout = pieces.layout
    expected_df = split_by_key_range(source_df, layout)

    def build_group_plan(group: ColumnGroup, df: DataFrame) -> DataFrame:
        values = F.struct(*group.columns)
        frames = [
            df.select(*layout.piece_key, values.alias("_stored")),
            expected_df.select(*layout.piece_key, values.alias("_expected")),
        ]
        stored_count = F.count("_stored")
        action = (
            F.when(stored_count == 0, "insert")
            .when(F.count("_expected") == 0, "delete")
            .when(
                (stored_count > 1) | (F.max("_stored") != F.max("_expected")), "replace"
            )
        )
        return (
            union_all(frames)
            .groupBy(*layout.piece_key)
            .agg(stored_count.alias("stored_rows"), action.alias("repair_action"))
            .where(F.col("repair_action").isNotNull())
            .withColumn(GROUP_COL, F.lit(group.name))
        )

    return union_all(build_group_plan(group, df) for group, df in pieces)


def deduplicate_and_relocate(pieces: Pieces, arrival_col: str) -> tuple[Pieces, Pieces]:
    """Deduplicate each column group by key and move its rows to the correct fragment.

    Returns the retained rows, and the rejected rows with a ``reason``. The row with the latest
    ``arrival_col`` is retained, with ties broken by the greatest values. Duplicates are detected
    from the key columns alone, so full rows are compared only for duplicate keys.
    """
    layout = pieces.layout
    key = list(pieces.layout.key)
    in_range = fragment_for_key(layout).isNotNull()
    retained, rejected = {}, {}
    for group, df in pieces:
        duplicate_keys = materialize(
            df.where(in_range).groupBy(*key).count().where("count > 1")
        )
        duplicates_df = materialize(df.join(duplicate_keys, key, "left_semi"))
        latest_df = last_per_key(duplicates_df, key, [arrival_col, *group.columns])
        deduplicated_df = df.join(duplicate_keys, key, "left_anti").unionByName(
            latest_df
        )
        retained[group.name] = split_by_key_range(
            deduplicated_df.select(*df.columns), layout
        )
        out_of_range_df = df.where(~in_range).withColumn("reason", F.lit("no_range"))
        surplus_df = subtract_rows(duplicates_df, latest_df).withColumn(
            "reason", F.lit("surplus_copy")
        )
        rejected[group.name] = out_of_range_df.unionByName(surplus_df)
    return Pieces(layout, retained), Pieces(layout, rejected)


def merge_groups_by_key(pieces: Pieces) -> DataFrame:
    """Merge column groups into one row per key, setting ``reason`` if any is missing or duplicated."""
    layout = pieces.layout
    group_counts = [F.count_if(F.col(GROUP_COL) == name) for name in layout.group_names]
    reason = (
        F.when(any_of(count == 0 for count in group_counts), "orphan")
        .when(any_of(count > 1 for count in group_counts), "repeated_key")
        .alias("reason")
    )
    measure_aggs = (F.max(name).alias(name) for name in layout.measures)
    return pieces.stacked().groupBy(*layout.piece_key).agg(*measure_aggs, reason)


def best_effort_rebuild(
    pieces: Pieces, fill_col: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Return the rebuilt rows plus all orphan rows, distinguished by ``completeness``.

    Where the column group containing ``fill_col`` is missing, ``last_known`` is forward-filled with
    that column's latest stored value from at most ``tolerance`` earlier, taking the greatest on a
    tie. The filled value is kept separate from the measured column.
    """
    layout = pieces.layout
    key = pieces.layout.piece_key
    fill_group = next(group for group in layout.groups if fill_col in group.columns)
    known_df = (
        pieces[fill_group.name]
        .dropna(subset=[fill_col])
        .select(*key, F.col(fill_col).alias("value"))
    )
    incomplete_keys = materialize(
        count_rows_per_key(pieces).where(~is_complete(layout))
    )
    by = [name for name in key if name != time_col]
    asof_df = asof_join_backward(
        incomplete_keys.where(~holds(fill_group)), known_df, by, time_col, tolerance
    )
    filled_keys = asof_df.select(*key, F.col("earlier.value").alias("last_known"))
    orphan_keys = union_all(
        [filled_keys, incomplete_keys.where(holds(fill_group)).select(*key)]
    )
    # Use two inner joins because Spark cannot split hot keys in a full outer join.
    orphans_df = skew_safe_join(pieces.stacked(), orphan_keys, key).withColumn(
        "completeness", F.concat(F.lower(GROUP_COL), F.lit("_only"))
    )
    complete_df = rebuild_skew_safe(pieces, with_fragment=True)
    return union_all(
        [
            complete_df.withColumn("completeness", F.lit("complete")),
            orphans_df.drop(GROUP_COL),
        ]
    )


def resolve_corrections(corrections: DataFrame, layout: Layout) -> DataFrame:
    """Resolve each corrected ``old_vin`` to its ``final_vin``, ``hop_count`` and ``target_fragment``.

    Only a vehicle's latest correction with both VINs set is used. All three columns are null if its
    chain of corrections enters a cycle.
    """
    valid_corrections = corrections.dropna(subset=["old_vin", "new_vin"])
    latest_corrections = last_per_key(
        valid_corrections, ["old_vin"], ["corrected_at", "correction_id"]
    )
    resolved_df = resolve_chains(
        latest_corrections.select("old_vin", "new_vin").toDF("node", "next")
    )
    return resolved_df.withColumn(layout.range_column, F.col("end")).select(
        F.col("node").alias("old_vin"),
        F.col("end").alias("final_vin"),
        F.col("hops").cast("int").alias("hop_count"),
        fragment_for_key(layout).alias("target_fragment"),
    )
