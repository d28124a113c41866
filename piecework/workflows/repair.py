"""Repair workflows for stored pieces. Every row that a repair removes is archived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions.hashing import checksum_agg
from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    ColumnGroup,
    Layout,
    Pieces,
    piece_name,
)
from piecework.operators import mending
from piecework.operators.fragment import split_by_key_range
from piecework.operators.keyed import anti_join_large_table, last_per_key
from piecework.operators.rebuild import rebuild
from piecework.sources.pieces import read_pieces, replace_pieces, stamped
from piecework.sources.scratch import broadcast_if_small, materialize
from piecework.sources.sieve import semi_join_keys
from piecework.sources.store import Store

REPLACED = "Replaced"
SET_ASIDE = "SetAside"


class VerificationError(RuntimeError):
    """The written data failed verification, so it was not committed."""


def restore_deleted_rows(
    store: Store, layout: Layout, group: ColumnGroup, deleted_df: DataFrame
) -> DataFrame:
    """Restore and return the latest row by ``deleted_at`` for each key missing from the group."""
    latest_df = materialize(
        last_per_key(deleted_df, layout.piece_key, ["deleted_at", *group.columns])
    )
    with store.transaction() as txn:
        missing_df = anti_join_large_table(
            latest_df, txn.read_near(group.name, latest_df), layout.piece_key
        )
        restored_df = materialize(
            missing_df.select(FRAGMENT_COL, *layout.columns_of(group))
        )
        txn.append(group.name, stamped(restored_df), scattered=True)
    return restored_df


def repair_from_source(store: Store, layout: Layout, source_df: DataFrame) -> DataFrame:
    """Reconcile the stored pieces with the source and return the executed repair plan.

    Only mismatched keys are modified, and their old rows are archived in ``Replaced``. The result
    is committed only if it rebuilds to exactly the source rows that fall within a key range.
    """
    expected_df = split_by_key_range(source_df, layout)
    action = F.col("repair_action")
    with store.transaction() as txn:
        plan_df = materialize(
            mending.build_repair_plan(source_df, read_pieces(txn, layout))
        )
        deleted_by_group = {}
        for group in layout.group_names:
            group_plan_df = plan_df.where(F.col(GROUP_COL) == group)
            keys_to_delete = group_plan_df.where(action != "insert").select(
                *layout.piece_key
            )
            keys_to_insert = group_plan_df.where(action != "delete").select(
                *layout.piece_key
            )
            deleted_by_group[group] = txn.delete(group, keys_to_delete)
            insert_df = semi_join_keys(expected_df, keys_to_insert)
            txn.append(group, stamped(insert_df), scattered=True)
        txn.append(REPLACED, Pieces(layout, deleted_by_group).stacked_whole())
        rebuilt_df = rebuild(read_pieces(txn, layout))
        checksum = checksum_agg(layout.columns)
        actual_checksum, expected_checksum = (
            rebuilt_df.agg(checksum).union(expected_df.agg(checksum)).collect()
        )
        if actual_checksum != expected_checksum:
            raise VerificationError("the repaired pieces do not rebuild to the source")
    return plan_df.select(piece_name(), *layout.key, "stored_rows", "repair_action")


def clean_and_store_pieces(store: Store, pieces: Pieces, arrival_col: str) -> Pieces:
    """Store one row per key in its correct fragment; quarantine the other rows in ``SetAside``."""
    cleaned, quarantined = mending.deduplicate_and_relocate(pieces, arrival_col)
    with store.transaction() as txn:
        replace_pieces(txn, cleaned, scattered=True)
        txn.append(SET_ASIDE, quarantined.stacked_whole())
    return read_pieces(txn, pieces.layout)


def apply_corrections(
    store: Store, layout: Layout, corrections_df: DataFrame
) -> DataFrame:
    """Rekey stored rows to their final VIN and its fragment, without deduplicating them.

    Returns each resolved correction with its ``moved_rows`` count. Rows are left unchanged if the
    correction chain runs into a cycle or its final VIN is outside every key range.
    """
    resolved_df = mending.resolve_corrections(corrections_df, layout)
    applicable_df = resolved_df.dropna(subset=["target_fragment"])
    vin_mapping_df = broadcast_if_small(
        applicable_df.withColumnRenamed("old_vin", "vin")
    )
    rekeyed_columns = {
        "vin": F.coalesce("final_vin", "vin"),
        FRAGMENT_COL: F.coalesce("target_fragment", FRAGMENT_COL),
    }
    with store.transaction() as txn:
        vin_counts_df = read_pieces(txn, layout).stacked().groupBy("vin").count()
        for group in layout.group_names:
            detached_df = txn.detach(
                group, txn.read(group).join(vin_mapping_df, "vin", "left_semi")
            )
            corrected_df = detached_df.join(vin_mapping_df, "vin", "left").withColumns(
                rekeyed_columns
            )
            txn.append(group, corrected_df, scattered=True)
    moved_counts_df = vin_counts_df.join(vin_mapping_df, "vin", "left_semi").toDF(
        "old_vin", "moved_rows"
    )
    return resolved_df.join(moved_counts_df, "old_vin", "left").fillna(
        {"moved_rows": 0}
    )
