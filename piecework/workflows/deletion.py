"""Delete rows from stored pieces by key, by vehicle or by age."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.hashing import checksum_agg
from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    PIECE_COL,
    Layout,
    Pieces,
    piece_name,
)
from piecework.operators.keyed import first_per_key, tally, union_all
from piecework.sources.pieces import read_pieces
from piecework.sources.scratch import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
    row_count,
)
from piecework.sources.store import Snapshot, Store, Transaction

REMOVED = "Removed"
RECEIPTS = "Receipts"

_ERASURE_KEY = "erasure"
_REQUEST_ORDER = ("requested_at", "request_id")


def delete_keys(store: Store, layout: Layout, targets_df: DataFrame) -> Pieces:
    """Delete keys from individual pieces, back up the rows to ``Removed`` and return the remainder.

    ``targets_df`` contains ``column_group``, ``fragment_name`` and the key columns. All rows with a
    listed key are deleted from that piece; sibling pieces are not modified.
    """
    targets_df = materialize(targets_df.select(GROUP_COL, *layout.piece_key).distinct())
    with store.transaction() as txn:
        removed_by_group = {
            name: txn.delete(
                name, targets_df.where(F.col(GROUP_COL) == name).drop(GROUP_COL)
            )
            for name in layout.group_names
        }
        # The delete only takes effect on commit, after this backup has been written.
        txn.append(REMOVED, Pieces(layout, removed_by_group).stacked_whole())
    return read_pieces(txn, layout)


def apply_deletion_requests(
    txn: Transaction, layout: Layout, requests_df: DataFrame
) -> None:
    """Apply deletion requests and append one receipt per request to ``Receipts``.

    A ``reading`` request matches one key in one piece. A ``vehicle`` request matches all rows with a
    given range column value. A row matched by several requests is attributed to the earliest.
    A key identifies its partition, so only vehicle requests require scanning the pieces.
    """
    requests_df = materialize(requests_df)

    def get_earliest_requests(kind: str, target_cols: list[str]) -> DataFrame:
        filtered_df = requests_df.where(F.col("request_kind") == kind).dropna(
            subset=target_cols
        )
        candidates_df = filtered_df.select(
            *target_cols, F.struct(*_REQUEST_ORDER).alias(f"_{kind}")
        )
        return materialize(first_per_key(candidates_df, target_cols, [f"_{kind}"]))

    reading_requests = get_earliest_requests("reading", [GROUP_COL, *layout.piece_key])
    vehicle_requests = get_earliest_requests("vehicle", [layout.range_column])
    request_id = F.least("_reading", "_vehicle")["request_id"]
    reading_lookup = broadcast_if_small(reading_requests)
    vehicle_lookup = broadcast_if_small(vehicle_requests)
    is_shuffled = not (
        is_broadcastable(reading_requests) and is_broadcastable(vehicle_requests)
    )

    def delete_from_group(group: str) -> DataFrame:
        in_group = F.col(GROUP_COL) == group
        target_keys = reading_requests.where(in_group).select(*layout.piece_key)
        if row_count(vehicle_requests):
            matched_df = txn.read(group).join(
                vehicle_lookup, layout.range_column, "left_semi"
            )
            target_keys = target_keys.union(matched_df.select(*layout.piece_key))
        joined_df = (
            txn.detach(group, target_keys)
            .join(reading_lookup.where(in_group), layout.piece_key, "left")
            .join(vehicle_lookup, layout.range_column, "left")
        )
        txn.append(group, joined_df.where(request_id.isNull()), scattered=is_shuffled)
        return joined_df.select(request_id.alias("request_id")).dropna()

    removed_by_group = {
        group.count_column: delete_from_group(group.name) for group in layout.groups
    }
    txn.append(
        RECEIPTS,
        tally({**removed_by_group, "_asked": requests_df}, ["request_id"]).drop(
            "_asked"
        ),
    )


def erase(
    store: Store,
    tables: Mapping[str, DataFrame],
    targets_df: DataFrame,
    identity_expr: Column,
) -> DataFrame:
    """Write the tables, excluding rows that match ``targets_df`` on ``identity_expr``.

    Returns the number of erased rows per target ``identity``, with one column per table. The store
    must be new, because earlier table versions remain readable. Retries are idempotent: if the store
    contains only an erasure of the same targets, the existing receipts are returned.
    """
    target_ids = materialize(
        targets_df.select(identity_expr.alias("identity")).dropna().distinct()
    )
    fingerprint = {
        "tables": sorted(tables),
        "targets": target_ids.agg(checksum_agg(target_ids.columns)).first()[0],
    }
    snapshot = store.snapshot()
    if snapshot.version == 1 and snapshot.marks.get(_ERASURE_KEY) == fingerprint:
        return snapshot.read(RECEIPTS)
    if snapshot.version:
        raise ValueError(
            f"{store.root} has earlier versions, which could keep erased rows"
        )
    target_lookup = broadcast_if_small(target_ids)
    tables_with_id = {
        name: df.withColumn("identity", identity_expr) for name, df in tables.items()
    }
    with store.transaction() as txn:
        for name, df in tables.items():
            retained_df = tables_with_id[name].join(
                target_lookup, "identity", "left_anti"
            )
            partition_cols = [FRAGMENT_COL] if FRAGMENT_COL in df.columns else []
            txn.replace(
                name, retained_df.select(*df.columns), partition_by=partition_cols
            )
        receipts_df = target_ids.join(
            tally(tables_with_id, ["identity"]), "identity", "left"
        )
        txn.replace(RECEIPTS, receipts_df.fillna(0, subset=list(tables)))
        txn.marks[_ERASURE_KEY] = fingerprint
    return txn.read(RECEIPTS)


def archive_table_name(group: str) -> str:
    return f"{group}Archive"


def archive(store: Store, layout: Layout, time_col: str, cutoff: datetime) -> Snapshot:
    """Move rows older than ``cutoff`` to each group's archive, partitioned by fragment and day.

    ``time_col`` is part of the key, so matching rows in all groups are archived together. The insert
    and delete share one transaction, so an interruption cannot lose or duplicate rows.
    """
    is_expired = F.col(time_col) < clock.timestamp_ntz_lit(cutoff)
    with store.transaction() as txn:
        for group in layout.group_names:
            detached_df = txn.detach(group, txn.read(group).where(is_expired))
            expired_df = detached_df.where(is_expired).withColumn(
                "day", F.col(time_col).cast("date")
            )
            txn.append(
                archive_table_name(group),
                expired_df,
                [FRAGMENT_COL, "day"],
                scattered=True,
            )
            txn.append(group, detached_df.where(~is_expired))
    return txn


def summarize_archive(snapshot: Snapshot, layout: Layout, time_col: str) -> DataFrame:
    """Return each piece's archived and live row counts, last archived time and first live time."""
    archives = Pieces(
        layout, {g: snapshot.read(archive_table_name(g)) for g in layout.group_names}
    )
    timestamp_dfs = [
        archives.stacked().select(piece_name(), F.col(time_col).alias("_archived")),
        read_pieces(snapshot, layout)
        .stacked()
        .select(piece_name(), F.col(time_col).alias("_live")),
    ]
    return (
        union_all(timestamp_dfs)
        .groupBy(PIECE_COL)
        .agg(
            F.count("_archived").alias("archived_count"),
            F.count("_live").alias("live_count"),
            F.max("_archived").alias(f"last_archived_{time_col}"),
            F.min("_live").alias(f"first_live_{time_col}"),
        )
    )
