"""Audit pieces and persist the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions.logic import explode_structs, make_struct, verdict
from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    PIECE_COL,
    Layout,
    Pieces,
    piece_name,
)
from piecework.operators import audit
from piecework.operators.fragment import count_rows
from piecework.operators.keyed import tally, union_all
from piecework.operators.rebuild import rebuild, rebuild_skew_safe
from piecework.operators.verdicts import build_scorecard
from piecework.sources.pieces import read_pieces
from piecework.sources.scratch import materialize
from piecework.sources.store import Snapshot, Store, Transaction
from piecework.workflows.deletion import REMOVED

REBUILT = "Rebuilt"
REPORT = "Report"
SUMMARY = "Summary"


def store_audit(
    txn: Transaction,
    pieces: Pieces,
    rebuilt_table: str = REBUILT,
    keys_repeat: bool = False,
) -> None:
    """Write the rebuilt table, orphan report and loss summary, overwriting any previous ones."""
    txn.replace(REPORT, audit.orphan_report(pieces))
    txn.replace(
        rebuilt_table, rebuild_skew_safe(pieces) if keys_repeat else rebuild(pieces)
    )
    txn.replace(SUMMARY, audit.loss_summary(txn.read(REPORT)))


def audit_and_score(store: Store, source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Audit externally stored pieces, persist the results and return the scorecard."""
    with store.transaction() as txn:
        store_audit(txn, pieces, keys_repeat=not pieces.colocated)
    rebuilt_count_df = count_rows(txn.read(REBUILT))
    return build_scorecard(
        count_rows(source_df), None, rebuilt_count_df, txn.read(SUMMARY)
    )


def audit_snapshot(snapshot: Snapshot, layout: Layout) -> DataFrame:
    """Count each piece's rows, missing keys, and missing keys not explained by a deletion."""
    pieces = read_pieces(snapshot, layout)
    removed_df = (
        snapshot.read(REMOVED) if REMOVED in snapshot else pieces.stacked().limit(0)
    )
    dfs_to_count = {group.count_column: df for group, df in pieces}
    dfs_to_count |= {
        f"_removed_{g.name}": removed_df.where(F.col(GROUP_COL) == g.name)
        for g in layout.groups
    }
    piece_metrics = (
        make_struct(
            piece_name=piece_name(F.lit(group.name)),
            record_count=F.sum(group.count_column),
            missing_count=F.count_if(~audit.holds(group)),
            unexplained_count=F.count_if(
                ~audit.holds(group) & (F.col(f"_removed_{group.name}") == 0)
            ),
        )
        for group in layout.groups
    )
    return (
        tally(dfs_to_count, layout.piece_key)
        .where(sum(F.col(group.count_column) for group in layout.groups) > 0)
        .groupBy(FRAGMENT_COL)
        .agg(explode_structs(piece_metrics))
        .drop(FRAGMENT_COL)
        .select(F.lit(snapshot.version).alias("store_version"), "*")
    )


def audit_alongside(
    store: Store, layout: Layout, writes: Mapping[str, Callable[[], object]]
) -> DataFrame:
    """Run the named writes sequentially, auditing the store during each and once more at the end.

    Each audit reads a snapshot of the latest version as of its start. No locks are taken, and
    uncommitted rows cannot appear as data loss. ``validation_result`` verifies this isolation: it
    is ``FAIL`` if a piece has more unexplained losses than in the previous audit.
    """

    def run_audit(snapshot: Snapshot, write_name: str) -> DataFrame:
        return materialize(
            audit_snapshot(snapshot, layout).withColumn("meanwhile", F.lit(write_name))
        )

    audit_dfs = []
    with ThreadPoolExecutor(1) as pool:
        for write_name, write_fn in writes.items():
            snapshot = store.snapshot()
            future = pool.submit(inheritable_thread_target(store.spark)(write_fn))
            audit_dfs.append(run_audit(snapshot, write_name))
            future.result()
    history_df = union_all([*audit_dfs, run_audit(store.snapshot(), "nothing")])
    unexplained_count = F.col("unexplained_count")
    previous_count = F.lag(unexplained_count).over(
        Window.partitionBy(PIECE_COL).orderBy("store_version")
    )
    validated_df = history_df.select(
        "*", verdict(unexplained_count <= F.coalesce(previous_count, unexplained_count))
    )
    return validated_df.orderBy("store_version", PIECE_COL)
