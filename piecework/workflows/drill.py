"""Data loss drill: split a table, rebuild it, delete rows and check that the audit detects the loss.

Each stage runs in one transaction that also checkpoints its completion. An interrupted drill
resumes from the stored state alone and never resamples the rows to delete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions.hashing import DEFAULT_SEED
from piecework.layout import FRAGMENT_COL, Layout
from piecework.operators.constraints import enforce_constraints
from piecework.operators.fragment import count_rows, split
from piecework.operators.keyed import tally, union_all
from piecework.operators.rebuild import rebuild
from piecework.operators.sampling import sample_exact
from piecework.operators.verdicts import compare_counts, build_scorecard
from piecework.rules import TableRules
from piecework.sources.pieces import read_piece, read_pieces, replace_pieces
from piecework.sources.store import Snapshot, Store, Transaction
from piecework.workflows.auditing import REBUILT, REPORT, SUMMARY, store_audit
from piecework.workflows.loading import COUNTS, SOURCE, split_and_store

REBUILT_BEFORE = "RebuiltBefore"
COUNT_CHECK = "CountCheck"
DELETED = "Deleted"
DELETION_COUNTS = "DeletionCounts"
REBUILT_AFTER = "RebuiltAfter"

_PROGRESS_KEY = "drill"


@dataclass(frozen=True)
class FaultSpec:
    """The target piece and the number of random rows to delete, capped at the piece's row count."""

    fragment: str
    group: str
    rows: int
    seed: int = DEFAULT_SEED


class _Stage(NamedTuple):
    name: str
    work: Callable[[Transaction, Layout, FaultSpec], list[str]]


def run_drill(
    store: Store,
    source_df: DataFrame,
    rules: TableRules,
    layout: Layout,
    damage: FaultSpec,
    keep_source: bool = False,
    stop_after: str | None = None,
) -> Snapshot:
    """Run a new drill, overwriting the store's contents, and return the final snapshot.

    Raises ``ConstraintError`` before writing anything if the source violates the rules.
    ``keep_source`` also writes a copy of the source. ``stop_after`` names the last stage to run.
    """
    _validate_drill_inputs(source_df, rules, layout, damage)
    with store.transaction(from_empty=True) as txn:
        split_and_store(txn, source_df, layout, keep_source)
        txn.marks[_PROGRESS_KEY] = {
            "damage": asdict(damage),
            "stages": [],
            "tables": {},
        }
        _record_stage_progress(txn, "split", layout.group_names, attempt=1)
    return _run_pending_stages(store, layout, attempt=1, stop_after=stop_after)


def resume_drill(
    store: Store, layout: Layout, stop_after: str | None = None
) -> Snapshot:
    """Run the stages left unfinished by a previous attempt. No-op if the drill is complete."""
    marks = store.snapshot().marks
    if _PROGRESS_KEY not in marks:
        raise ValueError(f"no drill was started in {store.root}")
    return _run_pending_stages(
        store, layout, max(marks[_PROGRESS_KEY]["tables"].values()) + 1, stop_after
    )


def split_and_audit(
    store: Store, source_df: DataFrame, rules: TableRules, layout: Layout
) -> DataFrame:
    """Write the source and its pieces, audit them and return the scorecard, deleting nothing.

    Since no fault is injected, a single rebuild provides both the before and after counts.
    """
    enforce_constraints(source_df, rules)
    with store.transaction(from_empty=True) as txn:
        split_and_store(txn, source_df, layout, keep_source=True)
        store_audit(txn, read_pieces(txn, layout))
    rebuilt_count = count_rows(txn.read(REBUILT))
    return build_scorecard(
        _read_source_count(txn), rebuilt_count, rebuilt_count, txn.read(SUMMARY)
    )


def run_deletion_only(
    store: Store,
    source_df: DataFrame,
    rules: TableRules,
    layout: Layout,
    damage: FaultSpec,
) -> DataFrame:
    """Run only the split and delete stages, and return the deleted and remaining row counts."""
    _validate_drill_inputs(source_df, rules, layout, damage)
    with store.transaction(from_empty=True) as txn:
        replace_pieces(txn, split(source_df, layout))
        _sample_rows_to_delete(txn, layout, damage)
        _run_delete_stage(txn, layout, damage)
        _write_deletion_counts(txn, damage)
    return txn.read(DELETION_COUNTS)


def has_drill(store: Store) -> bool:
    """Return whether the store contains a drill, complete or not."""
    return _PROGRESS_KEY in store.snapshot().marks


def build_drill_scorecard(snapshot: Snapshot) -> DataFrame:
    """Compute the six metrics of a completed drill from its stored tables."""
    count_before, count_after = (
        count_rows(snapshot.read(name)) for name in (REBUILT_BEFORE, REBUILT_AFTER)
    )
    return build_scorecard(
        _read_source_count(snapshot), count_before, count_after, snapshot.read(SUMMARY)
    )


def get_drill_progress(snapshot: Snapshot) -> DataFrame:
    """Return each completed data table's ``record_count`` and the ``attempt`` that wrote it."""
    return union_all(
        count_rows(snapshot.read(name)).select(
            F.lit(name).alias("table_name"),
            "record_count",
            F.lit(attempt).alias("attempt"),
        )
        for name, attempt in snapshot.marks[_PROGRESS_KEY]["tables"].items()
    )


def _validate_drill_inputs(
    source_df: DataFrame, rules: TableRules, layout: Layout, damage: FaultSpec
) -> None:
    if (
        damage.fragment not in layout.fragment_names
        or damage.group not in layout.group_names
    ):
        raise ValueError(f"the layout has no piece {damage.fragment}_{damage.group}")
    enforce_constraints(source_df, rules)


def _run_pending_stages(
    store: Store, layout: Layout, attempt: int, stop_after: str | None
) -> Snapshot:
    for stage in _STAGES:
        progress = store.snapshot().marks[_PROGRESS_KEY]
        if stop_after in progress["stages"]:
            break
        if stage.name not in progress["stages"]:
            with store.transaction() as txn:
                completed_tables = stage.work(
                    txn, layout, FaultSpec(**progress["damage"])
                )
                _record_stage_progress(txn, stage.name, completed_tables, attempt)
    return store.snapshot()


def _record_stage_progress(
    change: Transaction, stage_name: str, tables: list[str], attempt: int
) -> None:
    change.marks[_PROGRESS_KEY]["stages"].append(stage_name)
    change.marks[_PROGRESS_KEY]["tables"].update(dict.fromkeys(tables, attempt))


def _read_source_count(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read(COUNTS)
        .where(F.col("table_name") == SOURCE)
        .select("record_count")
    )


def _run_prepare_stage(
    change: Transaction, layout: Layout, damage: FaultSpec
) -> list[str]:
    """Rebuild the intact pieces, verify the row count and save a copy of the rows to delete."""
    change.replace(REBUILT_BEFORE, rebuild(read_pieces(change, layout)))
    _sample_rows_to_delete(change, layout, damage)
    rebuilt_count = count_rows(change.read(REBUILT_BEFORE))
    change.replace(
        COUNT_CHECK, compare_counts(_read_source_count(change), rebuilt_count)
    )
    return [REBUILT_BEFORE, DELETED]


def _sample_rows_to_delete(
    change: Transaction, layout: Layout, damage: FaultSpec
) -> None:
    piece_df = change.read(damage.group).where(F.col(FRAGMENT_COL) == damage.fragment)
    change.replace(
        DELETED, sample_exact(piece_df, layout.key, damage.rows, damage.seed)
    )


def _run_delete_stage(
    change: Transaction, layout: Layout, damage: FaultSpec
) -> list[str]:
    sampled_df = change.read(DELETED).where(F.col(FRAGMENT_COL) == damage.fragment)
    change.delete(damage.group, sampled_df.select(*layout.piece_key))
    return [damage.group]


def _write_deletion_counts(change: Transaction, damage: FaultSpec) -> None:
    remaining_df = read_piece(change, damage.fragment, damage.group)
    counts_df = tally(
        {"deleted_count": change.read(DELETED), "remaining_count": remaining_df}, key=[]
    )
    change.replace(DELETION_COUNTS, counts_df)


def _run_audit_stage(
    change: Transaction, layout: Layout, damage: FaultSpec
) -> list[str]:
    """Detect missing rows using only the pieces; the copy of the deleted rows is just counted."""
    _write_deletion_counts(change, damage)
    store_audit(change, read_pieces(change, layout), REBUILT_AFTER)
    return [REBUILT_AFTER, REPORT, SUMMARY]


_STAGES = (
    _Stage("prepare", _run_prepare_stage),
    _Stage("delete", _run_delete_stage),
    _Stage("audit", _run_audit_stage),
)
