"""Incrementally refresh the rebuilt table and the orphan report as new rows arrive.

The cost of a step depends on its batch size, not on the size of the history. Only partitions for
days with late-arriving rows are read, only the report's partitions for those days are rewritten,
and running totals are carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.logic import any_of
from piecework.layout import FRAGMENT_COL, Layout, Pieces
from piecework.operators.audit import (
    find_losses_from_counts,
    orphan_report,
    orphan_report_row_count,
)
from piecework.operators.keyed import replicate_rows, tally
from piecework.operators.rebuild import join_column_groups, rebuild, rebuilt_row_count
from piecework.sources import scratch
from piecework.sources.pieces import append_pieces
from piecework.sources.store import Store, Transaction
from piecework.workflows.auditing import REBUILT, REPORT

HISTORY = "RefreshHistory"

_PROGRESS_KEY = "refresh"
_INITIAL_PROGRESS = {"step": 0, "newest": -1, "rebuilt_count": 0, "orphan_count": 0}
_METRIC_COLUMNS = ("arrived_count", "rebuilt_count", "orphan_count", "healed_count")


def refresh_incrementally(store: Store, step: int, batch: Pieces, time: str) -> None:
    """Ingest the batch for one numbered step. Rerunning a completed step is a no-op.

    Appends newly matched rows to ``Rebuilt``, updates ``Report`` and records the step's metrics in
    ``RefreshHistory``. ``time`` is the key's time column. A row newer than the high-water mark
    cannot match a stored row, so only the few late-arriving rows are looked up.
    """
    progress = store.snapshot().marks.get(_PROGRESS_KEY, _INITIAL_PROGRESS)
    if step <= progress["step"]:
        return
    layout = batch.layout
    key_cols = batch.layout.piece_key
    with scratch.scope(), store.transaction() as txn:
        if _PROGRESS_KEY in txn.marks:
            late_df = batch.stacked().where(
                clock.to_micros(F.col(time)) <= progress["newest"]
            )
            late_keys = scratch.materialize(late_df.select(*key_cols).distinct())
            existing = _read_pieces_for_keys(txn, layout, late_keys)
            txn.delete(REPORT, late_keys)
            append_pieces(txn, batch)
        else:
            existing = batch.map(lambda df: df.limit(0))
            _start(txn, batch)
        has_new_row = any_of(F.col(f"_new_{group}") for group in layout.group_names)
        txn.append(
            REBUILT,
            join_column_groups(_union_with_arrivals(existing, batch)).where(
                has_new_row
            ),
        )
        key_counts = scratch.materialize(_count_changed_keys(existing, batch))
        txn.append(
            REPORT,
            replicate_rows(find_losses_from_counts(key_counts, layout), "error_count"),
            scattered=True,
        )

        txn.marks[_PROGRESS_KEY] = next_progress = _compute_next_progress(
            progress, key_counts, layout, time
        ) | {"step": step}
        metric_cols = (
            F.lit(next_progress[name]).cast("long").alias(name)
            for name in _METRIC_COLUMNS
        )
        single_row_df = store.spark.range(1, numPartitions=1)
        txn.append(
            HISTORY, single_row_df.select(F.lit(step).alias("step"), *metric_cols)
        )


def _start(txn: Transaction, batch: Pieces) -> None:
    groups = batch.layout.group_names
    if any(group in txn for group in groups):
        raise ValueError(
            f"{txn.store.root} holds pieces that did not come through a refresh"
        )
    append_pieces(txn, batch)
    txn.create(REBUILT, rebuild(batch).schema)
    txn.create(
        REPORT, orphan_report(batch).schema, [FRAGMENT_COL], txn.periods(groups[0])
    )


def _read_pieces_for_keys(
    txn: Transaction, layout: Layout, keys_df: DataFrame
) -> Pieces:
    key_lookup = scratch.broadcast_if_small(keys_df)
    pruned_pieces = Pieces(
        layout, {group: txn.read_near(group, keys_df) for group in layout.group_names}
    )
    return pruned_pieces.map(
        lambda df: df.join(key_lookup, keys_df.columns, "left_semi")
    )


def _union_with_arrivals(existing: Pieces, batch: Pieces) -> Pieces:
    """Union the existing and incoming rows, flagging the incoming ones with ``_new_<group>``."""

    def union_group(group: str) -> DataFrame:
        existing_df = existing[group].withColumn(f"_new_{group}", F.lit(False))
        return existing_df.unionByName(
            batch[group].withColumn(f"_new_{group}", F.lit(True))
        )

    return Pieces(batch.layout, {group: union_group(group) for group in batch.frames})


def _count_changed_keys(existing: Pieces, batch: Pieces) -> DataFrame:
    """Return updated row counts for each key in the batch, with its prior rebuilt and report counts."""
    layout = batch.layout
    existing_dfs = {group.count_column: df for group, df in existing}
    new_dfs = {f"_new_{group.count_column}": df for group, df in batch}
    return tally(existing_dfs | new_dfs, layout.piece_key).select(
        *layout.piece_key,
        *((F.col(name) + F.col(f"_new_{name}")).alias(name) for name in existing_dfs),
        sum(map(F.col, new_dfs)).alias("arrived"),
        rebuilt_row_count(layout).alias("rebuilt_before"),
        orphan_report_row_count(layout).alias("reported_before"),
    )


def _compute_next_progress(
    progress: dict, key_counts: DataFrame, layout: Layout, time: str
) -> dict:
    reported_count = orphan_report_row_count(layout)
    totals = scratch.collect_aggregates(
        key_counts,
        F.max(clock.to_micros(F.col(time))),
        F.sum("arrived"),
        F.sum(rebuilt_row_count(layout) - F.col("rebuilt_before")),
        F.sum(reported_count - F.col("reported_before")),
        F.sum(F.when(reported_count == 0, F.col("reported_before"))),
    )
    max_event_time, arrived_count, rebuilt_delta, orphan_delta, resolved_count = (
        total or 0 for total in totals
    )
    return {
        "newest": max(max_event_time, progress["newest"]),
        "arrived_count": arrived_count,
        "rebuilt_count": progress["rebuilt_count"] + rebuilt_delta,
        "orphan_count": progress["orphan_count"] + orphan_delta,
        "healed_count": resolved_count,
    }
