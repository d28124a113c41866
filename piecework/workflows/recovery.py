"""Recover from a failed audit without the source table by reconciling orphan rows in stages.

A single per-key row count identifies the keys that any stage can affect. The stages run only on
those keys, and all other rows are copied through unchanged. Every row is rewritten once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import all_of, explode_structs, make_struct, verdict
from piecework.layout import FRAGMENT_COL, GROUP_COL, STORED_AT_COL, Layout, Pieces
from piecework.operators import mending
from piecework.operators.audit import (
    count_rows_per_key,
    holds,
    is_complete,
    orphan_report_row_count,
)
from piecework.operators.fragment import fragment_for_key, split_by_key_range
from piecework.operators.keyed import anti_join_large_table, last_per_key, union_all
from piecework.operators.rebuild import rebuilt_row_count
from piecework.operators.timeline import find_one_to_one_matches
from piecework.sources.pieces import choose_time_partitioning, read_pieces
from piecework.sources.scratch import broadcast_if_small, materialize, row_count
from piecework.sources.sieve import split_by_bloom_filter
from piecework.sources.store import Store
from piecework.workflows.auditing import store_audit
from piecework.workflows.repair import SET_ASIDE

RECOVERY_LOG = "RecoveryLog"
STAGES = "RecoveryStages"


def recover_pieces(
    store: Store,
    pieces: Pieces,
    backup_df: DataFrame,
    normalize_expr: Column,
    max_drift: timedelta,
) -> DataFrame:
    """Recover the pieces of two column groups, overwrite the store with them and run an audit.

    Returns the row and orphan counts after each stage:

    - ``restored``: keys missing from the first group are restored from their latest ``backup_df`` row;
    - ``respelt``: the range column is replaced with ``normalize_expr``;
    - ``moved``: rows move to the fragment for their key, or to ``SetAside`` if there is none;
    - ``retimed``: an orphan in the second group takes the timestamp of an orphan in the first, if
      they match one-to-one within ``max_drift``;
    - ``deduplicated``: the latest row per key is kept, and the rest are written to ``SetAside``.

    ``RecoveryLog`` records the old and new key of every restored or re-keyed row.
    """
    layout = pieces.layout
    key_cols = pieces.layout.piece_key
    first_group, second_group = layout.groups
    latest_backups = materialize(
        last_per_key(backup_df, key_cols, ["deleted_at", *first_group.columns])
    )
    affected_keys = _find_affected_keys(pieces, latest_backups, normalize_expr)
    candidate_dfs, unaffected_dfs = {}, {}
    for group, df in pieces:
        candidate_dfs[group.name], unaffected_dfs[group.name] = split_by_bloom_filter(
            df, affected_keys
        )
    unaffected_count = pieces[first_group.name].count() - row_count(
        candidate_dfs[first_group.name]
    )
    key_counts = {
        "found": materialize(count_rows_per_key(Pieces(layout, candidate_dfs)))
    }

    missing_df = anti_join_large_table(
        latest_backups, key_counts["found"].where(holds(first_group)), key_cols
    )
    restored_df = materialize(missing_df.withColumnRenamed("deleted_at", STORED_AT_COL))
    restored_counts = restored_df.select(
        *key_cols, F.lit(1).alias(first_group.count_column)
    )
    key_counts["restored"] = _merge_key_counts(
        layout, key_counts["found"], restored_counts
    )
    normalized_counts = key_counts["restored"].withColumn(
        layout.range_column, normalize_expr
    )
    key_counts["respelt"] = _merge_key_counts(layout, normalized_counts)
    key_counts["moved"] = _merge_key_counts(
        layout, split_by_key_range(key_counts["respelt"], layout)
    )

    orphans_df = key_counts["moved"].where(~is_complete(layout))
    match_cols = [name for name in key_cols if name != layout.time]
    time_corrections = broadcast_if_small(
        materialize(
            find_one_to_one_matches(
                orphans_df, holds(second_group), match_cols, layout.time, max_drift
            )
        )
    )

    def align_timestamps(df: DataFrame) -> DataFrame:
        aligned_time = F.coalesce("match", layout.time)
        return (
            df.join(time_corrections, key_cols, "left")
            .withColumn(layout.time, aligned_time)
            .select(*df.columns)
        )

    group_counts = {
        g: key_counts["moved"].where(holds(g)).select(*key_cols, g.count_column)
        for g in layout.groups
    }
    key_counts["retimed"] = _merge_key_counts(
        layout, group_counts[first_group], align_timestamps(group_counts[second_group])
    )

    combined = Pieces(
        layout,
        {
            **candidate_dfs,
            first_group.name: candidate_dfs[first_group.name].unionByName(restored_df),
        },
    )
    relocated = combined.map(
        lambda df: _normalize_and_relocate(df, layout, normalize_expr)
    )
    rekeyed = Pieces(
        layout,
        {
            **relocated.frames,
            second_group.name: align_timestamps(relocated[second_group.name]),
        },
    )
    deduplicated, rejected = mending.deduplicate_and_relocate(
        rekeyed.map(lambda df: df.drop("keys")), STORED_AT_COL
    )
    stage_metrics = [
        _compute_stage_metrics(layout, *stage, unaffected_count)
        for stage in key_counts.items()
    ]
    periods = choose_time_partitioning(pieces)
    with store.transaction(from_empty=True) as txn:
        for group, df in deduplicated:
            txn.append(group.name, df, [FRAGMENT_COL], periods, scattered=True)
            txn.append(group.name, unaffected_dfs[group.name])
        txn.replace(SET_ASIDE, rejected.stacked_whole())
        txn.replace(RECOVERY_LOG, _build_recovery_log(rekeyed, restored_df))
        recovered = read_pieces(txn, layout)
        key_counts["deduplicated"] = count_rows_per_key(recovered)
        stage_metrics.append(
            _compute_stage_metrics(layout, "deduplicated", key_counts["deduplicated"])
        )
        txn.replace(STAGES, union_all(stage_metrics))
        store_audit(txn, recovered)
    return txn.read(STAGES).orderBy(
        F.array_position(F.lit(list(key_counts)), F.col("stage_name"))
    )


def _find_affected_keys(
    pieces: Pieces, backup_df: DataFrame, normalize_expr: Column
) -> DataFrame:
    """Return the keys that a stage may change, plus the keys that re-keyed rows may collide with.

    Every other key is already normalized, is in the correct fragment and has one row per group.
    """
    layout = pieces.layout
    key_cols = pieces.layout.piece_key
    is_valid = all_of(
        [
            *(F.col(group.count_column) == 1 for group in layout.groups),
            *(F.col(name).isNotNull() for name in key_cols),
            normalize_expr.eqNullSafe(F.col(layout.range_column)),
            fragment_for_key(layout).eqNullSafe(F.col(FRAGMENT_COL)),
        ]
    )
    original_keys = materialize(
        count_rows_per_key(pieces)
        .where(~is_valid)
        .select(*key_cols)
        .union(backup_df.select(*key_cols))
    )
    target_keys = split_by_key_range(
        original_keys.withColumn(layout.range_column, normalize_expr), layout
    )
    return materialize(original_keys.unionByName(target_keys).distinct())


def _merge_key_counts(layout: Layout, *count_dfs: DataFrame) -> DataFrame:
    """Union per-key row counts, summing the counts of duplicate keys."""
    sums = (
        F.sum(group.count_column).alias(group.count_column) for group in layout.groups
    )
    return materialize(
        union_all(count_dfs).groupBy(*layout.piece_key).agg(*sums).fillna(0)
    )


def _normalize_and_relocate(
    df: DataFrame, layout: Layout, normalize_expr: Column
) -> DataFrame:
    """Normalize the range column, then reassign each row's fragment.

    The added ``keys`` array holds the original key and the key after each of the two steps.
    """
    current_key = F.struct(*layout.piece_key)
    df = df.withColumn("keys", F.array(current_key))
    updates = {
        layout.range_column: normalize_expr,
        FRAGMENT_COL: F.coalesce(fragment_for_key(layout), FRAGMENT_COL),
    }
    for column, value in updates.items():
        df = df.withColumn(column, value).withColumn(
            "keys", F.array_append("keys", current_key)
        )
    return df


def _build_recovery_log(rekeyed: Pieces, restored_df: DataFrame) -> DataFrame:
    layout = rekeyed.layout
    current_key = F.struct(*rekeyed.layout.piece_key)
    key_history = [*(F.col("keys")[i] for i in range(3)), current_key]
    transitions = (
        make_struct(stage_name=stage, old_key=old_key, new_key=new_key)
        for stage, old_key, new_key in zip(
            ("respelt", "moved", "retimed"), key_history, key_history[1:]
        )
    )
    changed_df = (
        rekeyed.stacked("keys")
        .select(GROUP_COL, explode_structs(transitions))
        .where("old_key != new_key")
    )
    restored_entry = make_struct(
        column_group=layout.group_names[0], stage_name="restored", new_key=current_key
    )
    return union_all(
        [changed_df, restored_df.select(explode_structs([restored_entry]))]
    )


def _compute_stage_metrics(
    layout: Layout, stage: str, key_counts: DataFrame, unaffected_count: int = 0
) -> DataFrame:
    """Aggregate ``key_counts`` into metrics, adding ``unaffected_count`` keys with one row per group."""
    metric_exprs = {
        f"{group.name.lower()}_count": F.col(group.count_column)
        for group in layout.groups
    }
    metric_exprs |= {
        "orphan_count": orphan_report_row_count(layout),
        "rebuilt_count": rebuilt_row_count(layout),
    }
    offsets = dict.fromkeys(metric_exprs, unaffected_count) | {"orphan_count": 0}
    totals_df = key_counts.agg(
        *(
            (F.coalesce(F.sum(expr), F.lit(0)) + offsets[name]).alias(name)
            for name, expr in metric_exprs.items()
        )
    )
    return totals_df.select(
        F.lit(stage).alias("stage_name"), "*", verdict(F.col("orphan_count") == 0)
    )
