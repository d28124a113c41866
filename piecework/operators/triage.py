"""Diagnose join mismatches: duplicates, misplaced rows, key formatting, clock drift, deletions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.logic import any_of
from piecework.layout import FRAGMENT_COL, GROUP_COL, ColumnGroup, Pieces, piece_name
from piecework.operators.audit import (
    MISSING_PIECE,
    count_rows_per_key,
    find_losses,
    holds,
    is_complete,
)
from piecework.operators.fragment import fragment_for_key
from piecework.operators.keyed import skew_safe_join, replicate_rows, union_all
from piecework.operators.rebuild import rebuilt_row_count
from piecework.operators.timeline import asof_join_nearest
from piecework.sources.scratch import materialize


def find_duplicate_keys(pieces: Pieces) -> DataFrame:
    """Return keys duplicated in a piece, their rebuilt row count, and whether values conflict."""
    layout = pieces.layout

    def has_conflicting_values(group: ColumnGroup) -> Column:
        values = F.when(F.col(GROUP_COL) == group.name, F.struct(*group.columns))
        return ~F.min(values).eqNullSafe(F.max(values))

    has_conflict = any_of(map(has_conflicting_values, layout.groups)).alias(
        "has_conflict"
    )
    count_cols = [group.count_column for group in layout.groups]
    # Detect duplicates from the keys alone, so measures are only compared for those few rows.
    duplicate_keys = count_rows_per_key(pieces).where(
        any_of(F.col(name) > 1 for name in count_cols)
    )
    return (
        skew_safe_join(pieces.stacked(), duplicate_keys, layout.piece_key)
        .groupBy(*layout.piece_key, *count_cols)
        .agg(has_conflict)
        .withColumn("rebuilt_rows", rebuilt_row_count(layout))
        .select(*layout.piece_key, *count_cols, "rebuilt_rows", "has_conflict")
    )


def find_misplaced_rows(pieces: Pieces) -> DataFrame:
    """Return keys stored in the wrong fragment, and whether the correct one has a sibling row."""
    layout = pieces.layout
    stacked_df = pieces.stacked().withColumn("home_fragment", fragment_for_key(layout))
    in_expected_fragment = F.col("home_fragment").eqNullSafe(F.col(FRAGMENT_COL))
    misplaced_df = materialize(
        stacked_df.where(~in_expected_fragment)
        .groupBy(GROUP_COL, *layout.piece_key, "home_fragment")
        .agg(F.count("*").alias("row_count"))
    )
    placed_counts = count_rows_per_key(
        pieces.where(fragment_for_key(layout) == F.col(FRAGMENT_COL))
    ).drop(FRAGMENT_COL)
    candidates = placed_counts.join(misplaced_df, list(layout.key), "left_semi")
    has_match = any_of(
        (F.col(GROUP_COL) != group.name) & holds(group) for group in layout.groups
    )
    return misplaced_df.join(candidates, list(layout.key), "left").select(
        *misplaced_df.columns,
        F.coalesce(has_match, F.lit(False)).alias("partner_at_home"),
    )


def find_orphans_after_normalization(
    pieces: Pieces, key_col: str, normal_form: Column
) -> DataFrame:
    """Return the remaining orphans, with raw keys, when ``key_col`` is matched by ``normal_form``."""
    layout = pieces.layout
    normalized_layout = replace(
        layout,
        columns=tuple(
            "_normal" if name == key_col else name for name in layout.columns
        ),
        key=tuple("_normal" if name == key_col else name for name in layout.key),
    )
    normalized_pieces = Pieces(normalized_layout, pieces.frames).map(
        lambda df: df.withColumn("_normal", normal_form)
    )
    key = normalized_layout.piece_key
    losses = materialize(find_losses(normalized_pieces).select(*key, MISSING_PIECE))
    raw_key_counts = normalized_pieces.stacked(key_col).groupBy(*key, key_col).count()
    # Spark pushes the semi join below the aggregation when there are few losses.
    orphans = raw_key_counts.join(losses, key, "left_semi").join(losses, key)
    return replicate_rows(
        orphans.select(*layout.piece_key, MISSING_PIECE, "count"), "count"
    )


def reconcile_losses(
    pieces: Pieces, group: ColumnGroup, deletions: DataFrame
) -> DataFrame:
    """Reconcile keys missing from ``group`` with a ``deletions`` log of keys and ``deleted_at``.

    ``loss_status`` is ``unlogged_loss`` for a missing key that is not in the log. A logged key is
    ``still_present``, a ``logged_loss``, or ``both_gone`` if it is missing from every group.
    """
    key = pieces.layout.piece_key
    deleted_at = F.col("last_deleted_at")
    status = (
        F.when(deleted_at.isNull(), "unlogged_loss")
        .when(F.col("_own_rows") > 0, "still_present")
        .when(F.col("_sibling_rows") > 0, "logged_loss")
        .otherwise("both_gone")
    )
    return (
        union_all([pieces.stacked(), deletions.select(*key, "deleted_at")])
        .groupBy(*key)
        .agg(
            F.count_if(F.col(GROUP_COL) == group.name).alias("_own_rows"),
            F.count_if(F.col(GROUP_COL) != group.name).alias("_sibling_rows"),
            F.max("deleted_at").alias("last_deleted_at"),
        )
        .where(deleted_at.isNotNull() | (F.col("_own_rows") == 0))
        .select(*key, status.alias("loss_status"), deleted_at)
    )


def match_time_shifted_orphans(
    pieces: Pieces,
    probe_group: ColumnGroup,
    sibling_group: ColumnGroup,
    time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Match each ``probe_group`` orphan to the ``sibling_group`` orphan nearest in ``time``, if any.

    All other key columns must be equal. Ties resolve to the earlier timestamp.
    """
    key = pieces.layout.piece_key
    by = [name for name in key if name != time]
    orphans = materialize(
        count_rows_per_key(pieces).where(holds(probe_group) != holds(sibling_group))
    )
    probes, candidates = (
        orphans.where(holds(group)).select(*key)
        for group in (probe_group, sibling_group)
    )
    ts = F.col(time)
    earlier_ts = F.col("earlier")[time]
    later_ts = F.col("later")[time]
    nearest_ts = F.when(later_ts - ts < ts - earlier_ts, later_ts).otherwise(
        F.coalesce(earlier_ts, later_ts)
    )
    matched_df = asof_join_nearest(probes, candidates, by, time, tolerance).where(
        nearest_ts.isNotNull()
    )
    return matched_df.select(
        *by,
        ts.alias(f"{probe_group.name.lower()}_{time}"),
        nearest_ts.alias(f"{sibling_group.name.lower()}_{time}"),
        (clock.to_micros(ts) - clock.to_micros(nearest_ts)).alias("shift_micros"),
    )


def classify_loss_causes(
    pieces: Pieces,
    deletions: DataFrame,
    normal_form: Column,
    time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Label each key missing from one of two groups with the first ``cause`` that applies.

    The cause is ``deleted`` if ``deletions`` lists the key for that group. Otherwise the group may
    contain the missing row as an orphan: ``misplaced`` in another fragment, ``misspelt`` with the
    same ``normal_form`` of the range column, or with a ``clock_shift`` within the tolerance. All
    other losses are ``unexplained``.
    """
    layout = pieces.layout
    key = pieces.layout.piece_key
    first, second = layout.groups
    orphans = materialize(
        count_rows_per_key(pieces)
        .where(~is_complete(layout))
        .withColumn("_normal", normal_form)
    )
    present_df = orphans.withColumn(
        GROUP_COL, F.when(holds(first), first.name).otherwise(second.name)
    )
    missing_df = orphans.withColumn(
        GROUP_COL, F.when(holds(first), second.name).otherwise(first.name)
    )
    by = [GROUP_COL, *(name for name in key if name != time)]
    missing_df = asof_join_nearest(
        missing_df, present_df.select(*by, time), by, time, tolerance
    )
    keys_by_cause = {
        "deleted": deletions.select(GROUP_COL, *key),
        "misplaced": present_df.select(GROUP_COL, *layout.key),
        "misspelt": present_df.select(GROUP_COL, "_normal", *layout.key[1:]),
    }
    for cause, keys_df in keys_by_cause.items():
        missing_df = missing_df.join(
            keys_df.distinct().withColumn(cause, F.lit(cause)), keys_df.columns, "left"
        )
    clock_shift_cause = F.when(
        F.coalesce("earlier", "later").isNotNull(), "clock_shift"
    )
    return missing_df.select(
        piece_name().alias(MISSING_PIECE),
        *layout.key,
        F.coalesce(*keys_by_cause, clock_shift_cause, F.lit("unexplained")).alias(
            "cause"
        ),
    )
