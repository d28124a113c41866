"""Reconcile pieces with the source table to find problems that auditing the pieces alone misses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.hashing import checksum_agg
from piecework.functions.logic import (
    all_of,
    any_of,
    explode_structs,
    make_struct,
    verdict,
)
from piecework.layout import FRAGMENT_COL, GROUP_COL, Pieces, piece_name
from piecework.operators.audit import count_rows_per_key, holds, is_complete
from piecework.operators.fragment import fragment_for_key, split_by_key_range
from piecework.operators.keyed import tally, union_all
from piecework.operators.rebuild import rebuilt_row_count, weighted_rebuild

UNASSIGNED_FRAGMENT = "none"
EMPTY_CHECKSUM = "empty"


def get_expected_keys(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Return each in-range source key with its fragment and its row count in each column group."""
    layout = pieces.layout
    frames = {
        "_expected": split_by_key_range(source_df, layout),
        **{g.count_column: df for g, df in pieces},
    }
    return (
        tally(frames, layout.piece_key).where(F.col("_expected") > 0).drop("_expected")
    )


def get_expected_rows(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Like ``get_expected_keys``, but include all source columns."""
    layout = pieces.layout
    joined = split_by_key_range(source_df, layout).join(
        count_rows_per_key(pieces), layout.piece_key, "left"
    )
    return joined.fillna(0, subset=[group.count_column for group in layout.groups])


def flag_lost_rows(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``is_lost`` to each source row, set to true if no fragment can rebuild its key."""
    key = pieces.layout.key
    complete_keys = (
        count_rows_per_key(pieces).where(is_complete(pieces.layout)).alias("kept")
    )
    key_matches = all_of(
        F.col(f"kept.{name}") == F.col(f"source.{name}").outer() for name in key
    )
    return source_df.alias("source").withColumn(
        "is_lost", ~complete_keys.where(key_matches).exists()
    )


def find_fully_lost_rows(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Return in-range source rows whose key is missing from every piece and so leaves no orphan."""
    layout = pieces.layout
    expected_df = split_by_key_range(source_df, layout)
    stored_keys = pieces.stacked().select(*layout.key).distinct()
    return expected_df.join(stored_keys, list(layout.key), "left_anti").select(
        *expected_df.columns
    )


def reconcile_row_counts(source_df: DataFrame, pieces: Pieces, by: str) -> DataFrame:
    """Compare source and rebuilt row counts per fragment and value of the key column ``by``.

    ``lost_count`` and ``surplus_count`` expose errors that cancel out and still yield a ``PASS``.
    Source rows outside every key range are counted under the fragment ``none``.
    """
    layout = pieces.layout
    tagged = source_df.withColumn(
        FRAGMENT_COL, F.coalesce(fragment_for_key(layout), F.lit(UNASSIGNED_FRAGMENT))
    )
    key_counts = tally(
        {"_source": tagged, **{g.count_column: df for g, df in pieces}},
        layout.piece_key,
    )
    source_count = F.col("source_count")
    rebuilt_count = F.col("rebuilt_count")
    return (
        key_counts.where((F.col("_source") > 0) | is_complete(layout))
        .groupBy(FRAGMENT_COL, by)
        .agg(
            F.sum("_source").alias("source_count"),
            F.sum(rebuilt_row_count(layout)).alias("rebuilt_count"),
            F.sum(F.when(is_complete(layout), 0).otherwise(F.col("_source"))).alias(
                "lost_count"
            ),
        )
        .withColumn("surplus_count", rebuilt_count - source_count + F.col("lost_count"))
        .select("*", verdict(source_count == rebuilt_count))
    )


def diff_rows(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Return the distinct rows whose counts differ between the source and the rebuilt table."""
    columns = pieces.layout.columns
    frames = [
        source_df.select(*columns, F.lit(1).alias("_source"), F.lit(0).alias("copies")),
        weighted_rebuild(pieces).withColumn("_source", F.lit(0)),
    ]
    return (
        union_all(frames)
        .groupBy(*columns)
        .agg(
            F.sum("_source").alias("source_count"),
            F.sum("copies").alias("rebuilt_count"),
        )
        .where(F.col("source_count") != F.col("rebuilt_count"))
    )


def find_changed_values(source_df: DataFrame, pieces: Pieces) -> DataFrame:
    """Return one row per stored value that differs from the source, with both values as strings."""
    layout = pieces.layout
    prefixed_source = source_df.withColumnsRenamed(
        {name: f"_source_{name}" for name in layout.measures}
    )
    mismatch_conditions = {
        name: (F.col(GROUP_COL) == group.name)
        & ~F.col(name).eqNullSafe(F.col(f"_source_{name}"))
        for group in layout.groups
        for name in group.columns
    }
    comparisons = (
        make_struct(
            column_name=name,
            source_value=F.col(f"_source_{name}").cast("string"),
            stored_value=F.col(name).cast("string"),
            _differs=condition,
        )
        for name, condition in mismatch_conditions.items()
    )
    return (
        pieces.stacked()
        .join(prefixed_source, list(layout.key))
        .where(any_of(mismatch_conditions.values()))
        .select(piece_name(), *layout.key, explode_structs(comparisons))
        .where("_differs")
        .drop("_differs")
    )


def slice_digests(pieces: Pieces, slice_exprs: Mapping[str, Column]) -> DataFrame:
    """Compute the ``row_count`` and checksum (``digest``) of each piece and slice."""
    return (
        pieces.stacked()
        .groupBy(
            piece_name(), *(column.alias(name) for name, column in slice_exprs.items())
        )
        .agg(F.count("*").alias("row_count"), checksum_agg(pieces.layout.columns))
    )


def compare_checksums(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join two results of ``slice_digests`` and add an ``is_equal`` flag per slice."""
    slice_key = [
        name for name in expected_df.columns if name not in ("row_count", "digest")
    ]

    def add_prefix(checksums: DataFrame, prefix: str) -> DataFrame:
        renames = {"row_count": f"{prefix}_count", "digest": f"{prefix}_digest"}
        return checksums.withColumnsRenamed(renames)

    count_cols = ["expected_count", "stored_count"]
    checksum_cols = ["expected_digest", "stored_digest"]
    return (
        add_prefix(expected_df, "expected")
        .join(add_prefix(stored_df, "stored"), slice_key, "full")
        .fillna(0, subset=count_cols)
        .fillna(EMPTY_CHECKSUM, subset=checksum_cols)
        .select(*slice_key, *count_cols, *checksum_cols)
        .withColumn("is_equal", F.col("expected_digest") == F.col("stored_digest"))
    )


def build_completeness_rollup(
    source_df: DataFrame, pieces: Pieces, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Count source rows by the column groups that contain them, rolled up by fragment and dimension.

    ``detail_level`` is the number of grouping columns in use (0 for the grand total); the others
    are null.
    """
    groups = pieces.layout.groups
    num_groups_present = sum(holds(group).cast("int") for group in groups)
    conditions = {
        "source_count": F.lit(True),
        "complete_count": num_groups_present == len(groups),
        **{
            f"{g.name.lower()}_only_count": holds(g) & (num_groups_present == 1)
            for g in groups
        },
        "neither_count": num_groups_present == 0,
    }
    rollup_cols = [FRAGMENT_COL, *dimensions]
    # Pre-aggregate at the finest grain so that the rollup expands aggregates rather than raw rows.
    base_counts = (
        get_expected_rows(source_df, pieces)
        .groupBy(
            FRAGMENT_COL, *(column.alias(name) for name, column in dimensions.items())
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    detail_level = (len(rollup_cols) - F.bit_count(F.grouping_id())).alias(
        "detail_level"
    )
    totals = base_counts.rollup(*rollup_cols).agg(
        detail_level, *(F.sum(n).alias(n) for n in conditions)
    )
    return totals.select("detail_level", *rollup_cols, *conditions)
