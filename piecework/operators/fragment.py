"""Split a table by key range and column group, and count the rows in each part.

Splitting uses only projections and filters, so it never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import explode_structs, make_struct
from piecework.layout import (
    FRAGMENT_COL,
    PIECE_COL,
    KeyRange,
    Layout,
    Pieces,
    sort_key_ranges,
    piece_name,
)
from piecework.sources.scratch import broadcast_if_small

UNPLACED = "unplaced"


def fragment_for_key(layout: Layout) -> Column:
    """Return the name of the key range that contains the row's key, or null if there is none."""
    return _search(F.col(layout.range_column), sort_key_ranges(layout.ranges))


def _search(value: Column, ranges: Sequence[KeyRange]) -> Column:
    if not ranges:
        return F.lit(None).cast("string")
    if len(ranges) == 1:
        return F.when(value.between(ranges[0].low, ranges[0].high), ranges[0].name)
    middle = len(ranges) // 2
    lower = _search(value, ranges[:middle])
    upper = _search(value, ranges[middle:])
    return F.when(value < ranges[middle].low, lower).otherwise(upper)


def compute_equal_width_ranges(
    df: DataFrame, column: str, parts: int
) -> tuple[KeyRange, ...]:
    """Divide the span of an integer column into equal-width ranges named ``H1``, ``H2``, etc."""
    low, high = (bound or 0 for bound in df.agg(F.min(column), F.max(column)).first())
    starts = [
        low + (k * (high - low + 1) + parts - 1) // parts for k in range(parts + 1)
    ]
    return tuple(
        KeyRange(f"H{k + 1}", starts[k], starts[k + 1] - 1) for k in range(parts)
    )


def split_by_key_range(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``fragment_name`` as the first column and drop rows outside every key range."""
    other_cols = (name for name in df.columns if name != FRAGMENT_COL)
    tagged = df.select(fragment_for_key(layout).alias(FRAGMENT_COL), *other_cols)
    return tagged.where(F.col(FRAGMENT_COL).isNotNull())


def split_columns(
    df: DataFrame, layout: Layout, shared: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Map each group name to a projection of the ``shared`` columns, the key and the group's columns."""
    return {
        group.name: df.select(*shared, *layout.columns_of(group))
        for group in layout.groups
    }


def split(df: DataFrame, layout: Layout, shared: Sequence[str] = ()) -> Pieces:
    """Split by both key range and column group, keeping the ``shared`` columns in every piece."""
    return Pieces(
        layout,
        split_columns(split_by_key_range(df, layout), layout, [FRAGMENT_COL, *shared]),
    )


def assign_parent_fragment(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: Mapping[str, str]
) -> DataFrame:
    """Add the parent's ``fragment_name`` to each child row, or ``unplaced`` if it has no parent.

    ``foreign_key`` maps child columns to the parent's key columns.
    """
    parent_fragments = parent_df.select(
        FRAGMENT_COL, *(F.col(p).alias(c) for c, p in foreign_key.items())
    )
    joined = child_df.join(
        broadcast_if_small(parent_fragments), list(foreign_key), "left"
    )
    return joined.select(
        F.coalesce(FRAGMENT_COL, F.lit(UNPLACED)).alias(FRAGMENT_COL), *child_df.columns
    )


def count_rows(df: DataFrame, output_col: str = "record_count") -> DataFrame:
    """Return the row count as a single-row DataFrame, with 0 for empty input."""
    return df.agg(F.count("*").alias(output_col))


def fragment_counts(df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``record_count`` per ``fragment_name``, with 0 for the layout's empty fragments."""
    return _count_by(
        df.select(FRAGMENT_COL), FRAGMENT_COL, always=layout.fragment_names
    )


def count_rows_per_piece(pieces: Pieces) -> DataFrame:
    """Return ``record_count`` per ``piece_name``, with 0 for the layout's empty pieces."""
    layout = pieces.layout
    piece_names = (
        f"{name}_{group.name}"
        for name in layout.fragment_names
        for group in layout.groups
    )
    return _count_by(
        pieces.stacked().select(piece_name()), PIECE_COL, always=piece_names
    )


def _count_by(df: DataFrame, column: str, always: Iterable[str]) -> DataFrame:
    weighted = df.withColumn("weight", F.lit(1))
    if zero_rows := [make_struct(**{column: name}, weight=0) for name in always]:
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        weighted = weighted.union(single_row_df.select(explode_structs(zero_rows)))
    return weighted.groupBy(column).agg(F.sum("weight").alias("record_count"))


def preceding_fragment(layout: Layout) -> Column:
    """Return the fragment with the greatest upper bound below the row's key, or null."""
    value = F.col(layout.range_column)
    candidates = (
        F.when(value > r.high, r.name) for r in reversed(sort_key_ranges(layout.ranges))
    )
    return F.coalesce(*candidates, F.lit(None).cast("string"))
