"""Range joins and aggregations over large sets of points and possibly overlapping ranges.

A ``BETWEEN`` join compares every point with every range. These operators instead sort the points
and range bounds together once, and compute each range's total as the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import explode_structs, int_div, make_struct
from piecework.operators.keyed import replicate_rows, union_all
from piecework.operators.ordering import add_row_numbers, add_running_totals
from piecework.sources.scratch import materialize

# On ties, a lower bound sorts before a point and an upper bound sorts after it.
LOW, POINT, HIGH = -1, 0, 1


class RangeColumns(NamedTuple):
    """Column names for the inclusive range condition ``low <= value <= high``."""

    value: str
    low: str
    high: str


def compute_range_prefix_sums(
    points: DataFrame,
    ranges: DataFrame,
    range_cols: RangeColumns,
    weights: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Return ``points`` and ``ranges`` with prefix sums of the points' integer ``weights``.

    For each weight ``w``, both outputs get ``w_before``, its sum over all preceding points. Ranges
    also get ``w``, its sum over the points they contain. Rows in ``ranges`` must be distinct.
    """
    point_events = points.select(
        F.struct("*").alias("_point"),
        F.col(range_cols.value).alias("_at"),
        F.lit(POINT).alias("_side"),
        # Use a single struct because Spark's inferred constraints double with each aliased column.
        make_struct(**weights).alias("_weights"),
    )
    # Salt with a hash so that a bound shared by many ranges can span multiple sort partitions.
    bound_events = ranges.select(
        F.struct("*").alias("_range"),
        F.xxhash64("*").alias("_spread"),
        _explode_bounds(range_cols),
    )
    events = add_running_totals(
        union_all([point_events, bound_events]),
        ["_at", "_side", "_spread"],
        {name: F.col(f"_weights.{name}") for name in weights},
    )
    side = F.col("_side")
    points_with_sums = events.where(side == POINT).select(
        "_point.*",
        *(
            (F.col(w) - F.coalesce(f"_weights.{w}", F.lit(0))).alias(f"{w}_before")
            for w in weights
        ),
    )
    prefix_sums = {f"{w}_before": F.sum(F.when(side == LOW, F.col(w))) for w in weights}
    range_sums = {w: F.greatest(F.sum(side * F.col(w)), F.lit(0)) for w in weights}
    ranges_with_sums = (
        events.where(side != POINT)
        .groupBy("_range")
        .agg(*(total.alias(name) for name, total in (prefix_sums | range_sums).items()))
        .select("_range.*", *prefix_sums, *range_sums)
    )
    return points_with_sums, ranges_with_sums


def range_join(
    points: DataFrame, ranges: DataFrame, range_cols: RangeColumns
) -> DataFrame:
    """Join each point to every range containing it, at a cost proportional to the output size."""
    ranked_points, counted_ranges = compute_range_prefix_sums(
        points, ranges, range_cols, {"_points": F.lit(1)}
    )
    exploded_ranges = replicate_rows(
        counted_ranges, "_points", copy_number="_offset"
    ).select(
        *ranges.columns,
        (F.col("_points_before") + F.col("_offset")).alias("_points_before"),
    )
    return ranked_points.join(exploded_ranges, "_points_before").drop("_points_before")


def assign_range_blocks(
    points: DataFrame, ranges: DataFrame, range_cols: RangeColumns, fanout: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``block`` to both inputs so a point shares exactly one block with each containing range.

    Points and distinct bounds are numbered together, and blocks are aligned runs of 1, ``fanout``,
    ``fanout**2``, ... positions. A point gets one row per block size, and a range gets fewer than
    ``2 * fanout`` per size. Per-block aggregates can therefore answer range queries of any width
    without scanning individual points.
    """
    events = [
        points.withColumns({"_at": F.col(range_cols.value), "_side": F.lit(POINT)}),
        ranges.select(_explode_bounds(range_cols)).distinct(),
    ]
    numbered_events = add_row_numbers(union_all(events), ["_at", "_side"], "_position")
    bounds = materialize(
        numbered_events.where(F.col("_side") != POINT).select(
            "_side", "_at", "_position"
        )
    )
    lower_bounds, upper_bounds = (
        bounds.where(F.col("_side") == side).drop("_side") for side in (LOW, HIGH)
    )
    start = F.col("_low_position") + 1
    stop = F.col("_high_position")
    indexed_ranges = materialize(
        ranges.join(lower_bounds.toDF(range_cols.low, "_low_position"), range_cols.low)
        .join(upper_bounds.toDF(range_cols.high, "_high_position"), range_cols.high)
        .where(start < stop)
    )
    max_width = indexed_ranges.agg(F.max(stop - start)).first()[0] or 1
    block_sizes = [1]
    while block_sizes[-1] * fanout <= max_width:
        block_sizes.append(block_sizes[-1] * fanout)
    levels = F.posexplode(F.lit(block_sizes).cast("array<long>")).alias(
        "_level", "_size"
    )
    size = F.col("_size")

    def block_id(index: Column) -> Column:
        return (index * len(block_sizes) + F.col("_level")).alias("block")

    # At each level, select the blocks fully inside the range that no larger block already covers.
    first = int_div(start + size - 1, size)
    end = int_div(stop, size)
    parent_first = F.least(int_div(first + fanout - 1, fanout) * fanout, end)
    parent_end = F.greatest(int_div(end, fanout) * fanout, parent_first)
    indexes = F.concat(
        _half_open_sequence(first, parent_first), _half_open_sequence(parent_end, end)
    )
    range_blocks = indexed_ranges.select("*", levels).withColumn(
        "_index", F.explode(indexes)
    )
    point_blocks = numbered_events.where(F.col("_side") == POINT).select("*", levels)
    return (
        point_blocks.select(
            *points.columns, block_id(int_div(F.col("_position"), size))
        ),
        range_blocks.select(*ranges.columns, block_id(F.col("_index"))),
    )


def _explode_bounds(range_cols: RangeColumns) -> Column:
    bound_sides = {range_cols.low: LOW, range_cols.high: HIGH}
    return explode_structs(
        make_struct(_at=F.col(bound), _side=side) for bound, side in bound_sides.items()
    )


def _half_open_sequence(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
