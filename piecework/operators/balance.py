"""Validate candidate ranges and compute bounds that partition a table evenly."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import (
    any_of,
    explode_structs,
    int_div,
    make_struct,
    verdict,
)
from piecework.layout import FRAGMENT_COL
from piecework.operators.ordering import add_row_numbers, add_running_totals
from piecework.operators.ranges import (
    HIGH,
    LOW,
    RangeColumns,
    compute_range_prefix_sums,
)
from piecework.sources.scratch import materialize

LAYOUT_NAME_COL = "layout_name"


def compute_range_sizes(
    df: DataFrame, ranges: DataFrame, range_cols: RangeColumns
) -> DataFrame:
    """Add each range's ``record_count``, distinct ``value_count`` and both counts below the range."""
    weights = {"record_count": F.col("count"), "value_count": F.lit(1)}
    return compute_range_prefix_sums(
        df.groupBy(range_cols.value).count(), ranges, range_cols, weights
    )[1]


def check_layouts(
    df: DataFrame, ranges: DataFrame, range_cols: RangeColumns
) -> DataFrame:
    """Check that each ``layout_name`` has well-formed, disjoint ranges that cover all of ``df``.

    A sweep line over a layout's sorted bounds gives the number of open ranges at each bound. A
    range overlaps those open at its start, and rows are covered wherever that depth is at least 1.
    """
    is_inverted = F.col(range_cols.low) > F.col(range_cols.high)
    rows_before = F.col("record_count_before")
    bounds = [
        make_struct(_at=F.col(range_cols.low), _side=LOW, _position=rows_before),
        make_struct(
            _at=F.col(range_cols.high),
            _side=HIGH,
            _position=rows_before + F.col("record_count"),
        ),
    ]
    events = compute_range_sizes(df, ranges, range_cols).select(
        "*", explode_structs(bounds)
    )
    # The depth returns to 0 at the end of each layout, so one global running total is enough.
    depth_delta = F.when(~is_inverted, -F.col("_side"))
    depths_df = add_running_totals(
        events, [LAYOUT_NAME_COL, "_at", "_side", FRAGMENT_COL], {"_depth": depth_delta}
    )
    is_start = F.col("_side") == LOW
    other_open_count = F.when(~is_inverted, F.col("_depth") - is_start.cast("int"))

    def count_covered_rows(min_depth: int) -> Column:
        signed_position = F.when(
            other_open_count == min_depth - 1, F.col("_side") * F.col("_position")
        )
        return F.sum(signed_position.otherwise(0))

    metrics_df = depths_df.groupBy(LAYOUT_NAME_COL).agg(
        F.count_if(is_start).alias("range_count"),
        F.count_if(is_start & is_inverted).alias("inverted_count"),
        F.sum(F.when(is_start & ~is_inverted, other_open_count).otherwise(0)).alias(
            "overlap_count"
        ),
        (df.count() - count_covered_rows(1)).alias("uncovered_rows"),
        count_covered_rows(2).alias("copied_rows"),
        F.max("record_count").alias("largest_rows"),
    )
    max_violations = F.greatest("inverted_count", "overlap_count", "uncovered_rows")
    return metrics_df.select("*", verdict(max_violations == 0))


def compute_equal_size_ranges(
    df: DataFrame, key: Sequence[str], parts: int
) -> DataFrame:
    """Return the first and last key of ``parts`` consecutive fragments differing by at most 1 row."""
    total = df.count()
    cuts = [k * total // parts for k in range(parts + 1)]
    boundary_positions = sorted(
        {position for cut in cuts for position in (cut, cut + 1)} - {0, total + 1}
    )
    position = F.col("row_position")
    fragment_number = (int_div(position * parts - 1, max(total, 1)) + 1).cast("int")
    return (
        get_rows_at_positions(df.select(*key), key, boundary_positions)
        .groupBy(fragment_number.alias("fragment_number"))
        .agg(
            *(F.min_by(name, position).alias(f"low_{name}") for name in key),
            *(F.max_by(name, position).alias(f"high_{name}") for name in key),
            (F.max(position) - F.min(position) + 1).alias("record_count"),
        )
    )


def get_rows_at_positions(
    df: DataFrame, key: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Return the rows at a few 1-based ``positions`` in key order, without a full sort.

    Cumulative counts over the leading key column identify which values contain those positions.
    There is at most one value per position, and only the rows with those values are numbered.
    """
    leading_col = key[0]
    cumulative_count = F.col("_through")
    counts = add_running_totals(
        df.groupBy(leading_col).count(), [leading_col], {"_through": F.col("count")}
    )
    target_positions = F.lit(list(positions)).cast("array<long>")
    contains_target = F.exists(
        target_positions,
        lambda p: (p > cumulative_count - F.col("count")) & (p <= cumulative_count),
    )
    matches = sorted(
        counts.where(contains_target).collect(), key=lambda row: row["_through"]
    )
    offsets, numbered_count = [], 0
    for value, count, last_position in matches:
        numbered_count += count
        offsets.append(
            F.when(F.col(leading_col) == value, last_position - numbered_count)
        )
    numbered_df = add_row_numbers(
        df.where(F.col(leading_col).isin([row[leading_col] for row in matches])), key
    )
    position = F.col("row_position") + F.coalesce(*offsets, F.lit(0))
    return numbered_df.where(F.array_contains(target_positions, position)).withColumn(
        "row_position", position
    )


def approx_range_bounds(df: DataFrame, column: str, parts: int) -> DataFrame:
    """Return upper bounds on ``column`` for the first ``parts - 1`` of roughly equal fragments.

    All rows are counted (no sampling), but only the per-value counts are sorted. Fragment sizes
    vary because a value is never split across fragments.
    """
    counts = materialize(df.groupBy(column).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    cumulative_count = F.col("_through")
    threshold = F.col("cut_number").cast("long") * total
    return (
        add_running_totals(counts, [column], {"_through": F.col("count")})
        .withColumn(
            "cut_number", F.explode(F.lit(list(range(1, parts))).cast("array<int>"))
        )
        .where(
            ((cumulative_count - F.col("count")) * parts < threshold)
            & (threshold <= cumulative_count * parts)
        )
        .select("cut_number", F.col(column).alias(f"{column}_high"))
    )


def minimax_ranges(
    df: DataFrame, column: str, parts: int, resolution: int = 256
) -> DataFrame:
    """Return at most ``parts`` ranges on ``column`` that minimize the largest range size.

    No value is split across ranges. Ranges are filled greedily up to that size, in ascending order.
    """
    counts = df.groupBy(column).count()
    cumulative_df = materialize(
        add_running_totals(counts, [column], {"_through": F.col("count")})
    )
    cuts = _find_minimax_cuts(
        cumulative_df.select("_through"), df.count(), parts, resolution
    )
    fragment_number = (
        F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("_through"))) + 1
    )
    return cumulative_df.groupBy(fragment_number.alias("fragment_number")).agg(
        F.min(column).alias(f"{column}_low"),
        F.max(column).alias(f"{column}_high"),
        F.count("*").alias("value_count"),
        F.sum("count").alias("record_count"),
    )


def _find_minimax_cuts(
    candidate_cuts: DataFrame, total: int, parts: int, resolution: int
) -> list[int]:
    """Select the optimal cumulative row counts from ``candidate_cuts`` without collecting them all.

    The search runs on spans whose endpoints are valid cuts and relaxes the problem by allowing cuts
    anywhere inside a span. This gives a lower bound, which is exact once no cut lies strictly inside
    a span. Until then, Spark subdivides only those spans by a factor of ``resolution``.
    """
    spans = [(0, total)]

    def find_span(position: int) -> tuple[int, int]:
        return spans[bisect_right(spans, position, key=lambda span: span[0]) - 1]

    def compute_greedy_cuts(capacity: int) -> list[int]:
        cuts = [0]
        for _ in range(parts):
            cuts.append(min(cuts[-1] + capacity, find_span(cuts[-1] + capacity)[1]))
        return cuts[1:]

    while True:
        cuts = compute_greedy_cuts(
            bisect_left(
                range(total + 1),
                total,
                key=lambda capacity: compute_greedy_cuts(capacity)[-1],
            )
        )
        unresolved_spans = {find_span(cut) for cut in cuts if cut not in find_span(cut)}
        if not unresolved_spans:
            return cuts
        endpoint_spans = {(end, end) for span in unresolved_spans for end in span}
        spans = sorted(
            set(spans) - unresolved_spans
            | endpoint_spans
            | _subdivide_spans(candidate_cuts, unresolved_spans, resolution)
        )


def _subdivide_spans(
    candidate_cuts: DataFrame, spans: set[tuple[int, int]], num_buckets: int
) -> set[tuple[int, int]]:
    """Split each span into at most ``num_buckets`` buckets and return each one's min and max cut."""
    position = F.col("_through")
    span_conditions = {
        (first, last): (position > first) & (position < last) for first, last in spans
    }
    bucket = F.coalesce(
        *(
            F.when(
                condition,
                first + int_div(position - first, (last - first) // num_buckets + 1),
            )
            for (first, last), condition in span_conditions.items()
        )
    )
    by_bucket = candidate_cuts.where(any_of(span_conditions.values())).groupBy(bucket)
    return {
        (low, high)
        for _, low, high in by_bucket.agg(F.min(position), F.max(position)).collect()
    }
