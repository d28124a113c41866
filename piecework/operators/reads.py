"""Route and serve read requests against pieces.

A request has a ``read_id``, an inclusive range from ``vin_low`` to ``vin_high``, a half-open time
interval ``[ts_from, ts_to)`` where null means unbounded, and ``column_names``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework import fleet
from piecework.functions import clock
from piecework.functions.logic import explode_structs, int_div, make_struct
from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    Layout,
    Pieces,
    sort_key_ranges,
    piece_name,
)
from piecework.operators.keyed import skew_safe_join, union_all
from piecework.operators.ranges import RangeColumns, assign_range_blocks
from piecework.session import get_shuffle_partitions
from piecework.sources.scratch import broadcast_if_small, materialize

VIN_RANGE = RangeColumns("vin", "vin_low", "vin_high")

# Readings are replicated once per vehicle block size, so use a high fanout to limit the copies.
_VEHICLE_FANOUT = 16
_TIME_FANOUT = 8

COPIES_PER_TASK = 1_000_000
# Time cells per interquartile range of the readings. A window partition holds at most one cell.
_MIDDLE_CELLS = 256

_MAX_TIME_MICROS = timedelta(days=366 * 10_000) // clock.MICROSECOND


def needs_any_measure(layout: Layout, columns: Iterable[str]) -> Column:
    """Return whether a request needs any of ``columns``. A request listing no measures needs all."""

    def requests_any(names: Iterable[str]) -> Column:
        return F.coalesce(
            F.arrays_overlap("column_names", F.lit(list(names))), F.lit(False)
        )

    return requests_any(columns) | ~requests_any(layout.measures)


def route_requests(requests: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per request and required piece, with ``needs_rebuild`` if a join is needed."""
    low = F.col(VIN_RANGE.low)
    high = F.col(VIN_RANGE.high)
    fragments = (
        F.when((low <= r.high) & (high >= r.low), r.name)
        for r in sort_key_ranges(layout.ranges)
    )
    groups = (
        F.when(needs_any_measure(layout, group.columns), group.name)
        for group in layout.groups
    )
    return (
        requests.where(low <= high)
        .withColumn("_groups", F.array_compact(F.array(*groups)))
        .withColumn(FRAGMENT_COL, F.explode(F.array_compact(F.array(*fragments))))
        .withColumn(GROUP_COL, F.explode("_groups"))
        .select("read_id", piece_name(), (F.size("_groups") > 1).alias("needs_rebuild"))
    )


def score_column_splits(requests: DataFrame, layout: Layout) -> DataFrame:
    """Score every two-way split of the measures by how many requests each side can serve alone.

    ``split_score`` is the product of those two counts minus the squared count of requests that
    need both sides (Navathe, Ceri, Wiederhold and Dou, "Vertical partitioning algorithms for
    database design", 1984).
    """
    first_measure, *other_measures = sorted(layout.measures)

    def count_requests(subset: tuple[str, ...]) -> Column:
        first = [first_measure, *subset]
        second = [name for name in other_measures if name not in subset]
        needs_first = needs_any_measure(layout, first)
        needs_second = needs_any_measure(layout, second)
        return make_struct(
            first_group=",".join(first),
            second_group=",".join(second),
            first_only_count=F.count_if(~needs_second),
            second_only_count=F.count_if(~needs_first),
            both_count=F.count_if(needs_first & needs_second),
        )

    splits = (
        subset
        for size in range(len(other_measures))
        for subset in combinations(other_measures, size)
    )
    both_count = F.col("both_count")
    score = (
        F.col("first_only_count") * F.col("second_only_count") - both_count * both_count
    )
    return requests.select(explode_structs(map(count_requests, splits))).withColumn(
        "split_score", score
    )


def aggregate_read_requests(requests: DataFrame, pieces: Pieces) -> DataFrame:
    """Return the count, mean speed and max engine temperature of each request's rebuilt rows.

    A wide request matches a fixed fraction of the table, so joining requests to rows would be
    quadratic. This uses a two-level range tree instead. Requests are decomposed into vehicle
    blocks, each vehicle block into time blocks, and each request merges a logarithmic number of
    block aggregates. Readings that no request boundary separates are pre-aggregated.
    """
    readings = materialize(_aggregate_per_key(pieces))
    request_ranges = requests.select(
        "read_id",
        VIN_RANGE.low,
        VIN_RANGE.high,
        F.coalesce(clock.to_micros(F.col("ts_from")), F.lit(0)).alias("start"),
        F.coalesce(clock.to_micros(F.col("ts_to")), F.lit(_MAX_TIME_MICROS)).alias(
            "end"
        ),
    ).where(F.col("start") < F.col("end"))
    vehicle_blocks, request_blocks = assign_range_blocks(
        readings.groupBy("vin").count(), request_ranges, VIN_RANGE, _VEHICLE_FANOUT
    )

    def block_time_key(time: Column) -> Column:
        return make_struct(vehicles=F.col("block"), time=time)

    interval_totals = materialize(
        _aggregate_between_bounds(readings, vehicle_blocks, request_blocks)
    )
    time_points = interval_totals.withColumn(
        "moment", block_time_key(F.col("time"))
    ).drop("block", "time")
    time_ranges = request_blocks.select(
        "read_id",
        block_time_key(F.col("start")).alias("first"),
        block_time_key(F.col("end") - 1).alias("last"),
    )
    point_blocks, range_blocks = assign_range_blocks(
        time_points, time_ranges, RangeColumns("moment", "first", "last"), _TIME_FANOUT
    )
    block_totals = point_blocks.groupBy("block").agg(*_merge_aggregates())
    request_totals = (
        skew_safe_join(range_blocks, block_totals, ["block"])
        .groupBy("read_id")
        .agg(*_merge_aggregates())
    )
    return requests.join(request_totals, "read_id", "left").select(
        "read_id",
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        F.try_divide("speed_sum", "speed_count").alias("mean_speed"),
        "max_engine_temp",
    )


def _aggregate_per_key(pieces: Pieces) -> DataFrame:
    """Compute partial aggregates per key, weighting duplicates by row count instead of joining."""
    operational_count = F.count_if(F.col(GROUP_COL) == fleet.OPERATIONAL.name)
    diagnostic_count = F.count_if(F.col(GROUP_COL) == fleet.DIAGNOSTIC.name)
    return (
        pieces.stacked()
        .groupBy(FRAGMENT_COL, "vin", clock.to_micros(F.col("ts")).alias("time"))
        .agg(
            (operational_count * diagnostic_count).alias("record_count"),
            (F.sum("speed").cast("double") * diagnostic_count).alias("speed_sum"),
            (F.count("speed") * diagnostic_count).alias("speed_count"),
            F.max("engine_temp").alias("max_engine_temp"),
        )
        .where(F.col("record_count") > 0)
        .drop(FRAGMENT_COL)
    )


def _merge_aggregates() -> list[Column]:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("record_count", "speed_sum", "speed_count")
    )
    return [*sum_exprs, F.max("max_engine_temp").alias("max_engine_temp")]


def _aggregate_between_bounds(
    readings: DataFrame, vehicles: DataFrame, parts: DataFrame
) -> DataFrame:
    """Aggregate readings per vehicle block over intervals that no request boundary splits.

    ``time`` is the start of each interval. The replicated readings are repartitioned according to
    their count before aggregation. Otherwise, the task that produces them would hold nearly all
    of them in memory.
    """
    time = F.col("time")
    cell_micros = _choose_cell_micros(readings)
    block_time_ranges = parts.groupBy("block").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    requested_vehicles = materialize(
        skew_safe_join(vehicles, block_time_ranges, ["block"])
    )
    min_partitions = math.ceil(
        (requested_vehicles.agg(F.sum("count")).first()[0] or 0) / COPIES_PER_TASK
    )
    replicated_readings = (
        readings.join(broadcast_if_small(requested_vehicles), "vin")
        .where((time >= F.col("start")) & (time < F.col("end")))
        .drop("vin", "count", "start", "end")
    )
    bounds = parts.select(
        "block", F.explode(F.array("start", "end")).alias("time")
    ).distinct()
    is_reading = F.col("record_count").isNotNull()
    cell_window = Window.partitionBy("block", "cell").orderBy(time, is_reading)
    running_window = cell_window.rowsBetween(Window.unboundedPreceding, 0)
    interval_start = F.coalesce(
        F.max(F.when(~is_reading, time)).over(running_window),
        F.col("cell") * cell_micros,
    )
    return (
        union_all([replicated_readings, bounds])
        .withColumn("cell", int_div(time, cell_micros))
        .repartition(
            max(min_partitions, get_shuffle_partitions(readings.sparkSession)),
            "block",
            "cell",
        )
        .withColumn("time", interval_start)
        .where(is_reading)
        .groupBy("block", "cell", "time")
        .agg(*_merge_aggregates())
        .drop("cell")
    )


def _choose_cell_micros(readings: DataFrame) -> int:
    """Derive a cell width in microseconds from the interquartile range. Affects only performance."""
    q1, q3 = readings.approxQuantile("time", [0.25, 0.75], 0.05) or (0, 0)
    return int(q3 - q1) // _MIDDLE_CELLS + 1
