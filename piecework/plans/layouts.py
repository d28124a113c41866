"""Jobs that evaluate, design and migrate layouts, and serve read requests from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT
from piecework.layout import FRAGMENT_COL, ColumnGroup
from piecework.operators import advice, balance, reads
from piecework.operators.balance import LAYOUT_NAME_COL
from piecework.operators.reads import VIN_RANGE
from piecework.sources.store import Store
from piecework.sources.tables import read_input_pieces, read_logs, read_table
from piecework.workflows import migration

MOTION_AND_ENGINE = replace(
    LAYOUT,
    groups=(
        ColumnGroup("Motion", ("speed", "location_name")),
        ColumnGroup("Engine", ("fuel_level", "engine_temp")),
    ),
)


def count_horizontal_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and vehicles per key range for the current and all candidate layouts."""
    ranges = read_table(spark, data_dir, "fragment_ranges")
    sizes = balance.compute_range_sizes(read_logs(spark, data_dir), ranges, VIN_RANGE)
    return _rename_to_vehicle_count(
        sizes.select(LAYOUT_NAME_COL, FRAGMENT_COL, "record_count", "value_count")
    )


def check_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each candidate layout's disjointness, completeness and balance before migration."""
    ranges = read_table(spark, data_dir, "fragment_ranges")
    return balance.check_layouts(read_logs(spark, data_dir), ranges, VIN_RANGE)


def equal_size_ranges(spark: SparkSession, data_dir: str, parts: int = 16) -> DataFrame:
    """Compute full-key bounds for equal-size fragments, splitting high-volume vehicles by time."""
    return balance.compute_equal_size_ranges(
        read_logs(spark, data_dir), LAYOUT.key, parts
    )


def minimax_ranges(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Compute ranges that minimise the largest fragment without splitting any vehicle."""
    return _rename_to_vehicle_count(
        balance.minimax_ranges(read_logs(spark, data_dir), "vin", parts)
    )


def approx_range_bounds(
    spark: SparkSession, data_dir: str, parts: int = 16
) -> DataFrame:
    """Estimate bounds for roughly equal-size fragments using only per-vehicle row counts."""
    return balance.approx_range_bounds(read_logs(spark, data_dir), "vin", parts)


def refragment_pieces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout_name: str = "next",
) -> DataFrame:
    """Rewrite the pieces using another layout's key ranges and report where the rows moved."""
    ranges = read_table(spark, data_dir, "fragment_ranges").where(
        F.col(LAYOUT_NAME_COL) == layout_name
    )
    store = Store(spark, output_dir)
    pieces = read_input_pieces(spark, data_dir)
    return _rename_to_vehicle_count(
        migration.refragment(store, pieces, ranges, VIN_RANGE)
    )


def regroup_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the pieces to group fuel level with temperature, without reading the source."""
    store = Store(spark, output_dir)
    pieces = read_input_pieces(spark, data_dir)
    return migration.regroup(store, pieces, MOTION_AND_ENGINE).stacked()


def route_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each read request to the pieces it needs, pruning the rest."""
    return reads.route_requests(read_table(spark, data_dir, "read_requests"), LAYOUT)


def answer_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all VIN and time range reads directly from the pieces, as if from a single table."""
    requests = read_table(spark, data_dir, "read_requests")
    return reads.aggregate_read_requests(requests, read_input_pieces(spark, data_dir))


def rank_column_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every two-way split of the measure columns by the reads a single group could serve."""
    return reads.score_column_splits(
        read_table(spark, data_dir, "read_requests"), LAYOUT
    )


def rank_layout_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of key ranges and column groups by read cost, balance and data movement."""
    return _rank_layout_designs(spark, data_dir)[0]


def recommend_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked design as one row per fragment, with its column groups and metrics."""
    ranking, fragments = _rank_layout_designs(spark, data_dir)
    best_design = ranking.where(F.col("design_rank") == 1).drop("design_rank")
    return fragments.join(best_design, LAYOUT_NAME_COL).orderBy(VIN_RANGE.low)


def _rank_layout_designs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "read_requests")
    candidate_ranges = read_table(spark, data_dir, "fragment_ranges")
    config = advice.DesignSearchConfig().with_measured_costs(
        read_table(spark, data_dir, "read_costs")
    )
    return advice.rank_designs(
        read_logs(spark, data_dir), requests, candidate_ranges, LAYOUT, config
    )


def _rename_to_vehicle_count(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("value_count", "vehicle_count")
