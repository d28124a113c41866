"""Jobs that reconcile the pieces with the source to locate lost or changed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT
from piecework.layout import Pieces
from piecework.operators import compare, loss_patterns
from piecework.operators.fragment import fragment_for_key, preceding_fragment, split
from piecework.sources.store import Store
from piecework.sources.tables import read_input_pieces, read_logs


def validate_counts_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts per fragment and vehicle, showing where missing and extra rows cancel out."""
    return compare.reconcile_row_counts(
        *_read_source_and_pieces(spark, data_dir), by="vin"
    )


def diff_source_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the rebuilt table against the source to catch differences that a count check misses."""
    return compare.diff_rows(*_read_source_and_pieces(spark, data_dir))


def find_lost_from_both_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings missing from both column groups, which orphan checks cannot detect."""
    return compare.find_fully_lost_rows(*_read_source_and_pieces(spark, data_dir))


def find_uncovered_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles outside every key range, which a split drops, and the gap each falls in."""
    uncovered = read_logs(spark, data_dir).where(fragment_for_key(LAYOUT).isNull())
    return uncovered.groupBy("vin").agg(
        F.count("*").alias("reading_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        preceding_fragment(LAYOUT).alias("after_fragment"),
    )


def changed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored value that differs from the source."""
    return compare.find_changed_values(*_read_source_and_pieces(spark, data_dir))


def slice_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write expected and actual checksums per piece, vehicle and day, and compare them."""
    source, pieces = _read_source_and_pieces(spark, data_dir)
    slices = {"vin": F.col("vin"), "reading_day": _reading_day()}
    pieces_by_table = {
        "ExpectedDigests": split(source, LAYOUT),
        "StoredDigests": pieces,
    }
    with Store(spark, output_dir).transaction() as txn:
        for table, table_pieces in pieces_by_table.items():
            txn.replace(table, compare.slice_digests(table_pieces, slices))
    return compare.compare_checksums(*map(txn.read, pieces_by_table))


def loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completeness metrics by fragment, day and location, with a grand total."""
    dimensions = {
        "reading_day": _reading_day(),
        "location_name": F.col("location_name"),
    }
    return compare.build_completeness_rollup(
        *_read_source_and_pieces(spark, data_dir), dimensions
    )


def loss_bias_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lost and retained readings per location to detect bias in the rebuilt table."""
    flagged = compare.flag_lost_rows(*_read_source_and_pieces(spark, data_dir))
    return loss_patterns.compute_loss_bias(
        flagged, "location_name", {"speed": "speed", "temp": "engine_temp"}
    )


def loss_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's runs of consecutive readings that cannot be rebuilt."""
    flagged = compare.flag_lost_rows(*_read_source_and_pieces(spark, data_dir))
    return loss_patterns.loss_runs(flagged, by="vin", time="ts")


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time windows in which a piece lost most of its rows."""
    return loss_patterns.outage_windows(
        *_read_source_and_pieces(spark, data_dir), time="ts"
    )


def loss_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lost readings by vehicle and location so each incident is investigated once."""
    flagged = compare.flag_lost_rows(*_read_source_and_pieces(spark, data_dir))
    return loss_patterns.loss_incidents(flagged.where("is_lost"))


def _read_source_and_pieces(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Pieces]:
    return read_logs(spark, data_dir), read_input_pieces(spark, data_dir)


def _reading_day() -> Column:
    return F.col("ts").cast("date")
