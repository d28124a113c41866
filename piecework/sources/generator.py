"""Generate synthetic readings at any scale for trial runs and capacity tests."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework import fleet
from piecework.functions import clock
from piecework.functions.hashing import DEFAULT_SEED, hash_bucket
from piecework.layout import KeyRange, Layout

# Reading i is timestamped i minutes after START_TIME and assigned one of LOCATIONS.
START_TIME = datetime(2026, 5, 18, 8)
LOCATIONS = (
    "Ho Chi Minh",
    "Dong Nai",
    "Binh Duong",
    "Long An",
    "Ba Ria Vung Tau",
    "Can Tho",
    "Tien Giang",
    "Vinh Long",
)

_ROWS_PER_TASK = 5_000_000


def _vin_digits(num_rows: int) -> int:
    """Return the zero-padded VIN width, needed because key ranges compare VINs as strings."""
    return max(6, len(str(num_rows)))


def generate_readings(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_rows`` readings, one per vehicle. Deterministic for a given count and seed."""
    row_id = F.col("id")

    def generate_metric(name: str) -> Column:
        low, high = fleet.VALID_RANGES[name]
        return (
            (low + hash_bucket(high - low + 1, seed, F.lit(name), row_id))
            .cast("int")
            .alias(name)
        )

    location_index = hash_bucket(
        len(LOCATIONS), seed, F.lit("location_name"), row_id
    ).cast("int")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).select(
        (
            clock.timestamp_ntz_lit(START_TIME) + F.lit(timedelta(minutes=1)) * row_id
        ).alias("ts"),
        F.concat(
            F.lit("VIN"), F.lpad(row_id.cast("string"), _vin_digits(num_rows), "0")
        ).alias("vin"),
        generate_metric("speed"),
        generate_metric("fuel_level"),
        F.get(F.lit(list(LOCATIONS)), location_index).alias("location_name"),
        generate_metric("engine_temp"),
    )


def build_scaled_layout(num_rows: int, num_fragments: int = 4) -> Layout:
    """Return the fleet layout with key ranges that split ``num_rows`` generated readings evenly."""

    def format_vin(number: int) -> str:
        return f"VIN{number:0{_vin_digits(num_rows)}d}"

    ranges = tuple(
        KeyRange(
            f"H{k}",
            format_vin((k - 1) * num_rows // num_fragments + 1),
            format_vin(k * num_rows // num_fragments),
        )
        for k in range(1, num_fragments + 1)
    )
    return replace(fleet.LAYOUT, ranges=ranges)
