"""Input table schemas and readers. Each table is read from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from piecework import fleet
from piecework.layout import Pieces

_OPERATIONAL_SCHEMA = "speed int, fuel_level int, location_name string"
_READING_SCHEMA = (
    f"ts timestamp_ntz, vin string, {_OPERATIONAL_SCHEMA}, engine_temp int"
)
_PIECE_KEY_SCHEMA = "fragment_name string, ts timestamp_ntz, vin string"

SCHEMAS = {
    "vehicle_logs": _READING_SCHEMA,
    "operational_pieces": f"{_PIECE_KEY_SCHEMA}, {_OPERATIONAL_SCHEMA}, stored_at timestamp_ntz",
    "diagnostic_pieces": f"{_PIECE_KEY_SCHEMA}, engine_temp int, stored_at timestamp_ntz",
    "deleted_records": f"{_PIECE_KEY_SCHEMA}, {_OPERATIONAL_SCHEMA}, deleted_at timestamp_ntz",
    "reading_feed": f"message_id bigint, batch_id bigint, received_at timestamp_ntz, {_READING_SCHEMA}",
    "export_lines": "line_id bigint, file_name string, raw_text string",
    "delete_requests": (
        "request_id bigint, request_kind string, fragment_name string, column_group string, "
        "vin string, ts timestamp_ntz, requested_at timestamp_ntz"
    ),
    "vin_corrections": (
        "correction_id bigint, old_vin string, new_vin string, corrected_at timestamp_ntz"
    ),
    "read_requests": (
        "read_id bigint, requested_at timestamp_ntz, vin_low string, vin_high string, "
        "ts_from timestamp_ntz, ts_to timestamp_ntz, column_names array<string>"
    ),
    "read_costs": (
        "step_id bigint, read_id bigint, step_kind string, unit_count bigint, elapsed_micros bigint"
    ),
    "fragment_ranges": "layout_name string, fragment_name string, vin_low string, vin_high string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table of vehicle readings."""
    return read_table(spark, data_dir, "vehicle_logs")


def resolve_row_count(
    spark: SparkSession, data_dir: str | None, size: int | None
) -> int:
    """Return the number of readings to generate: ``size`` if set, else the source row count."""
    if size is not None:
        return size
    if data_dir is None:
        raise ValueError("give a size, or a data folder whose source table sets it")
    return read_logs(spark, data_dir).count()


def read_key_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending requests that each delete a single key from a single piece."""
    requests_df = read_table(spark, data_dir, "delete_requests")
    return requests_df.where(requests_df["request_kind"] == "reading")


def read_input_pieces(spark: SparkSession, data_dir: str) -> Pieces:
    """Read the fleet's pieces as stored, without validation or repair."""
    return Pieces(
        fleet.LAYOUT,
        {
            fleet.OPERATIONAL.name: read_table(spark, data_dir, "operational_pieces"),
            fleet.DIAGNOSTIC.name: read_table(spark, data_dir, "diagnostic_pieces"),
        },
    )
