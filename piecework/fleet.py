"""Schema, validation rules and default layout for the vehicle readings table."""

from datetime import timedelta

from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from piecework.layout import ColumnGroup, KeyRange, Layout
from piecework.rules import TableRules

TABLE_RULES = TableRules(
    schema=StructType(
        [
            StructField("ts", TimestampNTZType(), nullable=False),
            StructField("vin", StringType(), nullable=False),
            StructField("speed", IntegerType(), nullable=False),
            StructField("fuel_level", IntegerType(), nullable=False),
            StructField("location_name", StringType(), nullable=False),
            StructField("engine_temp", IntegerType(), nullable=False),
        ]
    ),
    key=("vin", "ts"),
    max_lengths={"vin": 20, "location_name": 100},
)

# Column groups, with the captions shown in data loss reports.
OPERATIONAL = ColumnGroup(
    "Operational",
    ("speed", "fuel_level", "location_name"),
    caption="Speed, FuelLevel, Location",
)
DIAGNOSTIC = ColumnGroup("Diagnostic", ("engine_temp",), caption="EngineTemp")

# Bounds are compared lexicographically, so "VIN002500AB" falls in the gap between H1 and H2.
LAYOUT = Layout(
    columns=tuple(TABLE_RULES.columns),
    key=TABLE_RULES.key,
    ranges=(
        KeyRange("H1", "VIN000001", "VIN002500"),
        KeyRange("H2", "VIN002501", "VIN005000"),
        KeyRange("H3", "VIN005001", "VIN007500"),
        KeyRange("H4", "VIN007501", "VIN010000"),
    ),
    groups=(OPERATIONAL, DIAGNOSTIC),
    time="ts",
)

# Maximum timestamp offset between a reading's two column groups, due to rounding or clock drift.
CLOCK_DRIFT = timedelta(seconds=1)

# Minimum and maximum values reported by a working sensor.
VALID_RANGES = {"speed": (0, 120), "fuel_level": (5, 100), "engine_temp": (70, 120)}
