"""Read and write CSV reports that round-trip losslessly.

Quotes are escaped by doubling, null is an empty field and an empty string is a pair of quotes.
Timestamps have microsecond precision and no time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from piecework.functions import clock
from piecework.sources.files import HadoopPath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], path: str
) -> None:
    """Write each report to ``<path>/<name>``, as part files whose names sort in row order.

    The directory is published only after all reports are written. An existing directory is first
    renamed to a sibling path ending in ``.replaced``.
    """
    staging_dir = HadoopPath(spark, f"{path}.{uuid4().hex}.draft")
    target_dir = HadoopPath(spark, path)
    for name, df in reports.items():
        timestamp_cols = (
            c.name for c in df.schema if isinstance(c.dataType, TimestampNTZType)
        )
        formatted_df = df.withColumns(
            {
                col_name: clock.format_timestamp(F.col(col_name))
                for col_name in timestamp_cols
            }
        )
        formatted_df.write.csv(f"{staging_dir.path}/{name}", **_CSV_OPTIONS)
    if target_dir.exists():
        HadoopPath(spark, f"{path}.{uuid4().hex}.replaced").publish(target_dir)
    target_dir.publish(staging_dir)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one CSV report and cast its columns to ``schema``."""
    # Spark reads empty strings as null unless given a sentinel value that no field contains.
    empty_sentinel = uuid4().hex
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.csv(
        path, string_schema, multiLine=True, emptyValue=empty_sentinel, **_CSV_OPTIONS
    )
    restored_df = raw_df.replace(empty_sentinel, "")
    return restored_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
