"""Strict parsing of CSV exports.

Spark's CSV reader tolerates stray quotes and padded numbers, so it would accept malformed lines.
Lines are instead read as text and validated against the format before their fields are cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, TimestampNTZType

from piecework.functions.logic import explode_structs, make_struct
from piecework.rules import TableRules
from piecework.sources.files import HadoopPath
from piecework.sources.scratch import broadcast_if_small

# A field is either double-quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}",
}
_BYTE_ORDER_MARK = "\ufeff"
# The leading underscore makes Spark skip this directory when reading the lines.
_EXPORT_NAMES_PATH = "_names/exports"


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write ``raw_text`` as UTF-8 text to a new directory, with one partition per ``file_name``.

    Each export gets one part file per task that holds its lines. File names may exceed the
    directory name limit, so partitions are named by hash and a lookup table stores the originals.
    """
    text = F.coalesce("raw_text", F.lit(""))
    # Readers strip a BOM at the start of a file, so prepend an empty line to preserve it.
    bom_safe_text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    ).otherwise(text)
    name_hash = F.sha2("file_name", 256).alias("export")
    lines_df.select(name_hash, bom_safe_text.alias("value")).write.partitionBy(
        "export"
    ).text(path)
    lines_df.select("file_name").distinct().select(name_hash, "*").write.parquet(
        f"{path}/{_EXPORT_NAMES_PATH}"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``raw_text`` per line from plain files or ``write_lines`` output."""
    lines_df = spark.read.schema("raw_text string").text(path, recursiveFileLookup=True)
    name_hash = F.regexp_extract(
        "_metadata.file_path", "/export=([^/]+)/[^/]+$", 1
    ).alias("export")
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    if not HadoopPath(spark, f"{path}/{_EXPORT_NAMES_PATH}").exists():
        return lines_df.select(decoded_name.alias("file_name"), "raw_text")
    names_df = spark.read.schema("export string, file_name string").parquet(
        f"{path}/{_EXPORT_NAMES_PATH}"
    )
    return (
        lines_df.select(name_hash, decoded_name.alias("plain_name"), "raw_text")
        .join(broadcast_if_small(names_df), "export", "left")
        .select(F.coalesce("file_name", "plain_name").alias("file_name"), "raw_text")
    )


def parse_lines(lines_df: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """Return the valid records (``file_name`` plus typed columns) and the raw rejected lines.

    Empty lines and headers are dropped. A valid line has one non-empty, well-formed field per
    column and satisfies the table's length limits. Fields are not trimmed and keys are not checked.
    """
    text = F.col("raw_text")
    terminated_text = F.concat(text, F.lit(","))
    is_record = terminated_text.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(rules.columns)}}}\z"
    )
    fields = F.when(
        is_record, F.regexp_extract_all(terminated_text, F.lit(f"({_FIELD_PATTERN}),"))
    )
    parsed_cols = {
        c.name: _parse_field(F.get("_fields", i), c) for i, c in enumerate(rules.schema)
    }
    # Each single-element explode stops the optimizer from re-evaluating its expression per use.
    parsed_df = (
        lines_df.where(~text.isin("", ",".join(rules.columns)))
        .withColumn("_fields", F.explode(F.array(fields)))
        .select("*", explode_structs([make_struct(**parsed_cols)]))
    )
    is_valid = F.col("_fields").isNotNull() & rules.is_valid()
    return (
        parsed_df.where(is_valid).select("file_name", *rules.columns),
        parsed_df.where(~is_valid).select(*lines_df.columns),
    )


def _parse_field(raw_field: Column, schema_field: StructField) -> Column:
    """Cast a CSV field to its schema type, returning null if it is empty or malformed."""
    unquoted = F.replace(
        F.substr(raw_field, F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    pattern = _TYPE_PATTERNS.get(schema_field.dataType)
    is_well_formed = text.rlike(rf"\A{pattern}\z") if pattern else text != ""
    return F.when(is_well_formed, text.try_cast(schema_field.dataType))
