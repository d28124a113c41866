"""Store each piece as a plain Parquet table, for sites and tools that do not use a ``Store``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from piecework.functions.text import from_folder_label, to_folder_label
from piecework.layout import FRAGMENT_COL
from piecework.sources.files import HadoopPath


def write_piece_tables(df: DataFrame, path: str, always: Iterable[str] = ()) -> None:
    """Write one group into a new folder, in one pass, as a table ``fragment_name=<name>`` each.

    The tables have no ``fragment_name`` column. Fragments in ``always`` get one even if empty.
    """
    spark = df.sparkSession
    partition_value = to_folder_label(F.col(FRAGMENT_COL))
    df.withColumn(FRAGMENT_COL, partition_value).write.partitionBy(
        FRAGMENT_COL
    ).parquet(path)
    required_partitions = F.transform(
        F.lit(list(always)).cast("array<string>"), to_folder_label
    )
    for partition in (
        spark.range(1, numPartitions=1).select(required_partitions).first()[0]
    ):
        HadoopPath(spark, f"{path}/{FRAGMENT_COL}={partition}").make_folder()


def read_piece_tables(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all tables under ``path`` in a single scan, tagging each row with its fragment name.

    The schema is explicit, so tables without data files are supported.
    """
    read_schema = StructType([*schema, StructField(FRAGMENT_COL, StringType())])
    df = spark.read.schema(read_schema).parquet(path)
    return df.select(
        from_folder_label(F.col(FRAGMENT_COL)).alias(FRAGMENT_COL), *schema.names
    )
