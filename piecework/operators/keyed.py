"""Per-key operations that tolerate data skew.

Rows with the same key are either pre-aggregated map-side, before any shuffle, or distributed across
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.session import get_shuffle_partitions
from piecework.sources.scratch import broadcast_if_small, materialize

COPIES_PER_CHUNK = 100_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def tally(frames: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Count rows per key across all inputs, with one count column named after each input.

    This replaces a full outer join: it needs one shuffle regardless of the number of inputs, and
    duplicate keys are summed instead of causing join fan-out.
    """
    tagged = union_all(
        df.select(*key, F.lit(index).alias("_side"))
        for index, df in enumerate(frames.values())
    )
    counts = (
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(frames)
    )
    return tagged.groupBy(*key).agg(*counts)


def tally_colocated(frames: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Like ``tally``, for inputs co-bucketed by the key. Joins preserve bucketing; unions do not."""
    counts = (
        df.groupBy(*key).agg(F.count("*").alias(name)) for name, df in frames.items()
    )
    return reduce(lambda a, b: a.join(b, list(key), "full"), counts).fillna(
        0, subset=list(frames)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_by``, then by the other columns. Nulls sort first."""
    return _select_row_per_key(df, key, F.min(_sort_key(df, key, order_by)))


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``, then by the other columns. Nulls sort first."""
    return _select_row_per_key(df, key, F.max(_sort_key(df, key, order_by)))


def _sort_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.struct(
        *order_by, *(name for name in df.columns if name not in {*key, *order_by})
    )


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], row_agg: Column
) -> DataFrame:
    selected = df.groupBy(*key).agg(row_agg.alias("_row"))
    return selected.select(*key, "_row.*").select(*df.columns)


def find_existing_keys(table: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the distinct ``lookup_keys`` that exist in the same columns of a much larger ``table``.

    When ``lookup_keys`` is read from small files, Spark filters the table during the scan and
    shuffles only the matches. An anti join with the table on the right would shuffle all of it.
    """
    key = lookup_keys.columns
    distinct_keys = broadcast_if_small(lookup_keys).distinct()
    return table.select(*key).distinct().join(distinct_keys, key, "left_semi")


def anti_join_large_table(
    df: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in a much larger ``table``."""
    existing_keys = find_existing_keys(table, df.select(*key))
    return df.join(existing_keys, list(key), "left_anti").select(*df.columns)


def flag_existing_keys(
    df: DataFrame, table: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in a much larger ``table``."""
    existing_keys = find_existing_keys(table, df.select(*key)).withColumn(
        flag_col, F.lit(True)
    )
    return skew_safe_join(df, existing_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def skew_safe_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a computed ``table`` with few rows per key.

    The table is materialized so that its size is known. A small table is broadcast, which avoids
    shuffling ``df``; otherwise adaptive query execution splits the hot keys across many tasks.
    """
    return df.join(broadcast_if_small(materialize(table)), list(key), how)


def replicate_rows(
    df: DataFrame, count_col: str, copy_number: str | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Copies are generated in chunks that are first repartitioned across the cluster, so no single task
    builds all copies of a row. ``copy_number`` names an optional column with a zero-based copy index.
    """
    columns = [name for name in df.columns if name != count_col]
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK))
    chunk_end = F.least(F.col("_start") + COPIES_PER_CHUNK, F.col(count_col)) - 1
    copies = (
        df.where(F.col(count_col) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_start")
        .select(*columns, F.explode(F.sequence("_start", chunk_end)).alias("_copy"))
    )
    return (
        copies.withColumnRenamed("_copy", copy_number)
        if copy_number
        else copies.drop("_copy")
    )


def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Remove one matching row from ``df`` for each row of ``other_df``: a skew-safe ``exceptAll``."""
    counts = tally({"_had": df, "_taken": other_df}, df.columns)
    remaining_count = (F.col("_had") - F.col("_taken")).alias("_left")
    return replicate_rows(counts.select(*df.columns, remaining_count), "_left")
