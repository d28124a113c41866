"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from piecework.sources.files import TempFolder

BROADCAST_BYTES = 8 * 2**20
BROADCAST_ROWS = 1_000_000

_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset.

    It then gets a new temporary folder, which goes when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = TempFolder(
            spark, f"file://{tempfile.gettempdir()}/piecework"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates lineage and gives the planner accurate size statistics, so a join broadcasts
    the result only if it is actually small. Otherwise the result enters the join through a plain
    shuffle, the only plan shape in which AQE splits skewed partitions on the other side. Skew
    handling does not apply when a join input comes directly from an aggregation.
    """
    spark = rows.sparkSession
    temp_dir = TempFolder(spark, f"{get_checkpoint_dir(spark)}/piecework/scratch")
    if (scoped_dirs := _scoped_folders.get()) is not None:
        scoped_dirs.append(temp_dir)
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.mode("append").parquet(
        temp_dir.path
    )
    materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _row_counts[materialized_df] = observation.get["rows"]
    return materialized_df


def collect_aggregates(rows: DataFrame, *aggregates: Column) -> list:
    """Compute bounded-size global aggregates as observed metrics, in a single scan and job."""
    observation = Observation()
    named_aggregates = {f"_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    observed_df = rows.observe(
        observation,
        *(aggregate.alias(name) for name, aggregate in named_aggregates.items()),
    )
    observed_df.write.format("noop").mode("append").save()
    return [observation.get[name] for name in named_aggregates]


def row_count(rows: DataFrame) -> int:
    """Return the row count. Results of ``materialize`` use a cached count and trigger no job."""
    return _row_counts[rows] if rows in _row_counts else rows.count()


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the broadcast byte and row limits.

    Byte size alone is unreliable because Parquet compresses similar rows heavily.
    """
    size_bytes = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= BROADCAST_BYTES and row_count(stored) <= BROADCAST_ROWS


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it is within the broadcast limits."""
    return F.broadcast(stored) if is_broadcastable(stored) else stored


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and sort order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the data materialized inside the block. Intended for long-running loops."""
    temp_dirs: list[TempFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()
