"""Helpers shared by the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from piecework.sources.store import Store
from piecework.sources.tables import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_test_data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return a timestamp at the given offset from the base time, 2025-03-12 08:00."""
    return datetime(2025, 3, 12, 8) + timedelta(minutes=minutes, **more)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=True)) for r in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def reading(
    vin: str | int, minute: float = 0, speed: int = 50, temp: int = 90
) -> tuple:
    """Build a ``vehicle_logs`` row. An integer ``vin`` is formatted as a short VIN, e.g. VIN000001."""
    return (
        at(minute),
        vin if isinstance(vin, str) else f"VIN{vin:06d}",
        speed,
        40,
        "Quay",
        temp,
    )


def create_logs_df(spark: SparkSession, readings: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "vehicle_logs", readings)


def create_feed_df(
    spark: SparkSession, messages: Iterable[tuple[int, datetime, tuple]]
) -> DataFrame:
    """Create a feed DataFrame from (message ID, received time, reading), one batch per message."""
    return create_df(
        spark,
        "reading_feed",
        [(msg_id, msg_id, received_at, *row) for msg_id, received_at, row in messages],
    )


def list_data_files(store: Store, table: str) -> set[str]:
    return set(store.read(table).inputFiles())


def get_partition_dates(paths: Iterable[str]) -> set[str]:
    """Extract the ``first_day`` partition values from file paths."""
    return {day for path in paths for day in re.findall(r"first_day=([\d-]+)", path)}


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    shuffled_rows: int = 0
    most_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect Spark job, task and shuffle metrics for the block. Values are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics.jobs = len(job_ids)
    attempts = [
        *map(status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    ]
    metrics.most_tasks = max((attempt.numTasks() for attempt in attempts), default=0)
    metrics.shuffled_rows = sum(attempt.shuffleWriteRecords() for attempt in attempts)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples, with floats rounded to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual, expected = bag(actual), bag(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"


def assert_matches_sql(
    dtypes: list[tuple], rows: list[Row], sql: str, data_dir: str
) -> None:
    """Assert that column names, column order, types and rows match DuckDB's result for ``sql``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert dtypes == [
        (n, DUCKDB_TO_SPARK_TYPES[str(t)])
        for n, t in zip(expected.columns, expected.types)
    ]
    assert_same_rows(rows, expected.fetchall())
