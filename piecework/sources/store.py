"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes it before the new rows exist, and appending to two
directories exposes a partially written reading in between. Every write therefore goes to a new
directory, and a small JSON manifest, committed last, lists the partitions of each table::

    <root>/<table>/write_id=<random>/[fragment_name=H1/][first_day=2025-03-12/]part-*.parquet
    <root>/_versions/000000000007.json

A commit swaps whole partition directories; individual files are left to Spark. Nothing is modified
in place, so an interrupted job leaves the last version intact and readers get snapshot isolation.
A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from piecework.functions.text import from_folder_label, to_folder_label
from piecework.sources.files import HadoopPath, UniqueFolder
from piecework.sources.periods import TimePartitioning
from piecework.sources.scratch import (
    is_broadcastable,
    collect_aggregates,
    get_checkpoint_dir,
)
from piecework.sources.sieve import split_by_bloom_filter

_WRITE_ID = "write_id"
_FIRST_DAY = "first_day"
# The directory name Spark uses for null partition values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_WRITES = 6

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this transaction's changes became visible."""


@dataclass
class _Table:
    schema: dict[str, Any]
    partition_by: list[str]
    paths: list[str]
    periods: TimePartitioning | None = None

    @classmethod
    def from_json(cls, periods: dict[str, Any] | None = None, **fields: Any) -> _Table:
        return cls(**fields, periods=periods and TimePartitioning(**periods))

    @property
    def levels(self) -> list[str]:
        """The partition column names, outermost first."""
        return [*self.partition_by, *([_FIRST_DAY] if self.periods else [])]

    def labels(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return the encoded partition value for each level that can be derived from ``columns``."""
        values = {name: F.col(name) for name in self.partition_by if name in columns}
        if self.periods and self.periods.column in columns:
            values[_FIRST_DAY] = self.periods.first_day()
        return {
            level: to_folder_label(value.cast("string"))
            for level, value in values.items()
        }


class Snapshot:
    """All tables of a store at one version, with the progress metadata saved in ``marks``."""

    def __init__(self, store: Store, version: int, content: dict[str, Any]):
        self.store = store
        self.version = version
        self.marks: dict[str, Any] = content.get("marks", {})
        self._tables = {
            n: _Table.from_json(**t) for n, t in content.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def periods(self, name: str) -> TimePartitioning | None:
        """Return the table's time partitioning, if any."""
        return self._tables[name].periods

    def folders(self, name: str) -> list[str]:
        """Return the table's partition directories, relative to the store root."""
        return sorted(f"{name}/{path}" for path in self._table(name).paths)

    def read(self, name: str) -> DataFrame:
        return self._scan(name, self._table(name).paths)

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that could contain a row of ``keys_df``.

        Partition pruning uses whichever of the table's partition and time columns ``keys_df`` has.
        Pruned directories are never listed.
        """
        return self._scan(name, self._paths_near(name, keys_df))

    def files(self, name: str) -> DataFrame:
        """Return each data file's partition values and ``file_size``, using only a file listing."""
        table = self._table(name)
        if not table.paths:
            return self.read(name).select(
                *table.partition_by, F.lit(0).alias("file_size")
            )
        partition_dirs = [f"{self.store.root}/{path}" for path in self.folders(name)]
        files_df = self.store.spark.read.load(
            partition_dirs, "binaryFile", recursiveFileLookup=True
        )
        labels = {
            c: F.regexp_extract("path", f".*/{c}=([^/]*)/", 1)
            for c in table.partition_by
        }
        partition_cols = (
            from_folder_label(label).alias(column) for column, label in labels.items()
        )
        return files_df.select(*partition_cols, F.col("length").alias("file_size"))

    def _table(self, name: str) -> _Table:
        if name not in self:
            raise KeyError(
                f"{self.store.root} has no table {name!r}, only {self.table_names}"
            )
        return self._tables[name]

    def _paths_near(self, name: str, keys_df: DataFrame) -> list[str]:
        table = self._table(name)
        labels = table.labels(keys_df.columns)
        if not labels or not table.paths:
            return list(table.paths)
        paths_by_partition = defaultdict(list)
        for path in table.paths:
            partition_spec = dict(segment.split("=") for segment in path.split("/"))
            paths_by_partition[
                "/".join(partition_spec[level] for level in labels)
            ].append(path)
        partition_key = F.concat_ws(
            "/",
            *(
                F.coalesce(label, F.lit(_NULL_PARTITION_VALUE))
                for label in labels.values()
            ),
        )
        matched_df = keys_df.select(partition_key.alias("place")).where(
            F.col("place").isin(list(paths_by_partition))
        )
        (matched_partitions,) = collect_aggregates(matched_df, F.collect_set("place"))
        return [
            path
            for partition in matched_partitions
            for path in paths_by_partition[partition]
        ]

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return spark.range(1).select(*null_cols).limit(0)
        data_fields = [field for field in schema if field.name not in table.levels]
        partition_fields = [
            StructField(level, StringType()) for level in (_WRITE_ID, *table.levels)
        ]
        partition_cols = {
            column: from_folder_label(F.col(column))
            .cast(schema[column].dataType)
            .alias(column)
            for column in table.partition_by
        }
        table_dir = f"{self.store.root}/{name}"
        return (
            spark.read.schema(StructType(data_fields + partition_fields))
            .option("basePath", table_dir)
            .parquet(*(f"{table_dir}/{path}" for path in sorted(paths)))
            .select(*(partition_cols.get(column, column) for column in schema.names))
        )


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Its changes are visible only to its own reads.

    Writes run concurrently as separate Spark jobs. Reading a table waits for its pending writes.
    """

    def __init__(
        self,
        store: Store,
        version: int,
        content: dict[str, Any],
        pool: ThreadPoolExecutor,
    ):
        super().__init__(store, version, content)
        self.new_folders: list[UniqueFolder] = []
        self._pool = pool
        self._writes: dict[str, list[Future]] = defaultdict(list)

    def _table(self, name: str) -> _Table:
        self.wait_for(name)
        return super()._table(name)

    def wait_for(self, *names: str) -> None:
        """Block until all writes to the given tables finish, and raise if any failed."""
        for name in names:
            for future in self._writes[name]:
                future.result()

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        periods: TimePartitioning | None = None,
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._tables[name] = _Table(schema.jsonValue(), list(partition_by), [], periods)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        periods: TimePartitioning | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.create(name, rows.schema, partition_by, periods)
        self.append(name, rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        periods: TimePartitioning | None = None,
        sort_by: Sequence[str] = (),
        scattered: bool = False,
    ) -> None:
        """Append ``rows``, cast to the table's schema, as new files each sorted by ``sort_by``.

        A missing table is created, partitioned by ``partition_by`` and ``periods``. Set
        ``scattered`` for shuffled input to rebalance it by partition first; otherwise every task
        writes a small file to every partition. A large partition is still written by many tasks.
        """
        if name not in self:
            self.create(name, rows.schema, partition_by, periods)
        spark = self.store.spark
        table = self._tables[name]
        schema = StructType.fromJson(table.schema).toNullable()
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
        if table.levels:
            rows = rows.withColumns(table.labels(schema.names))
            rows = rows.hint("rebalance", *table.levels) if scattered else rows
        if sort_by:
            rows = rows.sortWithinPartitions(*table.levels, *sort_by)
        write_dir = UniqueFolder(
            spark, f"{self.store.root}/{name}", prefix=f"{_WRITE_ID}="
        )
        self.new_folders.append(write_dir)

        @inheritable_thread_target(spark)
        def write_files() -> None:
            rows.write.partitionBy(*table.levels).parquet(write_dir.path)
            table.paths.extend(
                _list_partition_folders(spark, write_dir.path, table.levels)
            )

        self._writes[name].append(self._pool.submit(write_files))

    def detach(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Remove the partitions that ``read_near`` selects from the table and return their rows.

        The caller appends the rows to retain, so only the affected partitions are rewritten.
        """
        table = self._table(name)
        matched_paths = self._paths_near(name, keys_df)
        table.paths = sorted(set(table.paths) - set(matched_paths))
        return self._scan(name, matched_paths)

    def delete(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Delete and return the rows that match the materialized ``keys_df`` on all its columns.

        If the keys are too large to broadcast, only rows that pass a Bloom filter are joined.
        """
        num_paths_before = len(self._table(name).paths)
        candidates_df = self.detach(name, keys_df)
        if len(self._table(name).paths) == num_paths_before:
            return candidates_df
        if can_broadcast := is_broadcastable(keys_df):
            keys_df = F.broadcast(keys_df)
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(candidates_df, keys_df)
            self.append(name, unmatched_df)
        self.append(
            name,
            candidates_df.join(keys_df, keys_df.columns, "left_anti"),
            scattered=not can_broadcast,
        )
        return candidates_df.join(keys_df, keys_df.columns, "left_semi").select(
            *candidates_df.columns
        )

    def finish(self) -> dict[str, Any]:
        """Wait for all writes and return the manifest for this version."""
        self.wait_for(*self._writes)
        return {
            "tables": {n: asdict(t) for n, t in self._tables.items()},
            "marks": self.marks,
        }


class Store:
    """A folder of tables. Without ``root`` it is a new one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or f"{get_checkpoint_dir(spark)}/piecework/runs/{uuid4().hex}"
        ).rstrip("/")
        self._written: list[UniqueFolder] = []

    def new_folder(self, subdir: str) -> str:
        """Return a unique path under the root for files that are not store tables."""
        return f"{self.root}/{subdir}/{uuid4().hex}"

    def latest_version(self) -> int:
        """Return the latest version, which equals the number of committed transactions.

        Versions are contiguous, so exponential search needs few probes even for a long history.
        """

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version`` (default: latest). Later writes never affect it."""
        version = self.latest_version() if version is None else version
        return Snapshot(self, version, self._content(version))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        time: str | None = None,
    ) -> DataFrame:
        """Create or overwrite a table and return a DataFrame that reads the stored data.

        If ``time`` is given, also partition by that column with a ``TimePartitioning`` fitted to
        the data.
        """
        with self.transaction() as txn:
            txn.replace(
                name,
                rows,
                partition_by,
                time and TimePartitioning.fit(rows, time, partition_by),
            )
        return txn.read(name)

    def adopt(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        time: str | None = None,
    ) -> None:
        """Copy a table into the store unless one with the same name already exists."""
        if name not in self.snapshot():
            self.save(name, rows, partition_by, time)

    @contextmanager
    def transaction(self, from_empty: bool = False) -> Iterator[Transaction]:
        """Commit the block's changes atomically on exit, or commit nothing if it raises.

        With ``from_empty``, the new version contains only what the block writes.
        """
        base_version = self.latest_version()
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            txn = Transaction(
                self,
                base_version + 1,
                self._content(0 if from_empty else base_version),
                pool,
            )
            yield txn
            manifest = txn.finish()
        try:
            self._version_file(txn.version).publish_text(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed during the transaction"
            ) from error
        self._written += txn.new_folders
        _log.info(
            "%s is at version %d, with %s", self.root, txn.version, txn.table_names
        )

    def discard_replaced(self) -> None:
        """Delete the directories this instance wrote that the latest version no longer references.

        Older versions that reference them become unreadable, so the caller must ensure they have no
        readers. Data written by other runs is never deleted; use ``unused_folders`` to list it.
        """
        referenced_writes = {
            path.split("/")[1] for path in self._folders_in_use(keep_versions=1)
        }
        for write_dir in [
            write_dir
            for write_dir in self._written
            if write_dir.name not in referenced_writes
        ]:
            write_dir.discard()
            self._written.remove(write_dir)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the data directories not referenced by the last ``keep_versions`` versions.

        Paths are relative to the root, and deleting them is left to the owner. Call this only when
        no writer is active, since an open transaction's directories are not referenced yet.
        """
        referenced = self._folders_in_use(keep_versions)
        depths = {
            "/".join(path.split("/")[:2]): path.count("/") - 1 for path in referenced
        }
        unreferenced = set()
        for write_dir in HadoopPath(self.spark, f"{self.root}/*/{_WRITE_ID}=*").matches(
            last_parts=2
        ):
            depth = depths.get(write_dir, 0)
            paths = HadoopPath(
                self.spark, f"{self.root}/{write_dir}" + "/*=*" * depth
            ).matches(depth + 2)
            unreferenced |= set(paths) - referenced
        return sorted(unreferenced)

    def _folders_in_use(self, keep_versions: int) -> set[str]:
        snapshots = map(
            self.snapshot, range(self.latest_version(), 0, -1)[:keep_versions]
        )
        return {
            path
            for snapshot in snapshots
            for name in snapshot.table_names
            for path in snapshot.folders(name)
        }

    def _version_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{version:012d}.json")

    def _content(self, version: int) -> dict[str, Any]:
        return json.loads(self._version_file(version).read_text()) if version else {}


def _list_partition_folders(
    spark: SparkSession, write_dir: str, partition_cols: Sequence[str]
) -> list[str]:
    pattern = "/".join([write_dir, *(f"{column}=*" for column in partition_cols)])
    return HadoopPath(spark, pattern).matches(last_parts=len(partition_cols) + 1)
