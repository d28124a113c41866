"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def matches(self, last_parts: int) -> list[str]:
        """Expand this path as a glob and return the last ``last_parts`` segments of each match."""
        statuses = self._file_system.globStatus(self._path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-last_parts:])
            for status in statuses
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text."""
        staging_path = HadoopPath(self._spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._file_system.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path)

    def publish(self, source_path: HadoopPath) -> None:
        """Rename ``source_path`` to this path. Raises ``FileExistsError`` if this path exists."""
        if self.exists() or not self._file_system.rename(source_path._path, self._path):
            raise FileExistsError(self.path)


class UniqueFolder(HadoopPath):
    """A randomly named directory under ``parent``. Only paths of this type are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


class TempFolder(UniqueFolder):
    """A temporary directory that is deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
