"""Hadoop FileSystem helpers for listing, renaming and writing marker files on any storage Spark can access."""

import math
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flagfall.session import held_setting

_MAX_OPEN_FILES = 8


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "Location":
        return Location(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this directory, that match a pattern such as `year=*/month=*`."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_bytes(self, max_bytes: float = math.inf) -> bytes:
        """Read a small file into memory. Raise `ValueError` if it exceeds `max_bytes`."""
        if self._file_system.getFileStatus(self._path).getLen() > max_bytes:
            raise ValueError(f"{self.uri} is larger than {max_bytes} bytes")
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        parent_uri, _, name = self.uri.rpartition("/")
        temp_file = Location(self.spark, parent_uri) / f".{name}.{uuid.uuid4().hex}"
        stream = temp_file._file_system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)


class TemporaryFolder:
    """A uniquely named temporary directory under `parent`. These are the only paths the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.make_folder()
        self.location._file_system.deleteOnExit(self.location._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self.location._file_system.delete(self.location._path, True)
        self.location._file_system.cancelDeleteOnExit(self.location._path)


def write_split(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet table partitioned by the low-cardinality `partition_by` columns.

    Each task keeps one writer open per output partition. By default, Spark would first buffer and sort the task's rows.
    """
    with held_setting(
        df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        df.write.partitionBy(*partition_by).parquet(path)


def write_if_absent(df: DataFrame, target: Location) -> None:
    """Atomically write `df` to `target` as Parquet, unless a previous attempt already did."""
    if not target.exists():
        staging = TemporaryFolder(
            Location(target.spark, target.uri.rpartition("/")[0]), "_staging"
        )
        df.write.parquet((staging.location / "rows").uri)
        (staging.location / "rows").rename_to(target)
        staging.remove()
