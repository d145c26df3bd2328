"""A Parquet table updated in numbered batches, with atomic and idempotent commits.

Each batch is written to a new directory, followed by a small commit file listing the table's current directories.
A job that fails midway therefore leaves the table unchanged, and a replayed batch is detected by its ID and skipped.
Files are never overwritten or deleted, so concurrent reads are safe. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.operators.joins import join_null_safe
from flagfall.sources.files import Location

Partitions = Collection[Sequence]

_WRITERS_PER_PARTITION = 16


class BatchTable:
    """A table at `path`, partitioned by the `partition_by` columns, which must be low-cardinality and non-null."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._partition_by = list(partition_by)
        self._known_batch: int | None = None

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, if any. IDs are consecutive, so one directory listing is enough."""
        if self._known_batch is None:
            self._known_batch = max(
                map(int, (self._root / "_commits").glob("[0-9]*")), default=None
            )
        while (
            self._known_batch is not None
            and (self._root / f"_commits/{self._known_batch + 1}").exists()
        ):
            self._known_batch += 1
        return self._known_batch

    def next_batch(self) -> int:
        return (self.last_batch() or 0) + 1

    def has_batch(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot. Given tuples of partition values, list and scan only those partitions."""
        commit = self._last_commit()
        if not commit:
            raise FileNotFoundError(f"No batch has been written to {self._root.uri}")
        schema = StructType.fromJson(commit["schema"])
        folders = (
            commit["folders"]
            if partitions is None
            else _filter_partition_folders(commit["folders"], partitions)
        )
        reader = self._spark.read.schema(schema).option("basePath", self._root.uri)
        return reader.parquet(*((self._root / folder).uri for folder in folders)).to(
            schema
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._commit(batch_id, df, keep=lambda folders: folders)

    def replace(
        self, batch_id: int, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Replace the whole table, or only the given partitions, with `df`."""

        def get_retained_folders(folders: list[str]) -> list[str]:
            return (
                []
                if partitions is None
                else sorted(
                    set(folders) - set(_filter_partition_folders(folders, partitions))
                )
            )

        self._commit(batch_id, df, keep=get_retained_folders)

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the affected partitions with `combine(existing, changes)`. `changes` must be materialized."""
        if not self.has_batch(batch_id):
            affected_partitions, existing = self.beside(changes)
            self.replace(batch_id, combine(existing, changes), affected_partitions)

    def upsert(self, batch_id: int, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes`, matching on `keys` with null-safe equality. `changes` must be materialized."""
        self.merge(
            batch_id,
            changes,
            lambda old, new: join_null_safe(old, new, keys, "anti").unionByName(new),
        )

    def beside(self, df: DataFrame) -> tuple[Partitions, DataFrame]:
        """Return the distinct partition values of `df` and the table's existing rows in those partitions."""
        affected_partitions = df.select(*self._partition_by).distinct().collect()
        return affected_partitions, (
            df.limit(0) if self.last_batch() is None else self.read(affected_partitions)
        )

    def _last_commit(self) -> dict:
        last_batch_id = self.last_batch()
        return (
            {}
            if last_batch_id is None
            else json.loads((self._root / f"_commits/{last_batch_id}").read_text())
        )

    def _commit(
        self, batch_id: int, df: DataFrame, keep: Callable[[list[str]], list[str]]
    ) -> None:
        if self.has_batch(batch_id):
            return
        if self.last_batch() not in (None, batch_id - 1):
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {self.last_batch()} of {self._root.uri}"
            )
        batch_folder = f"write_id={batch_id}-{uuid.uuid4().hex}"
        rebalanced = (
            _repartition_for_write(df, self._partition_by) if self._partition_by else df
        )
        rebalanced.write.partitionBy(*self._partition_by).parquet(
            (self._root / batch_folder).uri
        )
        new_folders = self._root.glob(
            "/".join([batch_folder, *(f"{column}=*" for column in self._partition_by)])
        )
        folders = keep(self._last_commit().get("folders", [])) + new_folders
        commit = {"schema": df.schema.toNullable().jsonValue(), "folders": folders}
        (self._root / f"_commits/{batch_id}").write_text(json.dumps(commit))


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Salt by input partition ID to spread each table partition over a few tasks, which Spark then rebalances."""
    salted = df.withColumn("_salt", F.spark_partition_id() % _WRITERS_PER_PARTITION)
    return salted.hint("rebalance", *partition_by, "_salt").drop("_salt")


def _filter_partition_folders(folders: list[str], partitions: Partitions) -> list[str]:
    target_partitions = {tuple(map(str, values)) for values in partitions}
    return [
        folder
        for folder in folders
        if tuple(
            unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
        )
        in target_partitions
    ]
