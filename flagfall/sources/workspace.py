"""Materialize intermediate tables in the shared directory configured by `spark.checkpoint.dir`."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from flagfall.session import checkpoint_dir, held_setting
from flagfall.sources.files import Location, TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")
_folder_by_table: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> Location:
    return Location(spark, checkpoint_dir(spark))


def default_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job with no output path. It is never cleaned up."""
    return (shared_folder(spark) / f"flagfall-output/{label}-{uuid.uuid4().hex}").uri


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the shared directory, deleted when the `scratch_scope` or application exits."""
    return _new_folder(spark, label).location.uri


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch directories and tables created inside the block.

    Yields a variant of `materialize` for results that must outlive the scope.
    """
    folders: list[TemporaryFolder] = []
    outer_folders = _scoped_folders.get([])

    def materialize_in_outer_scope(df: DataFrame) -> DataFrame:
        table = materialize(df)
        folders.remove(_folder_by_table[table])
        outer_folders.append(_folder_by_table[table])
        return table

    token = _scoped_folders.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of at a later garbage collection."""
    return held_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute `df` once, write it to the shared directory as Parquet and read it back.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it is columnar and gives Spark accurate
    size statistics for join planning.
    """
    folder = _new_folder(df.sparkSession, "table")
    path = (folder.location / "rows").uri
    df.write.parquet(path, partitionBy=list(partition_by))
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folder_by_table[table] = folder
    return table


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` in one pass as two tables: the rows that satisfy `condition`, and all remaining rows."""
    # Allowing more concurrent writers than output partitions lets tasks write without buffering and sorting rows.
    with held_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        table = materialize(df.withColumn("side", condition.eqNullSafe(True)), "side")

    def read_partition(side: str) -> DataFrame:
        folder = _folder_by_table[table].location / f"rows/side={side}"
        reader = df.sparkSession.read.schema(df.schema)
        return (
            reader.parquet(folder.uri) if folder.exists() else reader.parquet().limit(0)
        )

    return read_partition("true"), read_partition("false")


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. The tables must not be read afterwards."""
    for table in tables:
        _folder_by_table.pop(table).remove()


def replace_materialized(
    previous_df: DataFrame | None, next_df: DataFrame
) -> DataFrame:
    """Materialize the next iteration's result, then drop the previous result it was derived from, if any."""
    table = materialize(next_df)
    if previous_df is not None:
        drop_materialized(previous_df)
    return table


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(shared_folder(spark), f"flagfall-{label}")
    _scoped_folders.get([]).append(folder)
    return folder
