"""SparkSession setup for command-line runs, and configuration helpers for any session passed to the library."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cache
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "flagfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Unspecified settings come from `spark-submit` and `spark-defaults.conf`."""
    # Recording the Python call site of every expression makes building a plan several times slower.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory without modifying the session. It may be unset only in local mode."""
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_checkpoint_dir()


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def reader_with_task_per_split(spark: SparkSession) -> DataFrameReader:
    """Return a reader that inherits the session's config but never packs multiple small files into one task.

    File packing is only configurable per session, so the reader uses a new session to leave the caller's unchanged.
    """
    reader_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        # Calling getOrCreate() on a running session can leave configs that may only be set at application startup.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    reader_session.conf.set(
        "spark.sql.files.openCostInBytes",
        reader_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    reader_session.conf.unset("spark.sql.files.maxPartitionNum")
    return reader_session.read


@cache
def _local_checkpoint_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="flagfall-")).as_uri()
