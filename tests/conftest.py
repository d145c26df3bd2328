import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flagfall.operators import joins
from flagfall.session import build_session
from tests.awkward_data import write_edge_case_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    # A time zone with DST exposes any step that does not treat timestamps as wall-clock values.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Limit JIT compilation, whose overhead outweighs its benefit for hundreds of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    # Without Hadoop's native library, the default manager starts several processes for every checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("flagfall-tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small dataset plus edge-case rows for every rule boundary."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_dir, data_dir)
    return data_dir


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(
    monkeypatch: pytest.MonkeyPatch, configure: Callable[[str, str], None]
) -> None:
    """Disable automatic broadcasts and force every join to use its large-table strategy."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "is_small", lambda *_: False)
