"""Base classes for streaming jobs with a checkpoint directory and an idempotent sink."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagfall.sources.batch_table import BatchTable
from flagfall.sources.workspace import scratch_scope

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that streams records into a table under `folder`. Restarting it there resumes from the checkpoint.

    Spark replays an interrupted micro-batch with the same batch ID and rows. Every sink is idempotent, so no trip
    is lost or double-counted.
    """

    output_mode = "append"
    # Spark keeps one state store per shuffle partition, so jobs with little state need fewer than the cluster default.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the output of `transform`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a `trigger_interval` such as `5 minutes`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(records)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _override_shuffle_partitions(records.sparkSession, self.state_partitions):
            return self.sink(writer).start()

    def drain(self, records: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(records).awaitTermination()


class ForeachBatchJob(StreamJob):
    """A job that writes each micro-batch with `foreachBatch`. Scratch tables are deleted after every batch."""

    rows_per_task = 250_000

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `transform`."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._on_batch)

    def in_shares(self, df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
        """Repartition `count` rows by `keys`, about `rows_per_task` per task, before a high-cardinality aggregation.

        Otherwise Spark runs the partial aggregation in the scan stage, where each task would buffer all its input rows.
        Grouping by these keys then needs no additional shuffle.
        """
        n_tasks = math.ceil(count / self.rows_per_task)
        return (
            df.repartition(
                max(n_tasks, self.spark.sparkContext.defaultParallelism), *keys
            )
            if n_tasks > 1
            else df
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)


class UpsertJob(ForeachBatchJob):
    """A job that updates existing rows. Its `write_batch` must end with a single write to `self.table`."""

    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/table", self.partition_by)

    def result(self) -> DataFrame:
        return self.table.read().drop(*self.partition_by)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark only commits a batch's state once its rows are consumed, so a replayed batch must still be run.
            batch_df.write.format("noop").mode("append").save()
        else:
            super()._on_batch(batch_df, batch_id)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count. A streaming query copies the session config when it starts."""
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
