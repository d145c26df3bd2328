"""Exactly-once ingestion of delivered files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.cleaning import filter_valid_records
from flagfall.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small
from flagfall.sources.batch_table import BatchTable
from flagfall.sources.workspace import materialize

FILE_KEY = ["taxi_type", "source_file"]


def list_files(records: DataFrame) -> DataFrame:
    """Materialize one row per delivered file, with its row count and earliest arrival time."""
    return materialize(
        records.groupBy(*FILE_KEY).agg(
            F.count("*").alias("rows_read"), F.min("delivered_at").alias("arrived_at")
        )
    )


class FileLoader:
    """A table of cleaned trips under `folder`, with a ledger of loaded files.

    A run writes its trips to a new folder, then commits by recording its files and that folder in the ledger. Only
    folders referenced by the ledger belong to the table. If a run fails between the two writes, its files still
    count as new and its uncommitted trips are never visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._trips_dir = f"{folder}/trips"
        self._ledger = BatchTable(spark, f"{folder}/ledger")

    def load(self, records: DataFrame, files: DataFrame | None = None) -> int:
        """Append the valid trips from files not yet loaded, and return the number of new files.

        `files` restricts this run to a subset of `list_files(records)`. It defaults to all files.
        """
        run_number = self._ledger.next_batch()
        files = list_files(records) if files is None else files
        if run_number > 1:
            files = files.join(self.ledger(), FILE_KEY, "anti")
        new_files = materialize(files)
        new_file_count = new_files.count()
        if new_file_count or run_number == 1:
            load_id = f"run-{run_number}-{uuid.uuid4().hex}"
            trips = filter_valid_records(records).join(
                broadcast_if_small(new_files, MAX_FILE_LIST_BYTES), FILE_KEY, "semi"
            )
            trips.drop("pickup_text", "dropoff_text").write.parquet(
                f"{self._trips_dir}/_load={load_id}"
            )
            self._ledger.append(
                run_number,
                new_files.withColumns(
                    {"loaded_in_run": F.lit(run_number), "load": F.lit(load_id)}
                ),
            )
        return new_file_count

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, with the run that loaded it. Runs with no new files use no run number."""
        return self._ledger.read()

    def trips(self) -> DataFrame:
        """Return the valid trips from all files in the ledger."""
        committed_loads = materialize(
            self.ledger().selectExpr("load AS _load").distinct()
        )
        return (
            self._spark.read.parquet(self._trips_dir)
            .join(broadcast_if_small(committed_loads), "_load", "semi")
            .drop("_load")
        )
