"""Streaming file source that combines both fleets into a single record stream."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import FLEETS
from flagfall.operators.cleaning import normalize_fleet
from flagfall.sources.tables import SCHEMAS


def read_record_stream(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `<landing_dir>/yellow_trips` and `<landing_dir>/green_trips`.

    Records have normalized column names and parsed timestamps, but are not yet validated.
    """
    options = {"recursiveFileLookup": True}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = max_files_per_batch
    return normalize_fleet(
        *(
            spark.readStream.schema(SCHEMAS[fleet.table])
            .options(**options)
            .parquet(f"{landing_dir}/{fleet.table}")
            for fleet in FLEETS
        )
    )
