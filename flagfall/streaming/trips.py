"""Streaming jobs that append trip-level records to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flagfall.fleets import TRIP_COLUMNS, trip_schema
from flagfall.operators.cleaning import filter_valid_records
from flagfall.operators.zones import ENRICHED_COLUMNS, enrich_trips
from flagfall.sources.day_table import DayTable, count_by_day
from flagfall.streaming.job import ForeachBatchJob, StreamJob


class EnrichedTrips(StreamJob):
    """A stateless job that enriches valid trips with zones and appends them exactly once via Spark's Parquet sink."""

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones

    def transform(self, records: DataFrame) -> DataFrame:
        return enrich_trips(filter_valid_records(records), self.zones).select(
            *ENRICHED_COLUMNS
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/table")

    def result(self) -> DataFrame:
        return self.spark.read.schema(trip_schema(ENRICHED_COLUMNS)).parquet(
            f"{self.folder}/table"
        )


class DistinctTrips(ForeachBatchJob):
    """Deduplicate valid trips, appending only the first delivery no matter how late its duplicates arrive.

    No watermark could safely evict this state, so the output table serves as the state instead: each batch is
    deduplicated against the partitions for its pickup days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._trips = DayTable(spark, f"{folder}/table", trip_schema(TRIP_COLUMNS))

    def transform(self, records: DataFrame) -> DataFrame:
        return filter_valid_records(records).select(*TRIP_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = count_by_day(batch_df)
        trips = self.in_shares(
            batch_df, TRIP_COLUMNS, sum(row.rows for row in daily_counts)
        ).distinct()
        self._trips.add(trips, [row.day for row in daily_counts])

    def result(self) -> DataFrame:
        return self._trips.read()
