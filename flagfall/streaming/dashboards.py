"""Streaming jobs that overwrite a small output table after every micro-batch.

State is one row per location or day, regardless of trip volume. Late data is never dropped: it updates the counts,
and all derived metrics are recomputed.
"""

from abc import ABC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.anomalies import anomalies_against_previous_month
from flagfall.operators.boroughs import borough_totals, location_counts, top_boroughs
from flagfall.operators.cleaning import filter_valid_records
from flagfall.operators.fares import fare_per_mile
from flagfall.operators.volumes import daily_counts
from flagfall.operators.zones import with_pickup_borough
from flagfall.sources.workspace import materialize
from flagfall.streaming.job import UpsertJob


class Dashboard(UpsertJob, ABC):
    """A job whose `transform` is an aggregation in complete output mode, so every batch holds the full result."""

    output_mode = "complete"
    state_partitions = 2


class TopBoroughs(Dashboard):
    """Track each fleet's top `k` pickup and drop-off boroughs by cumulative trip count."""

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame, k: int = 5):
        super().__init__(spark, folder)
        self.zones = zones
        self.k = k

    def transform(self, records: DataFrame) -> DataFrame:
        return location_counts(filter_valid_records(records))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            batch_id, top_boroughs(borough_totals(batch_df, self.zones), self.k)
        )


class SlidingFareRate(Dashboard):
    """Compute the mean fare per mile by fleet and pickup borough over windows of `days` days, sliding by one day."""

    def __init__(
        self, spark: SparkSession, folder: str, zones: DataFrame, days: int = 7
    ):
        super().__init__(spark, folder)
        self.zones = zones
        self.days = days

    def transform(self, records: DataFrame) -> DataFrame:
        rates = with_pickup_borough(
            fare_per_mile(filter_valid_records(records)), self.zones
        )
        return rates.groupBy(
            "taxi_type", "borough", F.to_date("pickup_ts").alias("pickup_date")
        ).agg(F.count("*").alias("trips"), F.sum("fare_per_mile").alias("rate_total"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Explode daily aggregates, rather than individual trips, into their windows.
        window_starts = F.sequence(
            F.date_sub("pickup_date", self.days - 1), "pickup_date"
        )
        windowed_rates = (
            batch_df.withColumn("period_start", F.explode(window_starts))
            .groupBy("taxi_type", "borough", "period_start")
            .agg(
                F.expr("sum(trips) AS trip_count"),
                F.expr("sum(rate_total) / sum(trips) AS avg_fare_per_mile"),
            )
        )
        self.table.replace(batch_id, windowed_rates)


class DailyAnomalies(Dashboard):
    """Track each fleet's daily trip count and flag anomalies using the previous month's outlier thresholds."""

    def transform(self, records: DataFrame) -> DataFrame:
        return daily_counts(filter_valid_records(records), ["taxi_type"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            batch_id,
            anomalies_against_previous_month(materialize(batch_df), ["taxi_type"]),
        )
