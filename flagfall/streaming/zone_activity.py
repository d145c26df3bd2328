"""Streaming jobs that aggregate trips by zone and time. Each batch rewrites only the affected month partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import TRIP_COLUMNS
from flagfall.functions.rules import (
    LATE_AFTER_HOURS,
    is_expensive_short,
    is_future,
    is_late,
)
from flagfall.functions.times import hour_start, month_start
from flagfall.operators.cleaning import filter_valid_records
from flagfall.operators.timeline import merge_sessions, build_partial_sessions
from flagfall.operators.totals import merge_totals, total_trips
from flagfall.operators.zones import look_up_zone
from flagfall.sources.files import Location, write_if_absent
from flagfall.sources.workspace import materialize
from flagfall.streaming.job import UpsertJob


class HourlyZoneCounts(UpsertJob):
    """Aggregate pickups and fares per zone and clock hour for trips delivered within `late_after_hours` of pickup.

    Lateness is determined per trip from its delivery time. A watermark would depend on batch boundaries, could be
    advanced by a single future-dated meter timestamp, and would silently drop late trips.
    """

    partition_by = ("month",)

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self._set_aside = Location(spark, f"{folder}/set_aside")

    def transform(self, records: DataFrame) -> DataFrame:
        reason = F.when(is_future(), "future").when(
            is_late(self.late_after_hours), "late"
        )
        return filter_valid_records(records).select(
            *TRIP_COLUMNS, "source_file", "delivered_at", reason.alias("reason")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["month", "hour_start", "pu_location_id"]
        on_time = batch_df.filter("reason IS NULL").withColumns(
            {"month": month_start("pickup_ts"), "hour_start": hour_start("pickup_ts")}
        )
        # Reading the batch twice is cheaper than materializing all of it for the few quarantined rows.
        write_if_absent(
            batch_df.filter("reason IS NOT NULL"), self._set_aside / f"batch={batch_id}"
        )
        totals = materialize(total_trips(on_time, *group_keys))
        self.table.merge(
            batch_id,
            totals,
            lambda existing, updates: merge_totals(
                existing.unionByName(updates), *group_keys
            ),
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined trips excluded from the counts, with a `reason` of `late` or `future`."""
        return self.spark.read.parquet(self._set_aside.uri).drop("batch")


class ExpensiveShortAlerts(UpsertJob):
    """Upsert one alert per day and pickup zone as expensive short trips arrive."""

    output_mode = "update"
    partition_by = ("month",)
    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones

    def transform(self, records: DataFrame) -> DataFrame:
        flagged = filter_valid_records(records).filter(is_expensive_short())
        return flagged.groupBy(
            F.to_date("pickup_ts").alias("pickup_date"), "pu_location_id"
        ).agg(
            F.count("*").alias("flagged_trips"),
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("fare_amount").alias("max_fare"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_keys = ["pickup_date", "pu_location_id"]
        alerts = look_up_zone(
            batch_df, self.zones, "pu_location_id", zone_name="zone_name"
        ).select(
            *merge_keys,
            "zone_name",
            "flagged_trips",
            "first_pickup_ts",
            "max_fare",
            month_start("pickup_date").alias("month"),
        )
        self.table.upsert(batch_id, materialize(alerts), merge_keys)


class ZonePickupSessions(UpsertJob):
    """Sessionize pickups per zone, allowing at most `max_gap_seconds` between consecutive pickups.

    A trip can arrive arbitrarily late and extend a session or merge two, so a session window could never evict its
    state. Sessions are stored in the table instead, split at month boundaries on write and merged on read.
    """

    partition_by = ("month",)

    def __init__(self, spark: SparkSession, folder: str, max_gap_seconds: int = 900):
        super().__init__(spark, folder)
        self.max_gap_seconds = max_gap_seconds

    def transform(self, records: DataFrame) -> DataFrame:
        return filter_valid_records(records).select(
            "pu_location_id", "pickup_ts", "fare_amount"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_monthly_sessions(
            existing: DataFrame, updates: DataFrame
        ) -> DataFrame:
            return merge_sessions(
                existing.unionByName(updates),
                self.max_gap_seconds,
                ["pu_location_id", "month"],
            )

        partial_sessions = build_partial_sessions(
            batch_df, self.max_gap_seconds
        ).withColumn("month", month_start("first_pickup_ts"))
        self.table.merge(
            batch_id, materialize(partial_sessions), merge_monthly_sessions
        )

    def result(self) -> DataFrame:
        return merge_sessions(super().result(), self.max_gap_seconds)
