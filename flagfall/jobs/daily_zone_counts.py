"""A persistent table of daily pickups per zone, updated incrementally as late trips arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.times import month_start
from flagfall.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small
from flagfall.operators.totals import merge_totals, total_trips
from flagfall.sources.batch_table import BatchTable
from flagfall.sources.workspace import materialize, scratch_scope

_KEY_COLUMNS = ("taxi_type", "pickup_date", "pu_location_id")
_DELIVERY_COLUMNS = ("source_file", "delivered_at")


class DailyZoneCounts:
    """Trip and fare totals per fleet, day and pickup location at `path`. A batch rewrites only the affected months.

    Processed deliveries are tracked in the same table, so they are committed atomically with the counts. A delivery
    is all rows of a fleet with the same `source_file` and `delivered_at`. Deliveries already processed are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, ["kind", "month"])

    def merge(self, batch: int | Column, trips: DataFrame) -> None:
        """Merge trips from new deliveries. `batch` may be a column assigning whole deliveries to sequential batches."""
        batched_trips = trips.withColumns(
            {"pickup_date": F.to_date("pickup_ts"), "last_batch": F.lit(batch)}
        )
        if self._table.last_batch() is not None:
            processed = (
                self._table.read()
                .filter("kind = 'deliveries'")
                .select("taxi_type", *_DELIVERY_COLUMNS)
            )
            batched_trips = batched_trips.join(
                broadcast_if_small(processed, MAX_FILE_LIST_BYTES),
                processed.columns,
                "anti",
            )
        with scratch_scope():
            changes = materialize(_aggregate_batches(batched_trips))
            batch_ids = sorted(
                batch_id
                for (batch_id,) in changes.select("last_batch").distinct().collect()
            )
            for batch_id in batch_ids:
                self._table.merge(
                    self._table.next_batch(),
                    changes.filter(F.col("last_batch") == batch_id),
                    _merge_totals,
                )
            if self._table.last_batch() is None:
                self._table.append(1, changes)

    def backfill(self, trips: DataFrame, year: int) -> None:
        """Merge a year's deliveries as batches 1 to 12, by month of delivery, reading the trips only once.

        Deliveries before `year` are assigned to the first batch, and those after it to the last.
        """
        month_number = f"(year(delivered_at) - {year:d}) * 12 + month(delivered_at)"
        self.merge(F.expr(f"least(greatest({month_number}, 1), 12)"), trips)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter("kind = 'counts'")
            .select(*_KEY_COLUMNS, "trip_count", "fare_total", "last_batch")
        )


def _aggregate_batches(trips: DataFrame) -> DataFrame:
    """Aggregate each batch's totals by key (`kind = 'counts'`) and by delivery (`kind = 'deliveries'`)."""
    stack_expr = """stack(2, 'counts', pickup_date, pu_location_id, NULL, NULL, 'deliveries', NULL, NULL, source_file,
        delivered_at) AS (kind, pickup_date, pu_location_id, source_file, delivered_at)"""
    stacked_totals = (
        total_trips(trips, *_KEY_COLUMNS, *_DELIVERY_COLUMNS, "last_batch")
        .selectExpr("taxi_type", stack_expr, "last_batch", "trip_count", "fare_total")
        .withColumn(
            "month", F.coalesce(month_start("pickup_date"), month_start("delivered_at"))
        )
    )
    return merge_totals(
        stacked_totals, *_KEY_COLUMNS, *_DELIVERY_COLUMNS, "kind", "month", "last_batch"
    )


def _merge_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    return merge_totals(
        stored.unionByName(totals),
        *_KEY_COLUMNS,
        *_DELIVERY_COLUMNS,
        "kind",
        "month",
        last_batch=F.max("last_batch"),
    )
