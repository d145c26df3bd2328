"""Grouped trip counts and totals. With map-side aggregation, a hot key shuffles only one row per task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName


def row_weight(weight: str | None) -> Column:
    """Return the number of trips a row represents: the `weight` column for pre-aggregated input, otherwise 1."""
    return F.lit(1) if weight is None else F.col(weight)


def count_trips(
    trips: DataFrame, *by: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Compute `trip_count` per group. To roll up finer-grained counts, pass their count column as `weight`."""
    return trips.groupBy(*by).agg(F.sum(row_weight(weight)).alias("trip_count"))


def total_trips(trips: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Compute `trip_count` and `fare_total` per group."""
    return trips.groupBy(*by).agg(
        F.expr("count(*) AS trip_count"), F.expr("sum(fare_amount) AS fare_total")
    )


def merge_totals(
    totals: DataFrame, *by: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Sum partial results of `total_trips` per group and compute any named aggregates in `extra_aggs`."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in ("trip_count", "fare_total"))
    return totals.groupBy(*by).agg(
        *sums, *(column.alias(name) for name, column in extra_aggs.items())
    )


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup row and a drop-off row, each with `is_pickup`, `location_id` and `ts`."""
    return trips.selectExpr("*", "explode(array(true, false)) AS is_pickup").select(
        "taxi_type",
        "is_pickup",
        F.expr("if(is_pickup, pu_location_id, do_location_id) AS location_id"),
        F.expr("if(is_pickup, pickup_ts, dropoff_ts) AS ts"),
    )


def count_trip_ends(trip_ends: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Count `pickups` and `dropoffs` per group in the output of `explode_trip_ends`."""
    return trip_ends.groupBy(*by).agg(
        F.expr("count_if(is_pickup) AS pickups"),
        F.expr("count_if(NOT is_pickup) AS dropoffs"),
    )


def share_of_group(*by: str) -> Column:
    """Return each row's fraction of its group's total `trip_count`. Intended for aggregates with few rows per group."""
    return F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy(*by))
