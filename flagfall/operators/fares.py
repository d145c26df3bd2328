"""Fare-per-mile metrics: per-trip rates, averages and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.rules import fare_rate, has_distance
from flagfall.functions.times import month_start
from flagfall.operators.joins import join_null_safe
from flagfall.operators.quantiles import quantiles_of_counts
from flagfall.operators.ranking import repeat_rows, with_row_index
from flagfall.operators.totals import count_trips, row_weight
from flagfall.sources.workspace import materialize


def fare_per_mile(trips: DataFrame, truncate: bool = False) -> DataFrame:
    """Keep trips with a positive distance and add `fare_per_mile`. Other functions take the result as `rates`."""
    return trips.filter(has_distance(truncate)).withColumn("fare_per_mile", fare_rate())


def avg_fare_per_mile(rates: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with the arithmetic mean of per-trip rates, which differs from total fare over total distance."""
    trip_count = row_weight(weight)
    return rates.agg(
        (F.sum(F.col("fare_per_mile") * trip_count) / F.sum(trip_count)).alias(
            "avg_fare_per_mile"
        )
    )


def fare_per_mile_with_avg(rates: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each trip's rate with the overall mean. `rates` is scanned twice; `weight` is an optional count column."""
    per_trip = rates if weight is None else repeat_rows(rates, weight)
    return per_trip.select(
        "fare_per_mile",
        avg_fare_per_mile(rates, weight).scalar().alias("avg_fare_per_mile"),
    )


def fare_series_index(rates: DataFrame) -> DataFrame:
    """Assign a zero-based index to file-backed `rates`, ordered by pickup time and then by rate."""
    sort_columns = ["pickup_ts", "fare_per_mile"]
    return with_row_index(
        rates.select(*sort_columns), sort_columns, "trip_index"
    ).select("trip_index", "fare_per_mile")


def fare_rate_averages(rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean, exact median and pooled rate (total fare over total distance) for each group."""
    counts = materialize(
        rates.groupBy(*by, "fare_per_mile").agg(
            F.count("*").alias("count"),
            F.sum("fare_amount").alias("fares"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    means = counts.groupBy(*by).agg(
        F.expr("sum(count) AS trip_count"),
        F.expr("sum(fare_per_mile * count) / sum(count) AS avg_fare_per_mile"),
        F.expr("sum(fares) / sum(miles) AS pooled_fare_per_mile"),
    )
    medians = quantiles_of_counts(
        counts, "fare_per_mile", {"median_fare_per_mile": 0.5}, by
    )
    return join_null_safe(means, medians, by).select(
        *by,
        "trip_count",
        "avg_fare_per_mile",
        "median_fare_per_mile",
        "pooled_fare_per_mile"
    )


def fare_rate_density(rates: DataFrame, max_bucket: int = 100) -> DataFrame:
    """Build a histogram per fleet and month in $1-per-mile buckets. Higher rates are capped at `max_bucket`."""
    bucket = F.floor(F.least("fare_per_mile", F.lit(float(max_bucket)))).cast("int")
    counts = count_trips(
        rates,
        "taxi_type",
        month_start("pickup_ts").alias("month_start"),
        bucket.alias("bucket"),
    )
    month_window = Window.partitionBy("taxi_type", "month_start")
    trip_total = F.sum("trip_count")
    return counts.withColumn(
        "cumulative_share",
        trip_total.over(month_window.orderBy("bucket")) / trip_total.over(month_window),
    )
