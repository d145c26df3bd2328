"""Fare-per-mile, fare outlier and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.times import month_start
from flagfall.jobs.chart_results import FARE_SCHEMA
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators import fares, outliers, reversals
from flagfall.operators.zones import with_pickup_borough
from flagfall.plans.inputs import (
    WITH_TRIPS,
    anomaly_sql,
    fences_sql,
    load_march_rates,
    load_rates,
    load_records,
    load_trips,
    load_zones,
    publish,
    quantile_sql,
)
from flagfall.sources.workspace import materialize

_MARCH_RATES = "rates WHERE taxi_type = 'yellow_taxi' AND month_start = '2023-03-01'"


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare per mile for every valid trip with a positive distance."""
    return load_rates(spark, data_dir).select(
        "taxi_type", "pickup_ts", "trip_distance", "fare_amount", "fare_per_mile"
    )


FARE_PER_MILE_SQL = f"{WITH_TRIPS} SELECT taxi_type, pickup_ts, trip_distance, fare_amount, fare_per_mile FROM rates"


def avg_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fare per mile of March 2023 yellow taxi trips."""
    return fares.avg_fare_per_mile(load_march_rates(spark, data_dir))


AVG_FARE_PER_MILE_SQL = (
    f"{WITH_TRIPS} SELECT avg(fare_per_mile) AS avg_fare_per_mile FROM {_MARCH_RATES}"
)


def fare_per_mile_with_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each March 2023 yellow taxi trip's fare per mile with the monthly average."""
    return fares.fare_per_mile_with_avg(
        materialize(load_march_rates(spark, data_dir).select("fare_per_mile"))
    )


FARE_PER_MILE_WITH_AVG_SQL = f"""{WITH_TRIPS}
SELECT fare_per_mile, avg(fare_per_mile) OVER () AS avg_fare_per_mile FROM {_MARCH_RATES}
"""


def march_fare_per_mile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each March 2023 yellow taxi trip's fare per mile with the monthly average, and read the output back."""
    name = DEFAULT_SETTINGS.fare_result
    return publish(
        spark, {name: fare_per_mile_with_avg(spark, data_dir)}, output_dir
    ).read_lines(name, FARE_SCHEMA)


MARCH_FARE_PER_MILE_SQL = FARE_PER_MILE_WITH_AVG_SQL


def fare_series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index March 2023 yellow taxi fares per mile in pickup order to build the fare chart series."""
    return fares.fare_series_index(load_march_rates(spark, data_dir))


FARE_SERIES_INDEX_SQL = f"""{WITH_TRIPS}
SELECT row_number() OVER (ORDER BY pickup_ts, fare_per_mile) - 1 AS trip_index, fare_per_mile FROM {_MARCH_RATES}
"""


def fare_per_mile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and distance-weighted fare per mile by fleet, pickup borough and month."""
    rates = with_pickup_borough(
        load_rates(spark, data_dir), load_zones(spark, data_dir)
    )
    rates_with_month = rates.withColumn("month_start", month_start("pickup_ts"))
    return fares.fare_rate_averages(
        rates_with_month, ["taxi_type", "borough", "month_start"]
    )


FARE_PER_MILE_BY_BOROUGH_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_borough AS borough, month_start, count(*) AS trip_count,
    avg(fare_per_mile) AS avg_fare_per_mile, {quantile_sql("fare_per_mile", 50)} AS median_fare_per_mile,
    sum(fare_amount) / sum(trip_distance) AS pooled_fare_per_mile
FROM rates GROUP BY 1, 2, 3
"""


def fare_rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares per mile into monthly histograms so they can be charted at any data volume."""
    return fares.fare_rate_density(load_rates(spark, data_dir))


FARE_RATE_DENSITY_SQL = f"""{WITH_TRIPS}, bucketed AS (
    SELECT taxi_type, month_start, floor(least(fare_per_mile, 100))::INT AS bucket,
        cume_dist() OVER (PARTITION BY taxi_type, month_start ORDER BY fare_per_mile) AS share
    FROM rates
)
SELECT taxi_type, month_start, bucket, count(*) AS trip_count, max(share) AS cumulative_share
FROM bucketed GROUP BY ALL
"""


def fare_rate_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare-per-mile outlier bounds for each fleet, and count the trips outside them."""
    return outliers.fare_rate_fences(load_rates(spark, data_dir))


FARE_RATE_FENCES_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, count(*) AS trip_count, q_lo, q_hi, lower_bound, upper_bound,
    count(*) FILTER (fare_per_mile < lower_bound) AS n_low, count(*) FILTER (fare_per_mile > upper_bound) AS n_high
FROM rates JOIN (SELECT taxi_type, {fences_sql("fare_per_mile")} FROM rates GROUP BY taxi_type) USING (taxi_type)
GROUP BY ALL
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare per mile is an IQR outlier for their fleet and route."""
    return outliers.route_fare_outliers(load_rates(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""{WITH_TRIPS}, fences AS (
    SELECT taxi_type, pu_location_id, do_location_id, {fences_sql("fare_per_mile", 25, 75)}
    FROM rates GROUP BY 1, 2, 3 HAVING count(*) >= 20
)
SELECT taxi_type, pu_location_id, do_location_id, pickup_ts, fare_per_mile, lower_bound, upper_bound,
    {anomaly_sql("fare_per_mile")}
FROM rates JOIN fences USING (taxi_type, pu_location_id, do_location_id)
WHERE fare_per_mile NOT BETWEEN lower_bound AND upper_bound
"""


def clipped_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mean fare per mile that is robust to meter errors by removing outliers until none remain."""
    return outliers.clipped_fare_per_mile(load_rates(spark, data_dir))


def expensive_short_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and lift of expensive short trips by meter vendor and pickup zone, over all dates."""
    return outliers.expensive_short_hotspots(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


EXPENSIVE_SHORT_HOTSPOTS_SQL = f"""{WITH_TRIPS}, flags AS (
    SELECT *, (fare_amount > 50 AND trip_distance < 1)::INT AS flag FROM enriched
)
SELECT vendor_id, pu_location_id, pickup_zone AS zone_name, count(*) AS trip_count, sum(flag)::BIGINT AS flagged_trips,
    avg(flag) AS flagged_share, avg(flag) / (SELECT avg(flag) FROM flags) AS lift
FROM flags GROUP BY 1, 2, 3 HAVING sum(flag) > 0
"""


def net_fare_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net fare revenue from uncleaned rows, since cleaning drops reversals but keeps reversed charges."""
    return reversals.net_fare_revenue(
        reversals.fare_entries(load_records(spark, data_dir))
    )


NET_FARE_REVENUE_SQL = f"""{WITH_TRIPS}, numbered AS (
    SELECT taxi_type, pickup_date, fare_amount,
        (taxi_type, pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_distance, abs(fare_amount)) AS trip,
        row_number() OVER (PARTITION BY trip, fare_amount) AS copy
    FROM records WHERE seconds IS NOT NULL AND distance_ok AND isfinite(fare_amount) AND fare_amount <> 0
), paired AS (SELECT *, count(*) OVER (PARTITION BY trip, copy) = 2 AS has_partner FROM numbered)
SELECT taxi_type, pickup_date, count(*) FILTER (fare_amount > 0) AS charges,
    sum(greatest(fare_amount, 0)) AS gross_fare, count(*) FILTER (fare_amount > 0 AND has_partner) AS cancelled,
    sum(if(has_partner, 0, greatest(fare_amount, 0))) AS net_fare,
    count(*) FILTER (fare_amount < 0 AND NOT has_partner) AS unmatched_reversals
FROM paired GROUP BY ALL
"""
