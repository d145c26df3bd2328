"""Route, zone flow and peak demand queries."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import routes, timeline
from flagfall.plans.inputs import WITH_TRIPS, load_trips, load_zones, quantile_sql


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten zone-to-zone routes by trip count for each fleet and month."""
    return routes.top_routes_by_month(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TOP_ROUTES_BY_MONTH_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, month_start,
    row_number() OVER (PARTITION BY taxi_type, month_start ORDER BY count(*) DESC, pu_location_id, do_location_id)::INT
        AS rank,
    pu_location_id, do_location_id, pickup_zone, dropoff_zone, count(*) AS trip_count
FROM enriched WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2, 4, 5, 6, 7 QUALIFY rank <= 10
"""


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th-percentile travel time and the median distance per route."""
    return routes.route_travel_times(load_trips(spark, data_dir))


ROUTE_TRAVEL_TIMES_SQL = f"""{WITH_TRIPS}
SELECT pu_location_id, do_location_id, count(*) AS trip_count, {quantile_sql("seconds", 50)} AS median_seconds,
    {quantile_sql("seconds", 90)} AS p90_seconds, {quantile_sql("trip_distance", 50)} AS median_distance
FROM routed WHERE seconds > 0 GROUP BY 1, 2
"""


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow (drop-offs minus pickups) by zone and hour of day."""
    return routes.zone_net_flow(load_trips(spark, data_dir))


ZONE_NET_FLOW_SQL = f"""{WITH_TRIPS}, ends AS (
    SELECT pu_location_id AS location_id, pickup_ts AS ts, -1 AS change FROM trips
    UNION ALL SELECT do_location_id, dropoff_ts, 1 FROM trips
)
SELECT location_id, hour(ts)::INT AS hour_of_day, count(*) FILTER (change < 0) AS pickups,
    count(*) FILTER (change > 0) AS dropoffs, sum(change)::BIGINT AS net_inflow
FROM ends WHERE location_id IS NOT NULL GROUP BY ALL
"""


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most pickups in each zone."""
    return timeline.peak_window_per_zone(load_trips(spark, data_dir))


BUSIEST_HOUR_PER_ZONE_SQL = f"""{WITH_TRIPS}, spans AS (
    SELECT pu_location_id, pickup_ts AS peak_start,
        count(*) OVER (place ORDER BY pickup_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING)
            AS peak_trips,
        count(*) OVER place AS total_trips
    FROM trips WHERE pu_location_id IS NOT NULL WINDOW place AS (PARTITION BY pu_location_id)
)
SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY pu_location_id ORDER BY peak_trips DESC, peak_start) = 1
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per fleet and day."""
    return timeline.peak_concurrent_trips(load_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""{WITH_TRIPS}, events AS (
    SELECT taxi_type, unnest([pickup_ts, dropoff_ts]) AS ts, unnest([1, -1]) AS change FROM trips WHERE seconds > 0
), levels AS (SELECT *, sum(change) OVER (PARTITION BY taxi_type ORDER BY ts)::BIGINT AS under_way FROM events)
SELECT taxi_type, ts::DATE AS pickup_date, under_way AS peak_trips, ts AS peak_ts FROM levels WHERE change = 1
QUALIFY row_number() OVER (PARTITION BY taxi_type, ts::DATE ORDER BY under_way DESC, ts) = 1
"""


def zone_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between a pickup and the latest preceding drop-off in the same zone."""
    return timeline.zone_turnaround_times(load_trips(spark, data_dir))


ZONE_TURNAROUND_TIMES_SQL = f"""{WITH_TRIPS}, gaps AS (
    SELECT p.pu_location_id AS location_id, hour(p.pickup_ts)::INT AS hour_of_day,
        date_diff('second', d.dropoff_ts, p.pickup_ts) AS gap
    FROM trips p ASOF LEFT JOIN trips d ON d.do_location_id = p.pu_location_id AND d.dropoff_ts < p.pickup_ts
    WHERE p.pu_location_id IS NOT NULL
)
SELECT location_id, hour_of_day, count(*) AS pickups, count(*) FILTER (gap <= 3600) AS matched_pickups,
    avg(gap) FILTER (gap <= 3600) AS avg_gap_seconds
FROM gaps GROUP BY ALL
"""


def traffic_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours of traffic delay relative to each route's free-flow pace, by borough, day of week and hour."""
    return routes.traffic_delay_by_hour(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TRAFFIC_DELAY_BY_HOUR_SQL = f"""{WITH_TRIPS}, paced AS (
    SELECT *, seconds / trip_distance AS pace FROM rates WHERE trip_distance <= 100 AND seconds BETWEEN 60 AND 10800
), free AS (SELECT pu_location_id, do_location_id, {quantile_sql("pace", 10)} AS free_pace FROM paced GROUP BY 1, 2)
SELECT pickup_borough AS borough, dayofweek(pickup_ts)::INT + 1 AS day_of_week, hour(pickup_ts)::INT AS hour_of_day,
    count(*) AS trip_count, 3600 * sum(trip_distance) / sum(seconds) AS speed_mph,
    sum(trip_distance * greatest(pace - free_pace, 0)) / 3600 AS lost_hours,
    sum(seconds) / sum(trip_distance * free_pace) AS delay_index
FROM paced JOIN free USING (pu_location_id, do_location_id) GROUP BY 1, 2, 3
"""
