"""Counts, rankings and trends by borough and zone."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs.chart_results import borough_results
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators import boroughs
from flagfall.plans.inputs import WITH_TRIPS, load_trips, load_zones, publish
from flagfall.sources.workspace import materialize


def pickup_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's pickups per borough."""
    return boroughs.pickup_borough_counts(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


PICKUP_BOROUGH_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_borough, count(*) AS trip_count FROM enriched GROUP BY ALL
"""


def dropoff_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's drop-offs per borough."""
    return boroughs.dropoff_borough_counts(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


DROPOFF_BOROUGH_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, dropoff_borough, count(*) AS trip_count FROM enriched GROUP BY ALL
"""


def borough_trip_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each fleet's pickups and drop-offs per borough, and publish one result per fleet and trip end."""
    counts = materialize(
        boroughs.borough_counts(
            load_trips(spark, data_dir), load_zones(spark, data_dir)
        )
    )
    publish(spark, borough_results(counts), output_dir)
    return counts


BOROUGH_TRIP_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, 'pickup' AS trip_end, pickup_borough AS borough, count(*) AS trip_count FROM enriched GROUP BY ALL
UNION ALL SELECT taxi_type, 'dropoff', dropoff_borough, count(*) FROM enriched GROUP BY ALL
"""


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fleet's top five pickup boroughs by trip count."""
    return boroughs.top_pickup_boroughs(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TOP_PICKUP_BOROUGHS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY trip_count DESC, pickup_borough)::INT AS rank
FROM ({PICKUP_BOROUGH_COUNTS_SQL}) QUALIFY rank <= 5
"""


def top_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fleet's top five drop-off boroughs by trip count."""
    return boroughs.top_dropoff_boroughs(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TOP_DROPOFF_BOROUGHS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY trip_count DESC, dropoff_borough)::INT AS rank
FROM ({DROPOFF_BOROUGH_COUNTS_SQL}) QUALIFY rank <= 5
"""


def top_boroughs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each fleet's top five pickup and drop-off boroughs by trip count, and publish one result per ranking."""
    counts = boroughs.borough_counts(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )
    ranking = materialize(boroughs.top_boroughs(counts, DEFAULT_SETTINGS.top))
    publish(spark, borough_results(ranking, DEFAULT_SETTINGS.top), output_dir)
    return ranking


TOP_BOROUGHS_SQL = f"""
SELECT taxi_type, trip_end,
    row_number() OVER (PARTITION BY taxi_type, trip_end ORDER BY trip_count DESC, borough)::INT AS rank,
    borough, trip_count
FROM ({BOROUGH_TRIP_COUNTS_SQL}) QUALIFY rank <= 5
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fleet's borough origin-destination matrix, with trip counts and shares of each origin's trips."""
    return boroughs.borough_flow_matrix(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


BOROUGH_FLOW_MATRIX_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_borough, dropoff_borough, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_borough) AS origin_share
FROM enriched GROUP BY 1, 2, 3
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pickups by day of week and hour for each fleet and borough."""
    return boroughs.weekday_hour_demand(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


WEEKDAY_HOUR_DEMAND_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_borough AS borough, (dayofweek(pickup_ts) + 1)::INT AS day_of_week,
    dayname(pickup_ts) AS day_name, hour(pickup_ts)::INT AS hour_of_day, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_borough) AS share
FROM enriched GROUP BY 1, 2, 3, 4, 5
"""


def monthly_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly pickups per fleet and borough, with the month-over-month change and a year-to-date total."""
    return boroughs.monthly_borough_trend(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


MONTHLY_BOROUGH_TREND_SQL = f"""{WITH_TRIPS}, monthly AS (
    SELECT taxi_type, pickup_borough AS borough, month_start, count(*) AS trip_count FROM enriched GROUP BY ALL
)
SELECT m.*, coalesce(p.trip_count, 0) AS previous_count,
    100 * (m.trip_count - p.trip_count) / p.trip_count AS change_pct,
    sum(m.trip_count) OVER (PARTITION BY m.taxi_type, m.borough, year(m.month_start) ORDER BY m.month_start)::BIGINT
        AS year_to_date
FROM monthly m LEFT JOIN monthly p ON p.taxi_type = m.taxi_type AND p.borough IS NOT DISTINCT FROM m.borough
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five pickup zones by trip count for each fleet and borough."""
    return boroughs.top_zones_per_borough(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


TOP_ZONES_PER_BOROUGH_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, borough,
    row_number() OVER (PARTITION BY taxi_type, borough ORDER BY count(*) DESC, locationid)::INT AS rank,
    locationid AS location_id, zone_name, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, borough) AS borough_share
FROM trips JOIN taxi_zones ON locationid = pu_location_id
GROUP BY taxi_type, borough, locationid, zone_name QUALIFY rank <= 5
"""


def fleet_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yellow and green pickup counts and the green share for every zone in the lookup table."""
    return boroughs.fleet_share_by_zone(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


FLEET_SHARE_BY_ZONE_SQL = f"""{WITH_TRIPS}
SELECT locationid AS location_id, borough, service_zone, count(*) FILTER (taxi_type = 'yellow_taxi') AS yellow_count,
    count(*) FILTER (taxi_type = 'green_taxi') AS green_count, avg((taxi_type = 'green_taxi')::INT) AS green_share
FROM taxi_zones LEFT JOIN trips ON locationid = pu_location_id GROUP BY ALL
"""


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, fares and active days by pickup zone, with borough and fleet subtotals and a grand total."""
    return boroughs.zone_rollup(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_ROLLUP_SQL = f"""{WITH_TRIPS}
SELECT CASE grouping(taxi_type, pickup_borough, pu_location_id)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'fleet' ELSE 'total' END AS level,
    taxi_type, pickup_borough AS borough, pu_location_id, count(*) AS trip_count, sum(fare_amount) AS fare_total,
    count(DISTINCT pickup_date) AS active_days
FROM enriched GROUP BY ROLLUP (taxi_type, pickup_borough, pu_location_id) HAVING count(*) > 0
"""
