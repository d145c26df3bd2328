"""Solo trip and passenger count queries."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import passengers, timeline
from flagfall.plans.inputs import TRIP_COLUMNS_SQL, WITH_TRIPS, load_trips, load_zones


def solo_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each fleet's trips that carried exactly one passenger."""
    return passengers.solo_trip_share(load_trips(spark, data_dir))


SOLO_TRIP_SHARE_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, count(*) FILTER (passenger_count = 1) AS solo_trips, count(*) AS total_trips,
    floor(10000 * solo_trips / total_trips + 0.5) / 100 AS solo_pct
FROM trips GROUP BY taxi_type
"""


def passenger_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip shares by passenger category (solo, group, zero, unknown) for each fleet and pickup borough."""
    return passengers.passenger_mix_by_borough(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


PASSENGER_MIX_BY_BOROUGH_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_borough AS borough,
    CASE WHEN passenger_count = 1 THEN 'solo' WHEN isfinite(passenger_count) AND passenger_count > 1 THEN 'group'
        WHEN passenger_count = 0 THEN 'zero' ELSE 'unknown' END AS party,
    count(*) AS trip_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, pickup_borough) AS pct
FROM enriched GROUP BY 1, 2, 3
"""


def solo_trip_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trips saved per route by pooling solo trips that start within five minutes of each other."""
    return timeline.solo_trip_pooling(load_trips(spark, data_dir))


SOLO_TRIP_POOLING_SQL = f"""{WITH_TRIPS}, gaps AS (
    SELECT *, pickup_ts - lag(pickup_ts) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts) AS gap
    FROM (SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM routed WHERE passenger_count = 1)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND)
        OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts) AS spell
    FROM gaps
)
SELECT pu_location_id, do_location_id, sum(n)::BIGINT AS solo_trips, sum(if(n > 1, n, 0))::BIGINT AS shareable_trips,
    sum(n // 2)::BIGINT AS saved_trips, saved_trips / solo_trips AS saved_share
FROM (SELECT pu_location_id, do_location_id, spell, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY 1, 2
"""
