"""Trip cleaning and zone enrichment queries, including their intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import FLEETS, TRIP_COLUMNS, YELLOW
from flagfall.operators import cleaning, zones
from flagfall.plans.inputs import (
    ENRICHED_COLUMNS_SQL,
    TRIP_COLUMNS_SQL,
    WITH_TRIPS,
    load_enriched,
    load_records,
    load_trips,
    load_zones,
)
from flagfall.sources.tables import read_table_as_stored


def normalize_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both fleets' rows to the common schema, keeping the raw timestamp strings and source taxi type."""
    return load_records(spark, data_dir).select(
        *TRIP_COLUMNS, "pickup_text", "dropoff_text", "source_taxi_type"
    )


NORMALIZE_FLEET_SQL = f"{WITH_TRIPS} SELECT {TRIP_COLUMNS_SQL}, pickup_text, dropoff_text, source_taxi_type FROM records"


def union_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of both fleets, keeping fleet-specific columns."""
    extra_columns = (
        "vendor_id",
        "total_amount",
        "airport_fee",
        "ehail_fee",
        "trip_type",
    )
    return load_records(spark, data_dir).select(*TRIP_COLUMNS, *extra_columns)


UNION_FLEETS_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL}, vendor_id, total_amount, airport_fee, ehail_fee, trip_type FROM records
"""


def cast_all_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column of the yellow taxi table to string."""
    return cleaning.cast_all_to_string(
        read_table_as_stored(spark, data_dir, YELLOW.table)
    )


def filter_valid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both fleets to rows with parseable pickup and drop-off timestamps."""
    return cleaning.filter_valid_timestamps(load_records(spark, data_dir)).select(
        *TRIP_COLUMNS
    )


FILTER_VALID_TIMESTAMPS_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL} FROM records WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
"""


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both fleets to rows whose distance and fare are finite and non-negative."""
    return cleaning.filter_non_negative(load_records(spark, data_dir)).select(
        *TRIP_COLUMNS
    )


FILTER_NON_NEGATIVE_SQL = (
    f"{WITH_TRIPS} SELECT {TRIP_COLUMNS_SQL} FROM records WHERE distance_ok AND fare_ok"
)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fleets' valid trips in one typed schema. Raises if a table lacks a fleet's timestamp columns."""
    raw_dfs = (read_table_as_stored(spark, data_dir, fleet.table) for fleet in FLEETS)
    return cleaning.clean_trips(*raw_dfs).select(*TRIP_COLUMNS)


CLEAN_TRIPS_SQL = f"{WITH_TRIPS} SELECT {TRIP_COLUMNS_SQL} FROM trips"


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid trips with their pickup borough, zone and service zone."""
    return zones.join_pickup_zone(
        load_trips(spark, data_dir).select(*TRIP_COLUMNS), load_zones(spark, data_dir)
    )


JOIN_PICKUP_ZONE_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL}, pickup_borough, pickup_zone, pickup_service_zone FROM enriched
"""


def join_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid trips with their drop-off borough, zone and service zone."""
    return zones.join_dropoff_zone(
        load_trips(spark, data_dir).select(*TRIP_COLUMNS), load_zones(spark, data_dir)
    )


JOIN_DROPOFF_ZONE_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL}, dropoff_borough, dropoff_zone, dropoff_service_zone FROM enriched
"""


def enrich_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid trips with the borough, zone and service zone of both pickup and drop-off."""
    return load_enriched(spark, data_dir).select(*zones.ENRICHED_COLUMNS)


ENRICH_TRIPS_WITH_ZONES_SQL = (
    f"{WITH_TRIPS} SELECT {ENRICHED_COLUMNS_SQL} FROM enriched"
)
