"""Shared query inputs: DataFrame loaders and reference SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import FLEETS, TRIP_COLUMNS, YELLOW, Fleet
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators.cleaning import clean_trips, normalize_fleet
from flagfall.operators.fares import fare_per_mile
from flagfall.operators.filters import filter_calendar_month
from flagfall.operators.zones import ENRICHED_COLUMNS, enrich_trips, normalize_zones
from flagfall.sources.json_results import Results, RunFolder, sink_json_results
from flagfall.sources.tables import read_table
from flagfall.sources.workspace import default_output_path


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows of both fleets in the common schema, including invalid rows."""
    return normalize_fleet(
        *(read_table(spark, data_dir, fleet.table) for fleet in FLEETS)
    )


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(*(read_table(spark, data_dir, fleet.table) for fleet in FLEETS))


def load_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_table(spark, data_dir, YELLOW.table))


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_mile(load_trips(spark, data_dir))


def load_march_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load March 2023 yellow taxi trips with their fare per mile, the input to the report's fare chart."""
    trips = load_yellow_trips(spark, data_dir)
    return fare_per_mile(
        filter_calendar_month(trips, DEFAULT_SETTINGS.year, DEFAULT_SETTINGS.fare_month)
    )


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_zones(read_table(spark, data_dir, "taxi_zones"))


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))


def publish(spark: SparkSession, results: Results, output_dir: str | None) -> RunFolder:
    """Publish results as a new run under `output_dir`, defaulting to the shared output directory."""
    return sink_json_results(
        spark, results, output_dir or default_output_path(spark, "results")
    )


TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)
ENRICHED_COLUMNS_SQL = ", ".join(ENRICHED_COLUMNS)


def time_sql(column: str) -> str:
    prefix = f"regexp_extract({column}, '^[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?[ T][0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?')"
    return f"CASE WHEN {column} NOT LIKE '0000%' THEN try_strptime(replace({prefix}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"


def fleet_sql(fleet: Fleet, table: str) -> str:
    """Build a SELECT that maps a fleet's raw columns to the common column names."""
    return f"""
    SELECT * RENAME (taxi_type AS source_taxi_type), '{fleet.taxi_type}' AS taxi_type, vendorid AS vendor_id,
        {fleet.pickup_column} AS pickup_text, {fleet.dropoff_column} AS dropoff_text,
        pulocationid AS pu_location_id, dolocationid AS do_location_id
    FROM {table}"""


def with_trips_sql(source_sql: str) -> str:
    """Build a WITH clause defining the `records`, `trips`, `yellow`, `enriched`, `rates` and `routed` CTEs."""
    return f"""
WITH RECURSIVE timed AS (
    SELECT *, {time_sql("pickup_text")} AS pickup_ts, {time_sql("dropoff_text")} AS dropoff_ts FROM ({source_sql})
), records AS (
    SELECT *, pickup_ts::DATE AS pickup_date, date_trunc('month', pickup_ts)::DATE AS month_start,
        date_diff('second', pickup_ts, dropoff_ts) AS seconds,
        coalesce(isfinite(trip_distance) AND trip_distance >= 0, false) AS distance_ok,
        coalesce(isfinite(fare_amount) AND fare_amount >= 0, false) AS fare_ok,
        seconds IS NOT NULL AND distance_ok AND fare_ok AS is_valid
    FROM timed
), trips AS (SELECT * FROM records WHERE is_valid
), yellow AS (SELECT * FROM trips WHERE taxi_type = 'yellow_taxi'
), enriched AS (
    SELECT t.*, p.borough AS pickup_borough, p.zone_name AS pickup_zone, p.service_zone AS pickup_service_zone,
        d.borough AS dropoff_borough, d.zone_name AS dropoff_zone, d.service_zone AS dropoff_service_zone
    FROM trips t
    LEFT JOIN taxi_zones p ON p.locationid = t.pu_location_id
    LEFT JOIN taxi_zones d ON d.locationid = t.do_location_id
), rates AS (SELECT *, fare_amount / trip_distance AS fare_per_mile FROM enriched WHERE trip_distance > 0
), routed AS (SELECT * FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL)"""


WITH_TRIPS = with_trips_sql(
    " UNION ALL BY NAME ".join(fleet_sql(fleet, fleet.table) for fleet in FLEETS)
)


def quantile_sql(column: str, percentile: int) -> str:
    """Build a nearest-rank percentile aggregate: the value at ascending position `ceil(n * percentile / 100)`."""
    return f"list_sort(list({column}))[(count(*) * {percentile} + 99) // 100]"


def fences_sql(
    column: str, lower_percentile: int = 40, upper_percentile: int = 60
) -> str:
    return f"""{quantile_sql(column, lower_percentile)} AS q_lo, {quantile_sql(column, upper_percentile)} AS q_hi,
        q_lo - 1.5::DOUBLE * (q_hi - q_lo) AS lower_bound, q_hi + 1.5::DOUBLE * (q_hi - q_lo) AS upper_bound"""


def anomaly_sql(column: str) -> str:
    return f"""CASE WHEN {column} > upper_bound THEN 'High' WHEN {column} < lower_bound THEN 'Low'
        WHEN lower_bound IS NOT NULL THEN 'Normal' END AS anomaly"""
