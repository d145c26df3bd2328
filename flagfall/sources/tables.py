"""Schemas and readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_SHARED_TRIP_COLUMNS = """
    vendorid bigint, pulocationid bigint, dolocationid bigint, passenger_count double, trip_distance double,
    ratecodeid bigint, store_and_fwd_flag string, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    congestion_surcharge double, total_amount double, taxi_type string, source_file string, delivered_at timestamp_ntz
"""
_YELLOW_COLUMNS = (
    "tpep_pickup_datetime string, tpep_dropoff_datetime string, airport_fee double"
)
_GREEN_COLUMNS = "lpep_pickup_datetime string, lpep_dropoff_datetime string, ehail_fee double, trip_type bigint"

SCHEMAS = {
    "yellow_trips": f"{_YELLOW_COLUMNS}, {_SHARED_TRIP_COLUMNS}",
    "yellow_resent_trips": f"{_YELLOW_COLUMNS}, {_SHARED_TRIP_COLUMNS}",
    "green_trips": f"{_GREEN_COLUMNS}, {_SHARED_TRIP_COLUMNS}",
    "taxi_zones": "locationid bigint, borough string, zone_name string, service_zone string",
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No Spark job runs until an action is called."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema and column order, for jobs that profile or pass through entire rows."""
    return spark.read.parquet(table_path(data_dir, name))
