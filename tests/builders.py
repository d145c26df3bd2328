"""Builders for small test tables. All trips are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.fleets import TRIP_TYPES, YELLOW, Fleet
from flagfall.sources.tables import SCHEMAS

NOON = datetime(2023, 3, 1, 12)
TRIP_SCHEMA = (
    ", ".join(f"{name} {data_type}" for name, data_type in TRIP_TYPES.items())
    + ", delivered_at timestamp_ntz"
)


def seconds_after(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_trip(pickup_ts: datetime = NOON, seconds: int = 600, **changes) -> dict:
    """Build a cleaned trip with default values, overridden by `changes`."""
    return {
        "taxi_type": "yellow_taxi",
        "pickup_ts": pickup_ts,
        "dropoff_ts": seconds_after(seconds, pickup_ts),
        "pu_location_id": 1,
        "do_location_id": 2,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "delivered_at": pickup_ts + timedelta(days=1),
    } | changes


def trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, TRIP_SCHEMA)


def raw_row(
    pickup: datetime | str | None = NOON,
    seconds: int = 600,
    fleet: Fleet = YELLOW,
    **changes,
) -> dict:
    """Build a default row in the fleet's raw schema, overridden by `changes`. A string `pickup` is used verbatim."""
    start = pickup if isinstance(pickup, datetime) else NOON
    return {
        "vendorid": 1,
        fleet.pickup_column: str(pickup) if pickup is start else pickup,
        fleet.dropoff_column: str(seconds_after(seconds, start)),
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "taxi_type": fleet.taxi_type,
        "source_file": "a.csv",
        "delivered_at": start + timedelta(days=1),
    } | changes


def make_raw_df(
    spark: SparkSession, rows: Iterable[dict], fleet: Fleet = YELLOW
) -> DataFrame:
    return make_df(spark, rows, SCHEMAS[fleet.table])


def zones(spark: SparkSession, boroughs: dict[int, str | None]) -> DataFrame:
    lookup = [
        (location_id, borough, f"zone {location_id}", "service")
        for location_id, borough in boroughs.items()
    ]
    return make_df(
        spark,
        lookup,
        "location_id bigint, borough string, zone_name string, service_zone string",
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples in ascending order, nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
