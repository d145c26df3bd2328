"""Normalize raw fleet tables to a common typed schema and filter out invalid records."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import NUMERIC_COLUMN_MAPPING, TRIP_TYPES, detect_fleet
from flagfall.functions.columns import quoted
from flagfall.functions.numbers import double_as_text
from flagfall.functions.rules import is_non_negative
from flagfall.functions.times import parse_time

TIME_COLUMNS = ("pickup_ts", "dropoff_ts")
AMOUNT_COLUMNS = ("trip_distance", "fare_amount")


def standardize_columns(raw: DataFrame, taxi_type: str | None = None) -> DataFrame:
    """Rename and cast either fleet's columns to the common schema, passing all other columns through.

    The fleet is detected from the timestamp columns because the source label is unreliable; that label is kept as
    `source_taxi_type`. Timestamps become `pickup_text` and `dropoff_text`. Missing or unparseable numbers become null.
    """
    fleet = detect_fleet(raw.columns)
    column_mapping = {
        fleet.pickup_column: "pickup_text",
        fleet.dropoff_column: "dropoff_text",
        "taxi_type": "source_taxi_type",
        "vendorid": "vendor_id",
        **NUMERIC_COLUMN_MAPPING,
    }
    target_types = {
        "pickup_text": "string",
        "dropoff_text": "string",
        "vendor_id": "bigint",
    }
    target_types |= {name: TRIP_TYPES[name] for name in NUMERIC_COLUMN_MAPPING.values()}
    exprs = {
        column_mapping.get(column.lower(), column): quoted(column)
        for column in raw.columns
    }
    exprs |= {
        name: f"try_cast({exprs.get(name, 'NULL')} AS {data_type})"
        for name, data_type in target_types.items()
    }
    renamed = raw.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )
    return renamed.withColumn("taxi_type", F.lit(taxi_type or fleet.taxi_type))


def union_fleets(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Add `pickup_ts` and `dropoff_ts`, null where `pickup_text` or `dropoff_text` cannot be parsed.

    Timestamp parsing dominates the cost of a scan. Spark would inline a plain expression into every downstream filter
    on it; wrapping it in a single-row generator ensures that each timestamp is parsed only once.
    """
    parsed = F.struct(
        parse_time("pickup_text").alias("pickup_ts"),
        parse_time("dropoff_text").alias("dropoff_ts"),
    )
    return records.select("*", F.inline(F.array(parsed)))


def normalize_fleet(*raw_tables: DataFrame, taxi_type: str | None = None) -> DataFrame:
    """Standardize and union raw tables from any fleet, then parse their timestamps. No rows are dropped."""
    return parse_timestamps(
        union_fleets(*(standardize_columns(table, taxi_type) for table in raw_tables))
    )


def filter_valid_timestamps(
    records: DataFrame, columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Keep rows in which each column is a timestamp or a parseable string. Ordering and year are not validated."""
    dtypes = dict(records.dtypes)
    conditions = (
        F.isnotnull(parse_time(name) if dtypes[name] == "string" else quoted(name))
        for name in columns
    )
    return records.filter(reduce(and_, conditions))


def filter_non_negative(
    records: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, truncate: bool = False
) -> DataFrame:
    """Keep rows in which each column is finite and non-negative."""
    return records.filter(
        reduce(and_, (is_non_negative(quoted(name), truncate) for name in columns))
    )


def filter_valid_records(records: DataFrame, truncate: bool = False) -> DataFrame:
    """Keep records with valid timestamps and a non-negative distance and fare. Duplicates and other nulls are kept."""
    return filter_non_negative(filter_valid_timestamps(records), truncate=truncate)


def clean_trips(*raw_tables: DataFrame, truncate: bool = False) -> DataFrame:
    """Return the valid trips from any fleet's raw tables, preserving extra columns."""
    return filter_valid_records(normalize_fleet(*raw_tables), truncate)


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving names, order and nulls."""
    return df.select(
        [
            (
                double_as_text(name)
                if data_type == "double"
                else F.expr(f"string({quoted(name)})")
            ).alias(name)
            for name, data_type in df.dtypes
        ]
    )
