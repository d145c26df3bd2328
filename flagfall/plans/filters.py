"""Trip filter queries."""

from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import TRIP_COLUMNS
from flagfall.functions.rules import EXPENSIVE_FARE, SHORT_MILES
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators import filters
from flagfall.plans.inputs import (
    TRIP_COLUMNS_SQL,
    WITH_TRIPS,
    load_trips,
    load_yellow_trips,
)

_RULE_COLUMNS = ("fare_amount", "trip_distance", "pickup_ts")


def filter_expensive_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow taxi trips from 1-7 January 2023 with a fare over $50 and a distance under one mile."""
    trips = load_yellow_trips(spark, data_dir)
    return filters.filter_expensive_short(trips, *DEFAULT_SETTINGS.first_week).select(
        *TRIP_COLUMNS
    )


FILTER_EXPENSIVE_SHORT_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL} FROM yellow
WHERE fare_amount > 50 AND trip_distance < 1 AND pickup_date BETWEEN '2023-01-01' AND '2023-01-07'
"""


def filter_by_user_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expensive short trips from 1-7 January using an example of a user-defined, vectorized predicate."""
    start_date, end_date = DEFAULT_SETTINGS.first_week

    def predicate(fare: pa.Array, miles: pa.Array, pickup_ts: pa.Array) -> pa.Array:
        pickup_date = pickup_ts.cast(pa.date32())
        is_in_week = pc.and_(
            pc.greater_equal(pickup_date, start_date),
            pc.less_equal(pickup_date, end_date),
        )
        return pc.and_(
            is_in_week,
            pc.and_(pc.greater(fare, EXPENSIVE_FARE), pc.less(miles, SHORT_MILES)),
        )

    return filters.filter_with_batch_rule(
        load_yellow_trips(spark, data_dir).select(*TRIP_COLUMNS),
        predicate,
        _RULE_COLUMNS,
    )


FILTER_BY_USER_RULE_SQL = FILTER_EXPENSIVE_SHORT_SQL


def filter_with_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expensive short trips from 1-7 January using a row-at-a-time Python UDF."""
    start_date, end_date = DEFAULT_SETTINGS.first_week

    def predicate(
        fare: float | None, miles: float | None, pickup_ts: datetime | None
    ) -> bool | None:
        if None in (fare, miles, pickup_ts):
            return None
        return (
            start_date <= pickup_ts.date() <= end_date
            and miles < SHORT_MILES
            and fare > EXPENSIVE_FARE
        )

    return filters.filter_with_udf(
        load_yellow_trips(spark, data_dir).select(*TRIP_COLUMNS),
        predicate,
        _RULE_COLUMNS,
    )


FILTER_WITH_UDF_SQL = FILTER_EXPENSIVE_SHORT_SQL


def filter_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow taxi trips picked up in June 2023."""
    year = DEFAULT_SETTINGS.year
    month = DEFAULT_SETTINGS.anomaly_month
    return filters.filter_calendar_month(
        load_yellow_trips(spark, data_dir), year, month
    ).select(*TRIP_COLUMNS)


FILTER_CALENDAR_MONTH_SQL = f"{WITH_TRIPS} SELECT {TRIP_COLUMNS_SQL} FROM yellow WHERE month_start = '2023-06-01'"


def filter_solo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-passenger trips from both fleets."""
    return filters.filter_solo(load_trips(spark, data_dir)).select(*TRIP_COLUMNS)


FILTER_SOLO_SQL = (
    f"{WITH_TRIPS} SELECT {TRIP_COLUMNS_SQL} FROM trips WHERE passenger_count = 1"
)
