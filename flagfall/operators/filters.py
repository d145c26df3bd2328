"""Filter trips with built-in rules or user-defined predicates."""

from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.columns import quoted
from flagfall.functions.rules import (
    EXPENSIVE_FARE,
    SHORT_MILES,
    has_passenger_count,
    is_expensive_short,
)
from flagfall.functions.times import month_bounds, text_matches_months, within_days


def filter_pickup_days(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep trips picked up between `start_date` and `end_date`, inclusive.

    A filter on parsed timestamps cannot be pushed down to a raw table scan. When `pickup_text` is available, it is
    also filtered by month. That predicate can be pushed down, so timestamps from other months are never parsed.
    """
    if (
        "pickup_text" in trips.columns
        and start_date.year == end_date.year
        and start_date <= end_date
    ):
        trips = trips.filter(
            text_matches_months(
                "pickup_text",
                start_date.year,
                range(start_date.month, end_date.month + 1),
            )
        )
    return trips.filter(within_days("pickup_ts", start_date, end_date))


def filter_expensive_short(
    trips: DataFrame,
    start_date: date,
    end_date: date,
    fare: float = EXPENSIVE_FARE,
    miles: float = SHORT_MILES,
) -> DataFrame:
    """Keep trips strictly above `fare` and strictly under `miles`, picked up within the inclusive date range."""
    return filter_pickup_days(trips, start_date, end_date).filter(
        is_expensive_short(fare, miles)
    )


def filter_calendar_month(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Keep trips picked up in the given year and month."""
    return filter_pickup_days(trips, *month_bounds(year, month))


def filter_solo(
    trips: DataFrame, passenger_count: int = 1, truncate: bool = False
) -> DataFrame:
    """Keep trips with exactly `passenger_count` passengers. A missing count never matches."""
    return trips.filter(has_passenger_count(passenger_count, truncate))


def filter_with_batch_rule(
    df: DataFrame, rule: Callable[..., pa.Array], columns: Sequence[str]
) -> DataFrame:
    """Keep rows for which the vectorized predicate `rule` returns true; false and null both drop the row.

    `rule` receives one Arrow array per column, with nulls distinct from NaN, and returns a boolean array.
    """

    def evaluate_batch(*arrays: pa.Array) -> pa.Array:
        return rule(*arrays)

    return df.filter(F.arrow_udf(evaluate_batch, "boolean")(*map(quoted, columns)))


def filter_with_udf(
    df: DataFrame, rule: Callable[..., bool | None], columns: Sequence[str]
) -> DataFrame:
    """Keep rows for which the Python predicate `rule` returns True. It receives one value per column, None for null.

    Rows are transferred in Arrow batches, but `rule` is called once per row: prefer `filter_with_batch_rule` if possible.
    """

    def evaluate_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(rule, *(array.to_pylist() for array in arrays)), pa.bool_())

    return filter_with_batch_rule(df, evaluate_rows, columns)
