"""Row-level business rules for validating and classifying trips.

Legacy report runs compared numeric strings with integers, so Spark's implicit cast truncated the fractional part.
Pass `truncate=True` to reproduce those results.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName, as_column
from flagfall.functions.times import hours, seconds_between

# An expensive short trip is above this fare (dollars) and below this distance (miles).
EXPENSIVE_FARE = 50.0
SHORT_MILES = 1.0

# A trip is late when its file arrives more than this many hours after the pickup.
LATE_AFTER_HOURS = 72

# Readings outside these limits are treated as meter errors.
MAX_MILES = 100
MIN_SECONDS = 60
MAX_SECONDS = 3 * 3600


def is_non_negative(value: ColumnOrName, truncate: bool = False) -> Column:
    """Check whether a value is finite and non-negative."""
    value = as_column(value)
    return (value > -1.0 if truncate else value >= 0.0) & (value < math.inf)


def has_distance(truncate: bool = False) -> Column:
    """Check whether a trip has a positive distance, which is required to compute its fare per mile."""
    return F.expr("trip_distance >= 1" if truncate else "trip_distance > 0")


def has_route() -> Column:
    return F.expr("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")


def has_passenger_count(passengers: int = 1, truncate: bool = False) -> Column:
    """Check whether a trip's passenger count equals `passengers`."""
    count = F.col("passenger_count")
    return (
        (count >= passengers) & (count < passengers + 1)
        if truncate
        else count == passengers
    )


def party_type() -> Column:
    """Classify a trip as `solo`, `group`, `zero` or `unknown` by its recorded passenger count."""
    count = F.col("passenger_count")
    return (
        F.when(has_passenger_count(1), "solo")
        .when((count > 1) & (count < math.inf), "group")
        .when(has_passenger_count(0), "zero")
        .otherwise("unknown")
    )


def is_expensive_short(
    fare_threshold: float = EXPENSIVE_FARE, miles_threshold: float = SHORT_MILES
) -> Column:
    return (F.col("fare_amount") > fare_threshold) & (
        F.col("trip_distance") < miles_threshold
    )


def is_late(after_hours: int = LATE_AFTER_HOURS) -> Column:
    return F.col("delivered_at") > F.col("pickup_ts") + hours(after_hours)


def is_future() -> Column:
    """Check whether a record was delivered before its pickup time, which indicates an incorrect meter clock."""
    return F.expr("delivered_at < pickup_ts")


def fare_rate() -> Column:
    """Return the fare in dollars per mile, or null if the distance is zero or null."""
    return F.try_divide("fare_amount", "trip_distance")


def duration_seconds() -> Column:
    return seconds_between("pickup_ts", "dropoff_ts")


def is_plausible() -> Column:
    """Check whether a trip's distance and duration are within plausible limits."""
    return (
        has_distance()
        & (F.col("trip_distance") <= MAX_MILES)
        & duration_seconds().between(MIN_SECONDS, MAX_SECONDS)
    )


def rejection_reason() -> Column:
    """Return the reason code of the first validation rule a record fails, or null for a valid trip."""
    return (
        F.when(F.isnull("pickup_ts"), "bad_pickup_time")
        .when(F.isnull("dropoff_ts"), "bad_dropoff_time")
        .when(~is_non_negative("trip_distance").eqNullSafe(True), "bad_distance")
        .when(~is_non_negative("fare_amount").eqNullSafe(True), "bad_fare")
    )
