"""Time-window analysis and sessionization of trips.

Trips are pre-aggregated per second, and windows are partitioned by day and by zone or fleet. This limits a window
partition to roughly one row per second of the day, regardless of skew. Rows needed across a day boundary are
replicated into the adjacent day's partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS, TRIP_COLUMNS
from flagfall.functions.columns import window_by
from flagfall.functions.rules import has_passenger_count
from flagfall.functions.times import (
    DAY,
    HOUR,
    from_wall_seconds,
    seconds_between,
    wall_seconds,
)
from flagfall.operators.totals import count_trip_ends, count_trips, explode_trip_ends


def _explode_day_blocks(
    per_second: DataFrame, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Replicate each row into every day `block` that overlaps `[second - behind, second + ahead]`."""
    days_sql = f"sequence(floor((second - {behind:d}) / {DAY}), floor((second + {ahead:d}) / {DAY}))"
    return per_second.withColumn("block", F.explode(F.expr(days_sql))).withColumn(
        "is_own", F.expr(f"block = floor(second / {DAY})")
    )


def peak_window_per_zone(trips: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Find each location's sliding window with the most pickups. Windows start at a pickup; ties go to the earliest."""
    per_second = count_trips(
        trips.filter("pu_location_id IS NOT NULL"),
        "pu_location_id",
        wall_seconds("pickup_ts").alias("second"),
    )
    day_window = window_by("pu_location_id", "block").orderBy("second")
    # Spark recomputes a sliding frame's sum for every row; subtracting two running sums takes a single pass.
    sum_to_end = F.sum("trip_count").over(
        day_window.rangeBetween(Window.unboundedPreceding, window_seconds - 1)
    )
    sum_to_start = F.sum("trip_count").over(
        day_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _explode_day_blocks(per_second, behind=window_seconds - 1)
        .withColumn("in_span", sum_to_end - sum_to_start + F.col("trip_count"))
        .filter("is_own")
        .groupBy("pu_location_id")
        .agg(
            F.expr("min(struct(-in_span AS fewer, second)) AS best"),
            F.sum("trip_count").alias("total_trips"),
        )
        .select(
            "pu_location_id",
            from_wall_seconds("best.second").alias("peak_start"),
            F.expr("-best.fewer AS peak_trips"),
            "total_trips",
        )
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Find each fleet's daily peak of concurrent trips, measured at pickup times, and when it first occurs.

    Each day's running count starts from zero. Trips still in progress at midnight contribute a constant offset,
    which is added afterwards from the daily aggregates.
    """
    per_second = count_trip_ends(
        explode_trip_ends(trips.filter("dropoff_ts > pickup_ts")), "taxi_type", "ts"
    )
    running_window = (
        window_by("taxi_type", "pickup_date")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily = (
        per_second.withColumns(
            {"pickup_date": F.to_date("ts"), "change": F.expr("pickups - dropoffs")}
        )
        .withColumn("running", F.sum("change").over(running_window))
        .groupBy("taxi_type", "pickup_date")
        .agg(
            F.sum("change").alias("change"),
            F.expr(
                "min(struct(-running AS fewer, ts)) FILTER (WHERE pickups > 0) AS best"
            ),
        )
    )
    active_at_midnight = F.sum("change").over(
        Window.partitionBy("taxi_type").orderBy("pickup_date")
    ) - F.col("change")
    return daily.select(
        "taxi_type",
        "pickup_date",
        (active_at_midnight - F.col("best.fewer")).alias("peak_trips"),
        F.col("best.ts").alias("peak_ts"),
    ).filter("peak_ts IS NOT NULL")


def zone_turnaround_times(trips: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Compute the average gap between a pickup and its location's previous drop-off, per location and hour of day."""
    trip_ends = explode_trip_ends(trips).filter("location_id IS NOT NULL")
    per_second = count_trip_ends(
        trip_ends, "location_id", wall_seconds("ts").alias("second")
    )
    preceding_window = (
        window_by("location_id", "block")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("second") - F.max(F.expr("if(dropoffs > 0, second, NULL)")).over(
        preceding_window
    )
    return (
        _explode_day_blocks(per_second, ahead=max_gap_seconds)
        .withColumn("gap", gap)
        .filter("is_own AND pickups > 0")
        .withColumn("matched", F.expr(f"if(gap <= {max_gap_seconds:d}, pickups, 0)"))
        .groupBy(
            "location_id",
            F.expr(f"int(pmod(second, {DAY}) DIV {HOUR})").alias("hour_of_day"),
        )
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("matched").alias("matched_pickups"),
            F.expr("try_divide(sum(gap * matched), sum(matched)) AS avg_gap_seconds"),
        )
    )


def build_partial_sessions(
    trips: DataFrame, max_gap_seconds: int, by: Sequence[str] = ("pu_location_id",)
) -> DataFrame:
    """Build one partial session per non-null key and tumbling window of `max_gap_seconds`; see `merge_sessions`."""
    time_bucket = F.floor(wall_seconds("pickup_ts") / max_gap_seconds).alias("slot")
    return (
        trips.dropna(subset=list(by))
        .groupBy(*by, time_bucket)
        .agg(
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("pickup_ts").alias("last_pickup_ts"),
            F.count("*").alias("trip_count"),
            F.sum("fare_amount").alias("fare_total"),
        )
        .drop("slot")
    )


def merge_sessions(
    partial_sessions: DataFrame,
    max_gap_seconds: int,
    by: Sequence[str] = ("pu_location_id",),
) -> DataFrame:
    """Merge partial pickup sessions that overlap or are at most `max_gap_seconds` apart."""
    window = Window.partitionBy(*by).orderBy("first_pickup_ts")
    previous_end = F.max("last_pickup_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_breaks",
            seconds_between(previous_end, "first_pickup_ts") > max_gap_seconds,
        )
        .withColumn("_spell", F.count_if("_breaks").over(window))
        .groupBy(*by, "_spell")
        .agg(
            F.min("first_pickup_ts").alias("first_pickup_ts"),
            F.max("last_pickup_ts").alias("last_pickup_ts"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("fare_total").alias("fare_total"),
        )
        .drop("_spell")
    )


def solo_trip_pooling(trips: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Count the trips saved per route by pairing solo riders picked up at most `max_gap_seconds` apart.

    Trips are deduplicated first. No explicit pairing is needed: riders cannot share across sessions, and within a
    session each can share with the next, so a session of n trips saves floor(n / 2).
    """
    solo_trips = trips.filter(has_passenger_count(1)).select(*TRIP_COLUMNS).distinct()
    sessions = merge_sessions(
        build_partial_sessions(solo_trips, max_gap_seconds, ROUTE_COLUMNS),
        max_gap_seconds,
        ROUTE_COLUMNS,
    )
    route_totals = sessions.groupBy(*ROUTE_COLUMNS).agg(
        F.expr("sum(trip_count) AS solo_trips"),
        F.expr("sum(if(trip_count > 1, trip_count, 0)) AS shareable_trips"),
        F.expr("sum(trip_count DIV 2) AS saved_trips"),
    )
    return route_totals.withColumn("saved_share", F.expr("saved_trips / solo_trips"))
