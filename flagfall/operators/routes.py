"""Route metrics and taxi flows between zones. A route is an ordered pair of known location ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.functions.rules import duration_seconds, has_route, is_plausible
from flagfall.functions.times import HOUR, month_start
from flagfall.operators.joins import join_skew_safe
from flagfall.operators.quantiles import WIDE_BUCKET_WIDTH, exact_quantiles
from flagfall.operators.ranking import top_k
from flagfall.operators.totals import count_trip_ends, count_trips, explode_trip_ends
from flagfall.operators.zones import enrich_trips, with_pickup_borough
from flagfall.sources.workspace import materialize


def route_counts(trips: DataFrame) -> DataFrame:
    return count_trips(trips.filter(has_route()), *ROUTE_COLUMNS)


def trips_with_duration(trips: DataFrame) -> DataFrame:
    """Filter to trips with a route and a positive duration, adding the duration as `seconds`."""
    return (
        trips.filter(has_route())
        .withColumn("seconds", duration_seconds())
        .filter("dropoff_ts > pickup_ts")
    )


def top_routes_by_month(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` routes by trip count per fleet and month, with their zone names."""
    counts = count_trips(
        trips.filter(has_route()),
        "taxi_type",
        month_start("pickup_ts").alias("month_start"),
        *ROUTE_COLUMNS,
    )
    ranked = top_k(
        counts, k, ["taxi_type", "month_start"], [F.desc("trip_count"), *ROUTE_COLUMNS]
    )
    return enrich_trips(ranked, zones).select(
        "taxi_type",
        "month_start",
        "rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
    )


def heavy_hitter_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return routes with at least `1 / support_denominator` of `total_trips`, the number of trips that have a route.

    Zone pairs have low enough cardinality that exact counts cost no more than a frequent-items sketch would.
    """
    counts = route_counts(trips)
    with_total = counts.withColumn(
        "total_trips", counts.selectExpr("sum(trip_count)").scalar()
    )
    return with_total.filter(
        F.col("trip_count") * support_denominator >= F.col("total_trips")
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute each route's exact median duration, 90th-percentile duration and median distance."""
    unpivoted = trips_with_duration(trips).selectExpr(
        *ROUTE_COLUMNS,
        "stack(2, true, double(seconds), false, trip_distance) AS (is_time, value)",
    )
    quantiles = exact_quantiles(
        unpivoted,
        "value",
        {"median": 0.5, "p90": 0.9},
        [*ROUTE_COLUMNS, "is_time"],
        WIDE_BUCKET_WIDTH,
    )
    return quantiles.groupBy(*ROUTE_COLUMNS).agg(
        F.expr("max(count) AS trip_count"),
        F.expr("bigint(max(median) FILTER (WHERE is_time)) AS median_seconds"),
        F.expr("bigint(max(p90) FILTER (WHERE is_time)) AS p90_seconds"),
        F.expr("max(median) FILTER (WHERE NOT is_time) AS median_distance"),
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net inflow (drop-offs minus pickups) per location and hour of day."""
    trip_ends = explode_trip_ends(trips).filter("location_id IS NOT NULL")
    counts = count_trip_ends(
        trip_ends, "location_id", F.hour("ts").alias("hour_of_day")
    )
    return counts.withColumn("net_inflow", F.expr("dropoffs - pickups"))


def traffic_delay_by_hour(
    trips: DataFrame, zones: DataFrame, free_flow_quantile: float = 0.1
) -> DataFrame:
    """Compute the average speed and traffic delay of plausible trips per pickup borough, weekday and hour.

    A route's free-flow pace is the exact `free_flow_quantile` of its trips' seconds per mile. `lost_hours` sums the
    excess travel time of slower trips, and `delay_index` is the ratio of total actual to total free-flow travel time.
    """
    with_pace = (
        trips_with_duration(trips)
        .filter(is_plausible())
        .withColumn("pace", F.expr("seconds / trip_distance"))
    )
    free_flow = materialize(
        exact_quantiles(
            with_pace,
            "pace",
            {"free_pace": free_flow_quantile},
            ROUTE_COLUMNS,
            WIDE_BUCKET_WIDTH,
        ).drop("count")
    )
    sum_exprs = {
        "trip_count": "1",
        "miles": "trip_distance",
        "seconds": "seconds",
        "free_seconds": "trip_distance * free_pace",
        "lost_seconds": "trip_distance * greatest(pace - free_pace, 0)",
    }
    time_keys = F.dayofweek("pickup_ts").alias("day_of_week"), F.hour(
        "pickup_ts"
    ).alias("hour_of_day")
    location_totals = (
        join_skew_safe(with_pace, free_flow, ROUTE_COLUMNS, ["pickup_ts"])
        .groupBy("pu_location_id", *time_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
    )
    return (
        with_pickup_borough(location_totals, zones)
        .groupBy("borough", "day_of_week", "hour_of_day")
        .agg(
            F.expr("sum(trip_count) AS trip_count"),
            F.expr(f"sum(miles) / sum(seconds) * {HOUR} AS speed_mph"),
            F.expr(f"sum(lost_seconds) / {HOUR} AS lost_hours"),
            F.expr("sum(seconds) / sum(free_seconds) AS delay_index"),
        )
    )
