"""Trip counts, rankings and trends by borough and zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS
from flagfall.functions.columns import ColumnOrName
from flagfall.functions.times import day_name, month_start
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.ranking import top_k
from flagfall.operators.totals import (
    count_trips,
    share_of_group,
    total_trips,
    explode_trip_ends,
)
from flagfall.operators.zones import look_up_zone, with_pickup_borough


def pickup_borough_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return _count_by_borough(trips, zones, "taxi_type", pickup_borough="pu_location_id")


def dropoff_borough_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return _count_by_borough(
        trips, zones, "taxi_type", dropoff_borough="do_location_id"
    )


def _count_by_borough(
    trips: DataFrame, zones: DataFrame, *by: ColumnOrName, **location_columns: str
) -> DataFrame:
    """Count trips per group and borough, given as `borough_column="location_column"`, aggregating before the join."""
    counts = count_trips(trips, *by, *location_columns.values())
    group_columns = counts.columns[: len(by)]
    for borough_column, location_column in location_columns.items():
        counts = look_up_zone(
            counts, zones, location_column, **{borough_column: "borough"}
        )
    return count_trips(counts, *group_columns, *location_columns, weight="trip_count")


def location_counts(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs in one pass, returning (taxi_type, is_pickup, location_id, trip_count)."""
    return count_trips(
        explode_trip_ends(trips), "taxi_type", "is_pickup", "location_id"
    )


def borough_totals(counts_by_location: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate `location_counts` to (taxi_type, trip_end, borough, trip_count).

    Trips with no matching borough are grouped under null; `Unknown` is treated as a regular borough.
    """
    with_borough = look_up_zone(
        counts_by_location, zones, "location_id", borough="borough"
    )
    trip_end = F.expr("if(is_pickup, 'pickup', 'dropoff') AS trip_end")
    return count_trips(
        with_borough, "taxi_type", trip_end, "borough", weight="trip_count"
    )


def borough_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return borough_totals(location_counts(trips), zones)


def borough_rank_order(borough_column: str = "borough") -> list[Column]:
    """Return the sort order for rankings: trip count descending, then borough name ascending with nulls last."""
    return [F.desc("trip_count"), F.asc_nulls_last(borough_column)]


def rank_boroughs(counts: DataFrame) -> DataFrame:
    """Rank `borough_counts` by descending trip count within each fleet and trip end."""
    rank = F.row_number().over(
        Window.partitionBy("taxi_type", "trip_end").orderBy(*borough_rank_order())
    )
    return counts.select(
        "taxi_type", "trip_end", rank.alias("rank"), "borough", "trip_count"
    )


def top_boroughs(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` boroughs per fleet and trip end, as ranked by `rank_boroughs`."""
    return rank_boroughs(counts).filter(F.col("rank") <= k)


def top_pickup_boroughs(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        pickup_borough_counts(trips, zones),
        k,
        ["taxi_type"],
        borough_rank_order("pickup_borough"),
    )


def top_dropoff_boroughs(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        dropoff_borough_counts(trips, zones),
        k,
        ["taxi_type"],
        borough_rank_order("dropoff_borough"),
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per fleet and origin-destination borough pair, with each pair's share of the origin's trips."""
    location_columns = {
        "pickup_borough": "pu_location_id",
        "dropoff_borough": "do_location_id",
    }
    flows = _count_by_borough(trips, zones, "taxi_type", **location_columns)
    return flows.withColumn(
        "origin_share", share_of_group("taxi_type", "pickup_borough")
    )


def weekday_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per fleet, borough, weekday and hour, with their share of the fleet's pickups in that borough."""
    time_columns = F.dayofweek("pickup_ts").alias("day_of_week"), F.hour(
        "pickup_ts"
    ).alias("hour_of_day")
    counts = _count_by_borough(
        trips, zones, "taxi_type", *time_columns, borough="pu_location_id"
    )
    return counts.select(
        "taxi_type",
        "borough",
        "day_of_week",
        day_name("day_of_week").alias("day_name"),
        "hour_of_day",
        "trip_count",
        share_of_group("taxi_type", "borough").alias("share"),
    )


def monthly_borough_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count monthly pickups per fleet and borough, with the month-over-month change and year-to-date total."""
    month = month_start("pickup_ts").alias("month_start")
    counts = _count_by_borough(
        trips, zones, "taxi_type", month, borough="pu_location_id"
    )
    monthly_counts = counts.select("taxi_type", "borough", "month_start", "trip_count")
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    previous_month_window = (
        Window.partitionBy("taxi_type", "borough")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy(
        "taxi_type", "borough", F.year("month_start")
    ).orderBy("month_start")
    return monthly_counts.withColumn(
        "previous_count", F.zeroifnull(F.sum("trip_count").over(previous_month_window))
    ).withColumns(
        {
            "change_pct": F.expr(
                "try_divide(100 * (trip_count - previous_count), previous_count)"
            ),
            "year_to_date": F.sum("trip_count").over(ytd_window),
        }
    )


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` busiest pickup zones per fleet and borough, with their share of the borough total."""
    pickups = count_trips(
        trips, "taxi_type", F.col("pu_location_id").alias("location_id")
    )
    shares = pickups.join(broadcast_if_small(zones), "location_id").withColumn(
        "borough_share", share_of_group("taxi_type", "borough")
    )
    ranked = top_k(
        shares, k, ["taxi_type", "borough"], [F.desc("trip_count"), "location_id"]
    )
    return ranked.select(
        "taxi_type",
        "borough",
        "rank",
        "location_id",
        "zone_name",
        "trip_count",
        "borough_share",
    )


def fleet_share_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pivot pickup counts by fleet for every zone in the lookup table, including zones with no trips."""
    count_columns = {f"{fleet.name}_count": fleet.taxi_type for fleet in FLEETS}
    pickups = trips.groupBy(F.col("pu_location_id").alias("location_id")).agg(
        *(
            F.count_if(F.col("taxi_type") == taxi_type).alias(name)
            for name, taxi_type in count_columns.items()
        )
    )
    return (
        zones.join(pickups, "location_id", "left")
        .select(
            "location_id",
            "borough",
            "service_zone",
            *(F.zeroifnull(name).alias(name) for name in count_columns),
        )
        .withColumn(
            "green_share", F.expr("try_divide(green_count, yellow_count + green_count)")
        )
    )


def zone_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, fares and active days by pickup zone, borough and fleet, with a grand total.

    Trips are pre-aggregated to daily totals so that the rollup does not replicate each trip once per level.
    """
    daily_totals = total_trips(
        trips,
        "taxi_type",
        "pu_location_id",
        F.to_date("pickup_ts").alias("pickup_date"),
    )
    level_expr = "element_at(array('zone', 'borough', 'fleet', 'total'), bit_count(grouping_id()) + 1)"
    return (
        with_pickup_borough(daily_totals, zones)
        .rollup("taxi_type", "borough", "pu_location_id")
        .agg(
            F.expr(level_expr).alias("level"),
            F.sum("trip_count").alias("trip_count"),
            F.sum("fare_total").alias("fare_total"),
            F.count_distinct("pickup_date").alias("active_days"),
        )
        .select(
            "level",
            "taxi_type",
            "borough",
            "pu_location_id",
            "trip_count",
            "fare_total",
            "active_days",
        )
    )
