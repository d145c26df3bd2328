"""Format results for publishing, using the result and field names that the charts expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS
from flagfall.functions.times import MONTH_NAMES
from flagfall.sources.json_results import ArrayResult

# Result and field names are fixed by the charts that read them.
BOROUGH_FIELDS = {"pickup": "Pickup_Borough", "dropoff": "Dropoff_Borough"}
WEEKDAY_RESULT = "yellow_filtered_trip_counts"
PEAK_MONTH_RESULT = "most_popular_months"

# The combined schema of all array results, and the schema of the per-trip fare result.
ARRAY_SCHEMA = """
    Pickup_Borough string, Dropoff_Borough string, day_of_week int, date date, count bigint, anomaly string,
    taxi_type string, month int, trips bigint
"""
FARE_SCHEMA = "fare_per_mile double, avg_fare_per_mile double"


def anomaly_result_name(year: int, month: int) -> str:
    return f"yellow_{MONTH_NAMES[month - 1].lower()}_{year}_anomalies"


def fare_result_name(year: int, month: int) -> str:
    return f"yellow_{MONTH_NAMES[month - 1].lower()}_{year}_fare_per_mile"


def borough_result_names(top_n: int | None = None) -> dict[str, tuple[str, str]]:
    """Map result names such as `yellow_pickup` or `green_dropoff_top5` to their taxi type and trip end."""
    suffix = "" if top_n is None else f"_top{top_n}"
    return {
        f"{fleet.name}_{trip_end}{suffix}": (fleet.taxi_type, trip_end)
        for fleet in FLEETS
        for trip_end in BOROUGH_FIELDS
    }


def borough_results(
    counts: DataFrame, top_n: int | None = None
) -> dict[str, ArrayResult]:
    """Build one result per fleet and trip end, busiest first, from materialized `borough_counts` or `top_boroughs`."""
    sort_expr = "-trip_count" if top_n is None else "rank"
    return {
        name: ArrayResult(
            counts.filter(
                f"taxi_type = '{taxi_type}' AND trip_end = '{trip_end}'"
            ).selectExpr(
                f"borough AS {BOROUGH_FIELDS[trip_end]}",
                "trip_count AS count",
                f"{sort_expr} AS position",
            ),
            "position",
        )
        for name, (taxi_type, trip_end) in borough_result_names(top_n).items()
    }


def weekday_result(counts: DataFrame) -> ArrayResult:
    return ArrayResult(
        counts.selectExpr(
            "day_of_week", "trip_count AS count", "day_of_week AS position"
        ),
        "position",
    )


def anomaly_result(anomalies: DataFrame) -> ArrayResult:
    chart_df = anomalies.selectExpr(
        "pickup_date AS date", "trip_count AS count", "anomaly"
    )
    return ArrayResult(chart_df.withColumn("position", F.unix_date("date")), "position")


def peak_month_result(peak_months: DataFrame) -> ArrayResult:
    fleet_order = F.array_position(
        F.lit([fleet.taxi_type for fleet in FLEETS]), F.col("taxi_type")
    )
    chart_df = peak_months.selectExpr("taxi_type", "month", "trip_count AS trips")
    return ArrayResult(chart_df.withColumn("position", fleet_order), "position")
