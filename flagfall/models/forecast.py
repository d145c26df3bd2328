"""Hourly pickup forecasts per zone, based on weekly seasonality in earlier months."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.times import date_range
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.totals import count_trips
from flagfall.sources.workspace import materialize

# Poisson counts have variance equal to their mean, but a year of weekly samples can show three times that by chance.
_NOISE_VARIANCE = 3


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Return (pu_location_id, day, hour, trip_count) for each hour with at least one pickup."""
    with_location = trips.filter("pu_location_id IS NOT NULL")
    day = F.to_date("pickup_ts").alias("day")
    hour = F.hour("pickup_ts").alias("hour")
    return count_trips(with_location, "pu_location_id", day, hour)


def fit_weekly_rates(
    hourly: DataFrame, start_date: date, end_date: date, prior_trips: float = 5.0
) -> DataFrame:
    """Estimate expected pickups (`rate`) per location, `weekday` and `hour` from an inclusive date range.

    Each zone's baseline is its share of the citywide weekly profile. For each hour, separately for working days and
    weekends, the baseline is scaled by the ratio of observed to expected pickups. `prior_trips` is added to both the
    numerator and denominator (a gamma-Poisson estimate), so high-volume zones follow their own profile while
    low-volume zones stay close to the city's.

    All pickups contribute, but one-off spikes must not be forecast to recur weekly. The more overdispersed an hour
    of the week is, the further its mean is shrunk toward its median across weeks.
    """
    weekday_counts = Counter(day.weekday() for day in date_range(start_date, end_date))
    n_days = F.get(
        F.lit([max(weekday_counts[weekday], 1) for weekday in range(7)]), "weekday"
    )
    excess_variance = (
        f"greatest(squares / days - mean * mean - {_NOISE_VARIANCE} * mean, 0)"
    )
    # The ratio approximates the fraction of weeks that the pickups are spread over.
    mean_weight = F.expr(f"pow(mean * mean / (mean * mean + {excess_variance}), 4)")
    median = F.expr("zeroifnull(get(weeks, int(days DIV 2)))")
    weekly = materialize(
        hourly.filter(F.col("day").between(start_date, end_date))
        .groupBy("pu_location_id", F.weekday("day").alias("weekday"), "hour")
        .agg(
            F.sort_array(F.collect_list("trip_count"), asc=False).alias("weeks"),
            F.sum("trip_count").alias("total"),
            F.sum(F.pow("trip_count", 2)).alias("squares"),
        )
        .withColumns({"days": n_days, "mean": F.col("total") / n_days})
        .withColumn(
            "seen", mean_weight * F.col("total") + (1 - mean_weight) * median * n_days
        )
        .select("pu_location_id", "weekday", "hour", "seen")
    )
    city_totals = weekly.groupBy("weekday", "hour").agg(
        F.sum("seen").alias("city_trips")
    )
    zone_hours = (
        weekly.groupBy("pu_location_id")
        .agg(
            (F.sum("seen") / weekly.selectExpr("sum(seen)").scalar()).alias(
                "zone_share"
            )
        )
        .selectExpr(
            "*",
            "explode(sequence(0, 6)) AS weekday",
            "explode(sequence(0, 23)) AS hour",
        )
        .join(city_totals, ["weekday", "hour"], "left")
        .join(weekly, ["pu_location_id", "weekday", "hour"], "left")
        .fillna(0, ["city_trips", "seen"])
        .withColumn("expected", F.expr("zone_share * city_trips"))
    )
    window = "OVER (PARTITION BY pu_location_id, weekday >= 5, hour)"
    scale = F.expr(
        f"(sum(seen) {window} + {prior_trips!r}D) / (sum(expected) {window} + {prior_trips!r}D)"
    )
    return zone_hours.select(
        "pu_location_id",
        "weekday",
        "hour",
        (F.col("expected") * scale / n_days).alias("rate"),
    )


def forecast_hours(
    rates: DataFrame, hourly: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return hourly `forecast_trips` and `actual_trips` for each location in `rates` over an inclusive date range."""
    calendar = rates.sparkSession.tvf.explode(
        F.sequence(F.lit(start_date), F.lit(end_date))
    )
    return (
        rates.join(
            broadcast_if_small(
                calendar.selectExpr("col AS day", "weekday(col) AS weekday")
            ),
            "weekday",
        )
        .join(
            hourly.filter(F.col("day").between(start_date, end_date)),
            ["pu_location_id", "day", "hour"],
            "left",
        )
        .selectExpr(
            "pu_location_id",
            "cast(day AS timestamp_ntz) + make_dt_interval(0, hour) AS hour_start",
            "zeroifnull(trip_count) AS actual_trips",
            "rate AS forecast_trips",
        )
    )
