"""Trip volumes by weekday, day and month. For pre-aggregated input, `weight` names the trip count column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.times import day_name, month_name, within_days
from flagfall.operators.ranking import top_k
from flagfall.operators.totals import count_trips


def calendar_fields(df: DataFrame, ts_column: str = "pickup_ts") -> DataFrame:
    """Add `pickup_date`, `day_of_week` (1 is Sunday), `year`, `month` and `date_text`."""
    day = F.to_date(ts_column)
    return df.withColumns(
        {
            "pickup_date": day,
            "day_of_week": F.dayofweek(day),
            "year": F.year(day),
            "month": F.month(day),
            "date_text": day.cast("string"),
        }
    )


def weekday_counts(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Count trips per pickup weekday, where 1 is Sunday."""
    return count_trips(
        trips, F.dayofweek("pickup_ts").alias("day_of_week"), weight=weight
    )


def daily_counts(
    trips: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count trips per group and `pickup_date`. Days without trips are omitted."""
    return count_trips(
        trips, *by, F.to_date("pickup_ts").alias("pickup_date"), weight=weight
    )


def monthly_counts(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Count trips per fleet and month number, combining the same month across years."""
    return count_trips(
        trips, "taxi_type", F.month("pickup_ts").alias("month"), weight=weight
    )


def label_weekdays(df: DataFrame) -> DataFrame:
    """Add a `day_name` column derived from `day_of_week`."""
    return df.withColumn("day_name", day_name("day_of_week"))


def label_months(df: DataFrame) -> DataFrame:
    """Add a `month_name` column derived from `month`."""
    return df.withColumn("month_name", month_name("month"))


def peak_month(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each fleet's busiest month according to `monthly_counts`, breaking ties by earliest month."""
    peaks = top_k(
        monthly_counts(trips, weight), 1, ["taxi_type"], [F.desc("trip_count"), "month"]
    )
    return label_months(peaks).select("taxi_type", "month", "month_name", "trip_count")


def daily_zone_series(trips: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    """Count pickups for every zone and day of `year`, with a trailing 7-day mean and week-over-week change."""
    start, end = date(year, 1, 1), date(year, 12, 31)
    year_trips = trips.filter(within_days("pickup_ts", start, end)).withColumnRenamed(
        "pu_location_id", "location_id"
    )
    date_spine = zones.select(
        "location_id",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("pickup_date"),
    )
    zone_window = Window.partitionBy("location_id").orderBy("pickup_date")
    return (
        date_spine.join(
            daily_counts(year_trips, ["location_id"]),
            ["location_id", "pickup_date"],
            "left",
        )
        .withColumn("trip_count", F.zeroifnull("trip_count"))
        .withColumns(
            {
                "mean_7d": F.avg("trip_count").over(zone_window.rowsBetween(-6, 0)),
                "week_change": F.col("trip_count")
                - F.lag("trip_count", 7).over(zone_window),
            }
        )
    )
