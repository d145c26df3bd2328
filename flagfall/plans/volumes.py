"""Trip counts by calendar period, and anomaly detection on daily volumes."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.jobs import chart_results as charts
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators import anomalies, quantiles, volumes
from flagfall.plans.filters import (
    FILTER_EXPENSIVE_SHORT_SQL,
    filter_calendar_month,
    filter_expensive_short,
)
from flagfall.plans.inputs import (
    WITH_TRIPS,
    anomaly_sql,
    fences_sql,
    load_trips,
    load_yellow_trips,
    load_zones,
    publish,
)
from flagfall.sources.workspace import materialize

_FLEET_AND_ZONE = ("taxi_type", "pu_location_id")


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar columns from the pickup timestamp of each valid trip."""
    return volumes.calendar_fields(
        load_trips(spark, data_dir).select("taxi_type", "pickup_ts")
    )


CALENDAR_FIELDS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_ts, pickup_date, (dayofweek(pickup_ts) + 1)::INT AS day_of_week,
    year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, strftime(pickup_ts, '%Y-%m-%d') AS date_text
FROM trips
"""


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expensive short yellow trips of 1-7 January 2023 by weekday number."""
    return volumes.weekday_counts(filter_expensive_short(spark, data_dir))


WEEKDAY_COUNTS_SQL = f"""
SELECT (dayofweek(pickup_ts) + 1)::INT AS day_of_week, count(*) AS trip_count
FROM ({FILTER_EXPENSIVE_SHORT_SQL}) GROUP BY ALL
"""


def label_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all yellow trips by weekday name, ordered from Sunday to Saturday."""
    return volumes.label_weekdays(
        volumes.weekday_counts(load_yellow_trips(spark, data_dir))
    ).orderBy("day_of_week")


LABEL_WEEKDAYS_SQL = f"""{WITH_TRIPS}
SELECT (dayofweek(pickup_ts) + 1)::INT AS day_of_week, count(*) AS trip_count, dayname(pickup_ts) AS day_name
FROM yellow GROUP BY ALL
"""


def expensive_short_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish weekday counts of yellow trips over 50 dollars and under one mile for 1-7 January 2023."""
    counts = materialize(weekday_counts(spark, data_dir))
    publish(spark, {charts.WEEKDAY_RESULT: charts.weekday_result(counts)}, output_dir)
    return volumes.label_weekdays(counts).select(
        "day_of_week", "day_name", "trip_count"
    )


EXPENSIVE_SHORT_BY_WEEKDAY_SQL = f"""
SELECT (dayofweek(pickup_ts) + 1)::INT AS day_of_week, dayname(pickup_ts) AS day_name, count(*) AS trip_count
FROM ({FILTER_EXPENSIVE_SHORT_SQL}) GROUP BY ALL
"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's trips by month number, across all years."""
    return volumes.monthly_counts(load_trips(spark, data_dir))


MONTHLY_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, month(pickup_ts)::INT AS month, count(*) AS trip_count FROM trips GROUP BY ALL
"""


def label_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's trips by month name, ordered from January to December."""
    return volumes.label_months(monthly_counts(spark, data_dir)).orderBy(
        "taxi_type", "month"
    )


LABEL_MONTHS_SQL = f"SELECT *, monthname(make_date(2023, month, 1)) AS month_name FROM ({MONTHLY_COUNTS_SQL})"


def peak_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find and publish the month with the highest trip count for each fleet."""
    peaks = materialize(volumes.peak_month(load_trips(spark, data_dir)))
    publish(
        spark, {charts.PEAK_MONTH_RESULT: charts.peak_month_result(peaks)}, output_dir
    )
    return peaks


PEAK_MONTH_SQL = f"""
SELECT taxi_type, month, month_name, trip_count FROM ({LABEL_MONTHS_SQL})
QUALIFY row_number() OVER (PARTITION BY taxi_type ORDER BY trip_count DESC, month) = 1
"""


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow trips per day in June 2023."""
    return volumes.daily_counts(filter_calendar_month(spark, data_dir))


DAILY_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT pickup_date, count(*) AS trip_count FROM yellow WHERE month_start = '2023-06-01' GROUP BY ALL
"""


def quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower and upper outlier bounds for daily yellow trip counts in June 2023."""
    return quantiles.quantile_fences(daily_counts(spark, data_dir), "trip_count").drop(
        "count"
    )


QUANTILE_FENCES_SQL = f"SELECT {fences_sql('trip_count')} FROM ({DAILY_COUNTS_SQL})"


def june_daily_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each day of June 2023 as High, Low or Normal by yellow trip count, and publish them in date order."""
    labelled_days = materialize(
        anomalies.daily_anomalies(daily_counts(spark, data_dir))
    )
    publish(
        spark,
        {DEFAULT_SETTINGS.anomaly_result: charts.anomaly_result(labelled_days)},
        output_dir,
    )
    return labelled_days


JUNE_DAILY_ANOMALIES_SQL = f"""
SELECT *, {anomaly_sql("trip_count")}
FROM (
    SELECT *, (SELECT lower_bound FROM ({QUANTILE_FENCES_SQL})) AS lower_bound,
        (SELECT upper_bound FROM ({QUANTILE_FENCES_SQL})) AS upper_bound
    FROM ({DAILY_COUNTS_SQL})
)
"""


def _labelled_days_sql(keys: str, where: str = "true") -> str:
    return f"""{WITH_TRIPS}, daily AS (
    SELECT {keys}, month_start, pickup_date, count(*) AS trip_count FROM trips WHERE {where} GROUP BY ALL
)
SELECT {keys}, pickup_date, trip_count, lower_bound, upper_bound, {anomaly_sql("trip_count")}
FROM daily JOIN (SELECT {keys}, month_start, {fences_sql("trip_count")} FROM daily GROUP BY {keys}, month_start)
    USING ({keys}, month_start)
"""


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fleet's daily trip counts as High, Low or Normal within their month, ordered by date."""
    counts = volumes.daily_counts(load_trips(spark, data_dir), ["taxi_type"])
    return anomalies.daily_anomalies(counts, ["taxi_type"]).orderBy(
        "pickup_date", "taxi_type"
    )


DAILY_ANOMALIES_SQL = _labelled_days_sql("taxi_type")


def zone_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily anomaly rule per fleet, pickup zone and month."""
    trips_with_zone = load_trips(spark, data_dir).filter("pu_location_id IS NOT NULL")
    return anomalies.daily_anomalies(
        volumes.daily_counts(trips_with_zone, _FLEET_AND_ZONE), _FLEET_AND_ZONE
    )


ZONE_DAILY_ANOMALIES_SQL = _labelled_days_sql(
    "taxi_type, pu_location_id", "pu_location_id IS NOT NULL"
)


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days with anomalously high or low demand in a zone."""
    return anomalies.anomaly_streaks(
        zone_daily_anomalies(spark, data_dir), _FLEET_AND_ZONE
    )


ANOMALY_STREAKS_SQL = f"""
WITH starts AS (
    SELECT *,
        coalesce(lag(pickup_date) OVER days < pickup_date - 1 OR lag(anomaly) OVER days <> anomaly, true) AS is_start
    FROM ({ZONE_DAILY_ANOMALIES_SQL})
    WINDOW days AS (PARTITION BY taxi_type, pu_location_id ORDER BY pickup_date)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY taxi_type, pu_location_id ORDER BY pickup_date) AS streak
    FROM starts
)
SELECT taxi_type, pu_location_id, min(pickup_date) AS start_date, max(pickup_date) AS end_date,
    count(*)::INT AS n_days, anomaly, sum(trip_count)::BIGINT AS trip_count
FROM numbered WHERE anomaly <> 'Normal' GROUP BY taxi_type, pu_location_id, streak, anomaly HAVING count(*) >= 2
"""


def daily_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 2023 daily series per zone, with a 7-day moving average and week-over-week change."""
    return volumes.daily_zone_series(
        load_trips(spark, data_dir), load_zones(spark, data_dir), DEFAULT_SETTINGS.year
    )


DAILY_ZONE_SERIES_SQL = f"""{WITH_TRIPS}, filled AS (
    SELECT pu_location_id AS location_id, pickup_date, count(pickup_ts) AS trip_count
    FROM (
        SELECT locationid AS pu_location_id, DATE '2023-01-01' + unnest(range(365))::INT AS pickup_date FROM taxi_zones
    )
    LEFT JOIN trips USING (pu_location_id, pickup_date) GROUP BY ALL
)
SELECT *, avg(trip_count) OVER (days ROWS 6 PRECEDING) AS mean_7d,
    trip_count - lag(trip_count, 7) OVER days AS week_change
FROM filled WINDOW days AS (PARTITION BY location_id ORDER BY pickup_date)
"""


def anomaly_day_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup zone's contribution to the deviation in trip count on a fleet's anomalous days."""
    daily_zone_counts = materialize(
        volumes.daily_counts(load_trips(spark, data_dir), _FLEET_AND_ZONE)
    )
    return anomalies.anomaly_shares(daily_zone_counts, ["taxi_type"], "pu_location_id")


ANOMALY_DAY_DRIVERS_SQL = f"""{WITH_TRIPS}, days AS (
    SELECT taxi_type, pickup_date, date_trunc('month', pickup_date)::DATE AS month_start, anomaly,
        count(*) FILTER (anomaly = 'Normal') OVER (PARTITION BY taxi_type, month_start) AS normal_days
    FROM ({DAILY_ANOMALIES_SQL})
), labelled AS (SELECT * FROM trips JOIN days USING (taxi_type, pickup_date, month_start)), excesses AS (
    SELECT taxi_type, d.pickup_date, pu_location_id, d.anomaly,
        count(*) FILTER (t.pickup_date = d.pickup_date) AS trip_count,
        count(*) FILTER (t.anomaly = 'Normal') / max(d.normal_days) AS usual_trips,
        trip_count - usual_trips AS excess_trips
    FROM days d JOIN labelled t USING (taxi_type, month_start) WHERE d.anomaly <> 'Normal' GROUP BY 1, 2, 3, 4
)
SELECT *, excess_trips / sum(excess_trips) OVER (PARTITION BY taxi_type, pickup_date) AS excess_share FROM excesses
"""
