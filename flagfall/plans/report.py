"""Plans that run the full report, publish its results and read them back."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import FLEETS
from flagfall.jobs import chart_results as charts
from flagfall.jobs.report import (
    DEFAULT_SETTINGS,
    TripAggregates,
    aggregate_trips,
    published_row_counts,
    read_report,
    report_from_parquet,
    report_results,
)
from flagfall.operators.anomalies import daily_anomalies
from flagfall.operators.boroughs import borough_counts
from flagfall.plans.inputs import (
    WITH_TRIPS,
    anomaly_sql,
    fences_sql,
    load_trips,
    load_zones,
    publish,
)
from flagfall.plans.volumes import daily_counts
from flagfall.sources.tables import table_path
from flagfall.sources.workspace import default_output_path, materialize

# Selects every report record. Must be appended to a WITH clause built by `with_trips_sql`.
REPORT_RECORDS = f""", boroughs AS (
    SELECT replace(taxi_type, 'taxi', trip_end) AS result_name, label, count(*) AS trip_count
    FROM (
        SELECT taxi_type, unnest(['pickup', 'dropoff']) AS trip_end, unnest([pickup_borough, dropoff_borough]) AS label
        FROM enriched
    )
    GROUP BY ALL
), june AS (SELECT month_start, pickup_date, count(*) AS n FROM yellow WHERE month_start = '2023-06-01' GROUP BY ALL)
SELECT * FROM boroughs
UNION ALL BY NAME
SELECT * REPLACE (result_name || '_top5' AS result_name) FROM boroughs
QUALIFY row_number() OVER (PARTITION BY result_name ORDER BY trip_count DESC, label) <= 5
UNION ALL BY NAME
SELECT 'yellow_filtered_trip_counts' AS result_name, (dayofweek(pickup_ts) + 1)::TEXT AS label, count(*) AS trip_count
FROM yellow WHERE fare_amount > 50 AND trip_distance < 1 AND pickup_date BETWEEN '2023-01-01' AND '2023-01-07'
GROUP BY ALL
UNION ALL BY NAME
SELECT 'yellow_june_2023_anomalies' AS result_name, pickup_date::TEXT AS label, n AS trip_count, {anomaly_sql("n")}
FROM june JOIN (SELECT month_start, {fences_sql("n")} FROM june GROUP BY month_start) USING (month_start)
UNION ALL BY NAME
SELECT 'most_popular_months' AS result_name, taxi_type AS label, count(*) AS trip_count, month(pickup_ts)::INT AS month
FROM trips GROUP BY taxi_type, month
QUALIFY row_number() OVER (PARTITION BY taxi_type ORDER BY count(*) DESC, month) = 1
UNION ALL BY NAME
SELECT 'yellow_march_2023_fare_per_mile' AS result_name, fare_per_mile, avg(fare_per_mile) OVER () AS avg_fare_per_mile
FROM rates WHERE taxi_type = 'yellow_taxi' AND month_start = '2023-03-01'
"""


def trip_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis, publish its twelve results as a new run, and return every published record."""
    trip_paths = [table_path(data_dir, fleet.table) for fleet in FLEETS]
    output_dir = output_dir or default_output_path(spark, "report")
    return read_report(
        report_from_parquet(
            spark, trip_paths, table_path(data_dir, "taxi_zones"), output_dir
        )
    )


TRIP_REPORT_SQL = WITH_TRIPS + REPORT_RECORDS


def sink_json_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the twelve results without the report summary, and return the row count of each."""
    aggregates = TripAggregates(
        materialize(aggregate_trips(load_trips(spark, data_dir)))
    )
    return published_row_counts(
        publish(
            spark, report_results(aggregates, load_zones(spark, data_dir)), output_dir
        )
    )


SINK_JSON_RESULTS_SQL = f"""
SELECT result_name, count(record.result_name) AS row_count
FROM (SELECT unnest({DEFAULT_SETTINGS.results}) AS result_name) LEFT JOIN ({TRIP_REPORT_SQL}) record USING (result_name)
GROUP BY result_name
"""


def scan_json_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the borough counts and June anomaly labels as JSON array files, and read them back as typed rows."""
    counts = materialize(
        borough_counts(load_trips(spark, data_dir), load_zones(spark, data_dir))
    )
    results = {
        **charts.borough_results(counts),
        DEFAULT_SETTINGS.anomaly_result: charts.anomaly_result(
            daily_anomalies(daily_counts(spark, data_dir))
        ),
    }
    return (
        publish(spark, results, output_dir)
        .read_arrays(results, charts.ARRAY_SCHEMA)
        .selectExpr(
            "result_name",
            "coalesce(Pickup_Borough, Dropoff_Borough) AS borough",
            "date AS pickup_date",
            "count AS trip_count",
            "anomaly",
        )
    )


SCAN_JSON_RESULTS_SQL = f"""
SELECT result_name, if(anomaly IS NULL, label, NULL) AS borough, if(anomaly IS NULL, NULL, label)::DATE AS pickup_date,
    trip_count, anomaly
FROM ({TRIP_REPORT_SQL}) WHERE regexp_matches(result_name, '(pickup|dropoff|anomalies)$')
"""
