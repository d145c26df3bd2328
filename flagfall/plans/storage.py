"""Jobs that build persisted tables from a data directory. Each returns a result read back from its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS, YELLOW
from flagfall.functions.rules import rejection_reason
from flagfall.functions.times import start_of_day
from flagfall.jobs import settlement
from flagfall.jobs.corrections import (
    CorrectableTrips,
    apply_versions,
    compare_runs,
    publish_daily_borough_counts,
)
from flagfall.jobs.daily_zone_counts import DailyZoneCounts
from flagfall.jobs.file_loader import FILE_KEY, FileLoader, list_files
from flagfall.jobs.monthly_trips import MonthlyTrips
from flagfall.jobs.quarantine import split_records
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators.cleaning import clean_trips, normalize_fleet
from flagfall.plans.inputs import (
    WITH_TRIPS,
    fleet_sql,
    load_enriched,
    load_records,
    load_trips,
    load_zones,
    with_trips_sql,
)
from flagfall.sources.json_results import new_run_id
from flagfall.sources.tables import read_table, read_table_as_stored
from flagfall.sources.workspace import default_output_path

_RESENT_TABLE = "yellow_resent_trips"
_CORRECTED_ROWS = """(
    SELECT *, false AS resent FROM yellow_trips WHERE source_file NOT IN (SELECT source_file FROM yellow_resent_trips)
    UNION ALL BY NAME
    SELECT *, true AS resent FROM yellow_resent_trips
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
)"""
_WITH_CORRECTED_TRIPS = with_trips_sql(fleet_sql(YELLOW, _CORRECTED_ROWS))


def quarantine_invalid_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw rows into accepted and quarantine tables, and return the quarantined rows with rejection reasons."""
    records = normalize_fleet(
        *(read_table_as_stored(spark, data_dir, fleet.table) for fleet in FLEETS)
    )
    split = split_records(
        records,
        f"{output_dir or default_output_path(spark, 'quarantine')}/split_{new_run_id()}",
    )
    return split.quarantined.select(
        "taxi_type",
        "source_file",
        "pickup_text",
        "dropoff_text",
        "trip_distance",
        "fare_amount",
        "reason",
    )


QUARANTINE_INVALID_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, source_file, pickup_text, dropoff_text, trip_distance, fare_amount,
    CASE WHEN pickup_ts IS NULL THEN 'bad_pickup_time' WHEN dropoff_ts IS NULL THEN 'bad_dropoff_time'
        WHEN NOT distance_ok THEN 'bad_distance' ELSE 'bad_fare' END AS reason
FROM records WHERE NOT is_valid
"""


def store_trips_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: tuple[int, int] | None = (2023, 3),
) -> DataFrame:
    """Write enriched trips partitioned by fleet and month, rewrite the `refresh` (year, month), and return totals."""
    table = MonthlyTrips(
        spark, output_dir or default_output_path(spark, "monthly-trips")
    )
    enriched = load_enriched(spark, data_dir)
    table.write(enriched)
    if refresh:
        table.rewrite_month(enriched, *refresh)
    return (
        table.read()
        .groupBy("taxi_type", "year", "month")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fare_amount").alias("fare_total"),
            F.count_if(F.isnull("pickup_borough")).alias("without_borough"),
        )
    )


STORE_TRIPS_BY_MONTH_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, year(pickup_ts)::INT AS year, month(pickup_ts)::INT AS month, count(*) AS trip_count,
    sum(fare_amount) AS fare_total, count(*) - count(pickup_borough) AS without_borough
FROM enriched GROUP BY ALL
"""


def load_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: tuple[date | None, ...] = (date(2023, 7, 1), None, None),
) -> DataFrame:
    """Incrementally load files not yet in the ledger, and reconcile each ledger entry against the loaded trips.

    Each item in `runs` is an exclusive arrival date cutoff, or None for all files. By default the first run loads
    the first half of 2023, the second loads the rest, and the third is a no-op.
    """
    loader = FileLoader(spark, output_dir or default_output_path(spark, "loaded-trips"))
    records = load_records(spark, data_dir)
    files = list_files(records)
    for cutoff in runs:
        loader.load(
            records,
            (
                files.filter(F.col("arrived_at") < start_of_day(cutoff))
                if cutoff
                else files
            ),
        )
    loaded_counts = loader.trips().groupBy(*FILE_KEY).count()
    entries = loader.ledger().join(loaded_counts, FILE_KEY, "left")
    return entries.select(
        *FILE_KEY,
        "loaded_in_run",
        "rows_read",
        F.zeroifnull("count").alias("rows_loaded"),
    )


LOAD_NEW_FILES_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, source_file, if(min(delivered_at) < '2023-07-01', 1, 2) AS loaded_in_run, count(*) AS rows_read,
    count(*) FILTER (is_valid) AS rows_loaded
FROM records GROUP BY 1, 2
"""


def upsert_daily_zone_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the 2023 deliveries in monthly batches into a table of daily pickup counts per zone."""
    table = DailyZoneCounts(
        spark, output_dir or default_output_path(spark, "daily-zone-counts")
    )
    table.backfill(load_trips(spark, data_dir), DEFAULT_SETTINGS.year)
    return table.read()


UPSERT_DAILY_ZONE_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, pickup_date, pu_location_id, count(*) AS trip_count, sum(fare_amount) AS fare_total,
    month(least(greatest(max(delivered_at), '2023-01-01'), '2023-12-01'))::INT AS last_batch
FROM trips GROUP BY 1, 2, 3
"""


def apply_resent_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yellow trips, replace resent files with their latest versions, and return totals per source file."""
    table = CorrectableTrips(
        spark, output_dir or default_output_path(spark, "corrected-trips")
    )
    table.store(read_table(spark, data_dir, YELLOW.table))
    table.apply(read_table(spark, data_dir, _RESENT_TABLE))
    return (
        normalize_fleet(table.read())
        .withColumn("is_valid", rejection_reason().isNull())
        .groupBy("source_file", "resent")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_valid").alias("trip_count"),
            F.expr("sum(if(is_valid, fare_amount, 0)) AS fare_total"),
        )
    )


APPLY_RESENT_FILES_SQL = f"""{_WITH_CORRECTED_TRIPS}
SELECT source_file, resent, count(*) AS row_count, count(*) FILTER (is_valid) AS trip_count,
    coalesce(sum(fare_amount) FILTER (is_valid), 0) AS fare_total
FROM records GROUP BY 1, 2
"""


def report_run_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily borough counts before and after applying the resent files, and diff the two runs."""
    output_dir = output_dir or default_output_path(spark, "runs")
    original = read_table(spark, data_dir, YELLOW.table)
    zones = load_zones(spark, data_dir)
    corrected = apply_versions(original, read_table(spark, data_dir, _RESENT_TABLE))
    old, new = (
        publish_daily_borough_counts(clean_trips(raw), zones, output_dir)
        for raw in (original, corrected)
    )
    return compare_runs(old, new)


REPORT_RUN_DIFF_SQL = f"""
SELECT pickup_date, pickup_borough AS borough, count(*) FILTER (is_old) AS old_count,
    count(*) FILTER (NOT is_old) AS new_count,
    CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END AS change_type
FROM (
    ({WITH_TRIPS} SELECT pickup_date, pickup_borough, true AS is_old FROM enriched WHERE taxi_type = 'yellow_taxi')
    UNION ALL ({_WITH_CORRECTED_TRIPS} SELECT pickup_date, pickup_borough, false FROM enriched)
)
GROUP BY 1, 2 HAVING old_count <> new_count
"""


def settle_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write completed, paid trips and all other rows to separate tables; aggregate both by fleet, day and outcome."""
    raw = (read_table_as_stored(spark, data_dir, fleet.table) for fleet in FLEETS)
    output_path = f"{output_dir or default_output_path(spark, 'settled-trips')}/settlement_{new_run_id()}"
    tables = settlement.settle_trips(*raw, folder=output_path)
    return (
        tables.settled.union(tables.others)
        .groupBy("taxi_type", F.to_date("pickup_ts").alias("pickup_date"), "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("sum(if(outcome = 'invalid', NULL, fare_amount)) AS fare_total"),
        )
    )
