"""Data quality plans: profiling, previews, audits, duplicate detection and drift."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import FLEETS, TRIP_COLUMNS
from flagfall.jobs.report import DEFAULT_SETTINGS
from flagfall.operators import drift, duplicates, inspection, quality, ranking
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.zones import ENRICHED_COLUMNS
from flagfall.plans.inputs import (
    ENRICHED_COLUMNS_SQL,
    TRIP_COLUMNS_SQL,
    WITH_TRIPS,
    load_enriched,
    load_records,
    load_trips,
    load_zones,
)
from flagfall.sources.tables import read_table_as_stored

_PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and size of the combined table of both fleets' enriched trips."""
    return inspection.table_profile(
        load_enriched(spark, data_dir).select(*ENRICHED_COLUMNS)
    )


def enriched_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and size of each fleet's table after cleaning and zone enrichment."""
    raw = {
        fleet.taxi_type: read_table_as_stored(spark, data_dir, fleet.table)
        for fleet in FLEETS
    }
    source_columns = {taxi_type: table.dtypes for taxi_type, table in raw.items()}
    return inspection.enriched_table_profile(
        clean_trips(*raw.values()), load_zones(spark, data_dir), source_columns
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest valid trips across both fleets."""
    sort_columns = [*TRIP_COLUMNS[1:], "taxi_type"]
    return ranking.preview_rows(
        load_trips(spark, data_dir).select(*TRIP_COLUMNS), order_by=sort_columns
    )


PREVIEW_ROWS_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL}, row_number() OVER (ORDER BY {", ".join(TRIP_COLUMNS[1:])}, taxi_type)::INT AS row_no
FROM trips QUALIFY row_no <= 20
"""


def preview_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 enriched trips per fleet, using a deterministic ordering."""
    return inspection.preview_enriched_trips(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


PREVIEW_ENRICHED_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT {ENRICHED_COLUMNS_SQL}, row_number() OVER (PARTITION BY taxi_type ORDER BY {TRIP_COLUMNS_SQL})::INT AS row_no
FROM enriched QUALIFY row_no <= 20
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw numeric columns for nulls, invalid values and range, before any cleaning."""
    return quality.column_profile(load_records(spark, data_dir), _PROFILED_COLUMNS)


RAW_COLUMN_PROFILE_SQL = f"""{WITH_TRIPS}, cells AS (
    SELECT taxi_type, unnest({list(_PROFILED_COLUMNS)}) AS column_name, unnest([{", ".join(_PROFILED_COLUMNS)}]) AS x
    FROM records
)
SELECT taxi_type, column_name, count(*) AS n_rows, count(*) - count(x) AS n_null,
    count(x) - count(finite) AS n_not_finite, count(*) FILTER (finite < 0) AS n_negative,
    count(*) FILTER (finite = 0) AS n_zero, count(DISTINCT finite) AS n_distinct,
    min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM cells)
GROUP BY ALL
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file for invalid rows, and for late arrivals or implausible timestamps that pass cleaning."""
    return quality.delivery_audit(load_records(spark, data_dir), DEFAULT_SETTINGS.year)


DELIVERY_AUDIT_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, source_file, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
    count(*) FILTER (is_valid AND year(pickup_ts) <> 2023) AS n_other_year,
    count(*) FILTER (is_valid AND seconds < 0) AS n_backwards,
    count(*) FILTER (is_valid AND delivered_at > pickup_ts + INTERVAL 72 HOUR) AS n_late,
    count(*) FILTER (is_valid AND delivered_at < pickup_ts) AS n_future
FROM records GROUP BY ALL
"""


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total amounts against the sum of itemized charges, by fleet, meter vendor and month."""
    return quality.charge_reconciliation(load_trips(spark, data_dir))


CHARGE_RECONCILIATION_SQL = f"""{WITH_TRIPS}, compared AS (
    SELECT *, total_amount - list_sum([{", ".join(quality.CHARGE_COLUMNS)}]) AS difference,
        try_cast(difference AS DECIMAL(18, 2)) AS dollars
    FROM trips
)
SELECT taxi_type, vendor_id, month_start, count(*) AS trip_count, count(*) - count(dollars) AS unchecked_trips,
    count(*) FILTER (dollars > 0) AS overcharged_trips, count(*) FILTER (dollars < 0) AS undercharged_trips,
    coalesce(sum(dollars), 0)::DOUBLE AS net_difference
FROM compared GROUP BY ALL
"""


def zone_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per location ID, flagging IDs missing from the zone lookup and unused zones."""
    return quality.zone_key_audit(
        load_trips(spark, data_dir), load_zones(spark, data_dir)
    )


ZONE_KEY_AUDIT_SQL = f"""{WITH_TRIPS}, mentions AS (
    SELECT pu_location_id AS location_id, 'pickup' AS role FROM trips
    UNION ALL SELECT do_location_id, 'dropoff' FROM trips
    UNION ALL SELECT locationid, 'lookup' FROM taxi_zones
)
SELECT location_id, count(*) FILTER (role = 'pickup') AS pickups, count(*) FILTER (role = 'dropoff') AS dropoffs,
    CASE WHEN location_id IS NULL THEN 'missing' WHEN NOT bool_or(role = 'lookup') THEN 'unmatched'
        WHEN bool_and(role = 'lookup') THEN 'unused' ELSE 'matched' END AS status
FROM mentions GROUP BY location_id
"""


def truncated_comparison_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how report metrics change when comparisons truncate decimals, as legacy runs on string columns did."""
    records = load_records(spark, data_dir)
    return quality.truncated_comparison_impact(
        records, DEFAULT_SETTINGS.year, DEFAULT_SETTINGS.fare_month
    )


TRUNCATED_COMPARISON_IMPACT_SQL = f"""{WITH_TRIPS}, usable AS (
    SELECT * FROM records WHERE seconds IS NOT NULL AND isfinite(trip_distance) AND isfinite(fare_amount)
), compared AS (
    SELECT *, 'exact' AS mode, trip_distance AS miles, fare_amount AS fare, passenger_count AS people FROM usable
    UNION ALL SELECT *, 'truncated', trunc(trip_distance), trunc(fare_amount), trunc(passenger_count) FROM usable
), cases (taxi_type, mode) AS (
    VALUES ('yellow_taxi', 'exact'), ('yellow_taxi', 'truncated'), ('green_taxi', 'exact'), ('green_taxi', 'truncated')
)
SELECT taxi_type, mode, count(fare) AS valid_trips, count(*) FILTER (people = 1) AS solo_trips,
    count(*) FILTER (miles > 0 AND month_start = '2023-03-01') AS rated_trips,
    avg(fare_amount / trip_distance) FILTER (miles > 0 AND month_start = '2023-03-01') AS avg_fare_per_mile
FROM cases LEFT JOIN (SELECT * FROM compared WHERE miles >= 0 AND fare >= 0) USING (taxi_type, mode)
GROUP BY ALL
"""


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips that were delivered more than once."""
    return duplicates.deduplicate_trips(load_trips(spark, data_dir))


DEDUPLICATE_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies, min(delivered_at) AS first_delivered_at FROM trips GROUP BY ALL
"""


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate trips by linking matching records whose timestamps differ by at most a minute."""
    return duplicates.near_duplicate_trip_groups(load_trips(spark, data_dir))


NEAR_DUPLICATE_TRIP_GROUPS_SQL = f"""{WITH_TRIPS}, points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (
        SELECT taxi_type, pu_location_id, do_location_id, trip_distance, fare_amount, pickup_ts, dropoff_ts,
            count(*) AS copies
        FROM routed GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM points a JOIN points b USING (taxi_type, pu_location_id, do_location_id, trip_distance, fare_amount)
    WHERE abs(epoch(a.pickup_ts - b.pickup_ts)) <= 60 AND abs(epoch(a.dropoff_ts - b.dropoff_ts)) <= 60
), reach (id, other) AS (
    SELECT * FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.one = r.other
)
SELECT taxi_type, pu_location_id, do_location_id, trip_distance, fare_amount,
    min(pickup_ts) AS first_pickup_ts, max(dropoff_ts) AS last_dropoff_ts, sum(copies)::BIGINT AS records
FROM points JOIN (SELECT id, min(other) AS root FROM reach GROUP BY id) USING (id)
GROUP BY 1, 2, 3, 4, 5, root HAVING count(*) > 1
"""


def monthly_trip_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in each fleet's fare, distance, duration and fare per mile."""
    return drift.monthly_drift(load_trips(spark, data_dir), drift.trip_measures())


MONTHLY_TRIP_DRIFT_SQL = f"""{WITH_TRIPS}, measured AS (
    SELECT taxi_type, month_start,
        unnest(['fare_amount', 'trip_distance', 'duration_seconds', 'fare_per_mile']) AS measure,
        unnest([fare_amount, trip_distance, seconds, if(trip_distance > 0, fare_amount / trip_distance, NULL)]) AS x
    FROM trips
), sides AS (
    SELECT taxi_type, measure, x, unnest([true, false]) AS is_now,
        unnest([month_start, (month_start + INTERVAL 1 MONTH)::DATE]) AS month_start
    FROM measured WHERE x IS NOT NULL
), gaps AS (
    SELECT *, count(*) FILTER (is_now) OVER whole AS trip_count, count(*) OVER whole - trip_count AS previous_count,
        abs(count_if(is_now) OVER so_far * previous_count - count_if(NOT is_now) OVER so_far * trip_count) AS gap
    FROM sides WINDOW whole AS (PARTITION BY taxi_type, measure, month_start), so_far AS (whole ORDER BY x)
)
SELECT taxi_type, measure, month_start, trip_count, previous_count, gap / trip_count / previous_count AS drift,
    x AS drift_at
FROM gaps WHERE trip_count > 0 AND previous_count > 0
QUALIFY row_number() OVER (PARTITION BY taxi_type, measure, month_start ORDER BY gap DESC, x) = 1
"""
