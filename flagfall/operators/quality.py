"""Data quality profiles and audits for catching problems before the data is used in reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS
from flagfall.functions.columns import quoted
from flagfall.functions.numbers import is_finite
from flagfall.functions.rules import (
    LATE_AFTER_HOURS,
    has_passenger_count,
    fare_rate,
    has_distance,
    is_future,
    is_late,
    is_non_negative,
    rejection_reason,
)
from flagfall.functions.times import month_start, within_month
from flagfall.operators.cleaning import filter_valid_timestamps
from flagfall.operators.totals import count_trip_ends, explode_trip_ends

# The amounts that make up a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)


def column_profile(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns per fleet: null and non-finite counts, and finite values' sign, cardinality and range."""
    stack_args = [
        arg
        for name in columns
        for arg in (F.lit(name), F.expr(f"double({quoted(name)})"))
    ]
    unpivoted = records.select(
        "taxi_type",
        F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "value"),
    )
    return (
        unpivoted.groupBy("taxi_type", "column_name", "value")
        .count()
        .withColumn("finite", F.when(is_finite("value"), F.col("value")))
        .groupBy("taxi_type", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr(
                "sum(if(value IS NOT NULL AND finite IS NULL, count, 0)) AS n_not_finite"
            ),
            F.expr("sum(if(finite < 0, count, 0)) AS n_negative"),
            F.expr("sum(if(finite = 0, count, 0)) AS n_zero"),
            F.count("finite").alias("n_distinct"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
        )
    )


def delivery_audit(
    records: DataFrame, year: int, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count each source file's invalid rows, and its valid trips that arrived late or have implausible timestamps."""
    timestamp_checks = {
        "n_other_year": F.year("pickup_ts") != year,
        "n_backwards": F.expr("dropoff_ts < pickup_ts"),
        "n_late": is_late(late_after_hours),
        "n_future": is_future(),
    }
    is_valid = F.col("is_valid")
    return (
        records.withColumn("is_valid", rejection_reason().isNull())
        .groupBy("taxi_type", "source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_valid).alias("n_invalid"),
            *(
                F.count_if(is_valid & condition).alias(name)
                for name, condition in timestamp_checks.items()
            ),
        )
    )


def charge_reconciliation(trips: DataFrame) -> DataFrame:
    """Count trips per fleet, vendor and month whose `total_amount` differs from the summed charges by a cent or more.

    Null or missing charges count as zero. Trips without a finite total or sum are counted in `unchecked_trips`.
    """
    charge_sum_sql = " + ".join(
        f"zeroifnull({name})" for name in CHARGE_COLUMNS if name in trips.columns
    )
    difference = F.expr(f"total_amount - ({charge_sum_sql})")
    return (
        trips.withColumn(
            "cents_off", F.when(is_finite(difference), F.rint(difference * 100))
        )
        .groupBy(
            "taxi_type", "vendor_id", month_start("pickup_ts").alias("month_start")
        )
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count_if(cents_off IS NULL) AS unchecked_trips"),
            F.expr("count_if(cents_off > 0) AS overcharged_trips"),
            F.expr("count_if(cents_off < 0) AS undercharged_trips"),
            F.expr("zeroifnull(sum(cents_off)) / 100 AS net_difference"),
        )
    )


def zone_key_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Classify each location id in the trips or zone lookup as `matched`, `unmatched`, `unused` or `missing` (null)."""
    location_counts = count_trip_ends(explode_trip_ends(trips), "location_id")
    lookup_keys = zones.selectExpr("location_id", "true AS is_listed")
    status = (
        F.when(F.isnull("location_id"), "missing")
        .when(F.isnull("is_listed"), "unmatched")
        .when(F.isnull("pickups"), "unused")
        .otherwise("matched")
    )
    return location_counts.join(lookup_keys, "location_id", "full").select(
        "location_id",
        F.zeroifnull("pickups").alias("pickups"),
        F.zeroifnull("dropoffs").alias("dropoffs"),
        status.alias("status"),
    )


def truncated_comparison_impact(records: DataFrame, year: int, month: int) -> DataFrame:
    """Compute fleet metrics under exact and truncated comparisons. Fare-per-mile metrics cover only the given month."""
    stack_args = []
    for mode, truncate in (("exact", False), ("truncated", True)):
        is_valid = is_non_negative("trip_distance", truncate) & is_non_negative(
            "fare_amount", truncate
        )
        is_rate_eligible = has_distance(truncate) & within_month(
            "pickup_ts", year, month
        )
        stack_args += [
            F.lit(mode),
            is_valid,
            has_passenger_count(1, truncate),
            F.when(is_rate_eligible, fare_rate()),
        ]
    metrics = (
        filter_valid_timestamps(records)
        .select(
            "taxi_type",
            F.stack(F.lit(2), *stack_args).alias("mode", "is_valid", "is_solo", "rate"),
        )
        .filter("is_valid")
        .groupBy("taxi_type", "mode")
        .agg(
            F.count("*").alias("valid_trips"),
            F.count_if("is_solo").alias("solo_trips"),
            F.count("rate").alias("rated_trips"),
            F.avg("rate").alias("avg_fare_per_mile"),
        )
    )
    fleets = records.sparkSession.tvf.explode(
        F.lit([fleet.taxi_type for fleet in FLEETS])
    )
    fleet_modes = fleets.selectExpr(
        "col AS taxi_type", "explode(array('exact', 'truncated')) AS mode"
    )
    dense_metrics = fleet_modes.join(metrics, ["taxi_type", "mode"], "full")
    return dense_metrics.fillna(0, ["valid_trips", "solo_trips", "rated_trips"])
