"""Fare reversals: trips resubmitted with a negated fare. Cleaning drops them but keeps the charges they cancel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.functions.numbers import is_finite
from flagfall.functions.times import hours
from flagfall.operators.cleaning import filter_non_negative, filter_valid_timestamps
from flagfall.operators.joins import join_null_safe

# Join keys for matching a reversal to its original charge.
MATCH_COLUMNS = (
    "taxi_type",
    "pickup_ts",
    "dropoff_ts",
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
)


def fare_entries(records: DataFrame) -> DataFrame:
    """Return charges and reversals with an `is_reversal` flag and `fare_amount` as an absolute value."""
    valid_records = filter_non_negative(
        filter_valid_timestamps(records), ["trip_distance"]
    )
    return valid_records.filter(
        is_finite("fare_amount") & F.expr("fare_amount != 0")
    ).withColumns(
        {"is_reversal": F.expr("fare_amount < 0"), "fare_amount": F.abs("fare_amount")}
    )


def net_fare_revenue(entries: DataFrame) -> DataFrame:
    """Compute daily gross and net fare revenue per fleet. Each reversal cancels at most one charge."""
    counts = entries.groupBy(*MATCH_COLUMNS).agg(
        F.expr("count_if(NOT is_reversal) AS charged"),
        F.expr("count_if(is_reversal) AS reversed"),
    )
    return (
        counts.withColumn("paired", F.least("charged", "reversed"))
        .groupBy("taxi_type", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            F.expr("sum(charged) AS charges"),
            F.expr("sum(charged * fare_amount) AS gross_fare"),
            F.expr("sum(paired) AS cancelled"),
            F.expr("sum((charged - paired) * fare_amount) AS net_fare"),
            F.expr("sum(reversed - paired) AS unmatched_reversals"),
        )
    )


def count_deliveries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries within each delivery, recording the number of occurrences in `copies`."""
    return entries.groupBy(*MATCH_COLUMNS, "is_reversal", "delivered_at").agg(
        F.count("*").alias("copies")
    )


def match_reversals(
    charges: DataFrame, reversals: DataFrame, within_hours: int
) -> DataFrame:
    """Join pre-aggregated reversals to the pre-aggregated charges delivered up to `within_hours` before them.

    `pairs` is the product of both sides' `copies`, which avoids joining duplicates row by row.
    """
    charge_counts = charges.selectExpr(
        *MATCH_COLUMNS, "delivered_at AS charged_at", "copies"
    )
    reversal_counts = reversals.selectExpr(
        *MATCH_COLUMNS, "delivered_at AS reversed_at", "copies AS reversal_copies"
    )
    return (
        join_null_safe(charge_counts, reversal_counts, MATCH_COLUMNS)
        .filter(
            F.col("reversed_at").between(
                F.col("charged_at"), F.col("charged_at") + hours(within_hours)
            )
        )
        .selectExpr(
            *MATCH_COLUMNS,
            "charged_at",
            "reversed_at",
            "copies * reversal_copies AS pairs"
        )
    )
