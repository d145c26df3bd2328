"""Measure month-over-month distribution drift with the exact Kolmogorov-Smirnov (KS) distance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.columns import window_by
from flagfall.functions.rules import duration_seconds, fare_rate
from flagfall.functions.times import month_start
from flagfall.operators.joins import broadcast_if_small, join_null_safe
from flagfall.operators.quantiles import bucket_index
from flagfall.sources.workspace import materialize


def trip_measures() -> dict[str, Column]:
    return {
        "fare_amount": F.col("fare_amount"),
        "trip_distance": F.col("trip_distance"),
        "duration_seconds": duration_seconds(),
        "fare_per_mile": fare_rate(),
    }


def monthly_drift(
    trips: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = ("taxi_type",)
) -> DataFrame:
    """Compute the KS distance per group and measure between consecutive months that both have values.

    `drift` is the maximum absolute difference between the two empirical CDFs, and `drift_at` is the smallest value at
    which it occurs. Counts over narrow value buckets bound the difference within each bucket, so only buckets that
    could contain the maximum are sorted. Differences are compared as integers, so ties are exact.
    """
    stack_args = [
        arg
        for name, value in measures.items()
        for arg in (F.lit(name), value.cast("double"))
    ]
    values = trips.select(
        *by,
        "pickup_ts",
        F.stack(F.lit(len(measures)), *stack_args).alias("measure", "value"),
    )
    grouped = values.dropna(subset="value").groupBy(
        *by, "measure", month_start("pickup_ts").alias("month"), "value"
    )
    align_months_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count) AS (month_start, now, before)"
    value_counts = (
        materialize(grouped.count())
        .withColumn("band", bucket_index("value"))
        .selectExpr("*", align_months_expr)
    )

    group_keys = [*by, "measure", "month_start"]
    buckets = materialize(_candidate_buckets(value_counts, group_keys))
    cumulative_window = window_by(*group_keys, "band").orderBy("value")
    current_cumsum, previous_cumsum = (
        F.col(f"{period}_below") + F.sum(period).over(cumulative_window)
        for period in ("now", "before")
    )
    return (
        join_null_safe(value_counts, broadcast_if_small(buckets), [*group_keys, "band"])
        .withColumn(
            "gap", F.abs(_scaled_cdf_difference(current_cumsum, previous_cumsum))
        )
        .groupBy(*group_keys, "trip_count", "previous_count")
        .agg(
            F.max("gap").alias("gap"),
            F.expr("min(struct(-gap, value)).value AS drift_at"),
        )
        .withColumn("gap", F.expr("double(gap) / trip_count / previous_count"))
        .withColumnRenamed("gap", "drift")
    )


def _scaled_cdf_difference(current_cumsum: Column, previous_cumsum: Column) -> Column:
    """Return the current month's CDF minus the previous month's, multiplied by both months' total counts."""
    return current_cumsum.cast("decimal(17)") * F.col(
        "previous_count"
    ) - previous_cumsum.cast("decimal(17)") * F.col("trip_count")


def _candidate_buckets(value_counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the buckets that could contain the maximum CDF difference, with each month's count of lower values."""
    group_window = Window.partitionBy(*group_keys)
    current_start = F.col("now_below")
    previous_start = F.col("before_below")
    current_end = current_start + F.col("now")
    previous_end = previous_start + F.col("before")
    return (
        value_counts.groupBy(*group_keys, "band")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumns(
            {
                "now_below": F.sum("now").over(group_window.orderBy("band"))
                - F.col("now"),
                "before_below": F.sum("before").over(group_window.orderBy("band"))
                - F.col("before"),
                "trip_count": F.sum("now").over(group_window),
                "previous_count": F.sum("before").over(group_window),
            }
        )
        .filter("trip_count > 0 AND previous_count > 0")
        .withColumn(
            "reached",
            F.max(F.abs(_scaled_cdf_difference(current_end, previous_end))).over(
                group_window
            ),
        )
        .filter(
            F.greatest(
                _scaled_cdf_difference(current_end, previous_start),
                -_scaled_cdf_difference(current_start, previous_end),
            )
            >= F.col("reached")
        )
        .drop("now", "before", "reached")
    )
