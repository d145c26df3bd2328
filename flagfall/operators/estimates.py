"""Approximate metrics from sketches and samples, for when exact computation is too expensive."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.functions.numbers import hashed_fraction
from flagfall.functions.rules import has_passenger_count, has_route
from flagfall.functions.times import month_start
from flagfall.operators.joins import join_null_safe
from flagfall.operators.ranking import top_k


def approx_fare_rate_quantiles(
    rates: DataFrame,
    percents: Sequence[int] = (40, 50, 60, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate rate percentiles per fleet and month. Each is an observed rate with rank error up to `1 / accuracy`."""
    estimates = F.percentile_approx(
        "fare_per_mile", [percent / 100 for percent in percents], accuracy
    )
    return (
        rates.groupBy("taxi_type", month_start("pickup_ts").alias("month_start"))
        .agg(
            F.count("*").alias("trip_count"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percent, fare_per_mile)")
        .select("taxi_type", "month_start", "percent", "trip_count", "fare_per_mile")
    )


def daily_route_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of routes per fleet and day. By default each is at most 16 KB, with about 1% error."""
    return (
        trips.filter(has_route())
        .groupBy("taxi_type", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), precision).alias("routes"),
        )
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate each fleet's distinct route count per day, per month and overall by merging daily sketches."""
    periods_expr = "stack(3, 'day', pickup_date, 'month', trunc(pickup_date, 'month'), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (level, period_start)")
        .groupBy("taxi_type", "level", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def sample_fare_series(rates: DataFrame, per_day: int = 50, seed: int = 0) -> DataFrame:
    """Sample `per_day` trips uniformly from each day, weighting each by the number of trips it represents.

    Each trip gets a pseudo-random exponential sort key, and each day's smallest keys are selected. Keys come from a
    hash of the trip, so the sample is independent of input partitioning. Duplicates are counted, and only their
    `per_day` smallest keys are generated as order statistics: with n trips remaining, the next spacing is Exp(1) / n.
    """
    counts = (
        rates.groupBy("pickup_ts", "fare_per_mile")
        .count()
        .withColumn("pickup_date", F.to_date("pickup_ts"))
    )
    spacing = -F.ln(
        hashed_fraction(seed, "pickup_ts", "fare_per_mile", "copy")
    ) / F.expr("count - copy")
    duplicate_window = Window.partitionBy("pickup_ts", "fare_per_mile").orderBy("copy")
    candidates = counts.withColumn(
        "copy", F.expr(f"explode(sequence(0, least(count, {per_day:d}) - 1))")
    )
    with_sort_key = candidates.withColumn("wait", F.sum(spacing).over(duplicate_window))
    sample = top_k(
        with_sort_key, per_day, ["pickup_date"], ["wait", "pickup_ts", "fare_per_mile"]
    )
    weights = counts.groupBy("pickup_date").agg(
        F.expr(f"sum(count) / least(sum(count), {per_day:d}) AS weight")
    )
    return join_null_safe(
        sample.select("pickup_date", "pickup_ts", "fare_per_mile"),
        weights,
        ["pickup_date"],
    )


def sample_stored_rows(
    table: DataFrame, path: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample each row of the Parquet table read from `path` with probability `fraction`.

    Sampling hashes the row index and the table-relative file path, so duplicate rows are sampled independently.
    Unlike with `DataFrame.sample`, the result does not depend on the cluster size or the table's location.
    """
    encoded_basename = quote(path.rstrip("/").rpartition("/")[2])
    relative_path_expr = f"substr(_metadata.file_path, instr(_metadata.file_path, '/{encoded_basename}'))"
    return table.filter(
        hashed_fraction(seed, relative_path_expr, "_metadata.row_index") <= fraction
    )


def solo_share_with_margin(sample: DataFrame, z_score: float = 1.96) -> DataFrame:
    """Return each fleet's percentage of solo trips in a sample and its margin of error (95% confidence by default)."""
    shares = sample.groupBy("taxi_type").agg(
        F.count("*").alias("sample_size"),
        (F.count_if(has_passenger_count(1)) * 100 / F.count("*")).alias("solo_pct"),
    )
    return shares.withColumn(
        "margin_pct",
        F.expr("sqrt(solo_pct * (100 - solo_pct) / sample_size)") * z_score,
    )
