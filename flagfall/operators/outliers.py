"""Fare outlier detection and averages that exclude outliers."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.functions.fences import (
    NARROW_FENCES,
    QUARTILE_FENCES,
    FenceRule,
    anomaly_label,
)
from flagfall.functions.rules import (
    EXPENSIVE_FARE,
    SHORT_MILES,
    has_route,
    is_expensive_short,
)
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.quantiles import (
    WIDE_BUCKET_WIDTH,
    quantile_fences,
    quantiles_of_counts,
)
from flagfall.operators.zones import look_up_zone
from flagfall.sources.workspace import materialize


def fare_rate_fences(rates: DataFrame, rule: FenceRule = NARROW_FENCES) -> DataFrame:
    """Compute exact fare-per-mile outlier fences per fleet and count the trips below and above them."""
    counts = materialize(rates.groupBy("taxi_type", "fare_per_mile").count())
    quantiles = quantiles_of_counts(
        counts, "fare_per_mile", rule.fractions, ["taxi_type"]
    )
    fences = quantiles.withColumns(rule.bounds()).withColumnRenamed(
        "count", "trip_count"
    )
    return (
        counts.join(broadcast_if_small(materialize(fences)), "taxi_type")
        .groupBy(*fences.columns)
        .agg(
            F.expr("sum(if(fare_per_mile < lower_bound, count, 0)) AS n_low"),
            F.expr("sum(if(fare_per_mile > upper_bound, count, 0)) AS n_high"),
        )
    )


def route_fare_outliers(
    rates: DataFrame, min_trips: int = 20, rule: FenceRule = QUARTILE_FENCES
) -> DataFrame:
    """Return fare-per-mile outliers within each fleet and route, skipping groups with fewer than `min_trips` trips."""
    keys = ["taxi_type", *ROUTE_COLUMNS]
    route_rates = materialize(
        rates.filter(has_route()).select(*keys, "pickup_ts", "fare_per_mile")
    )
    fences = quantile_fences(
        route_rates, "fare_per_mile", keys, rule, WIDE_BUCKET_WIDTH
    ).filter(F.col("count") >= min_trips)
    return (
        route_rates.join(
            broadcast_if_small(
                materialize(fences.select(*keys, "lower_bound", "upper_bound"))
            ),
            keys,
        )
        .withColumn("anomaly", anomaly_label("fare_per_mile"))
        .filter("anomaly != 'Normal'")
    )


def expensive_short_hotspots(
    trips: DataFrame,
    zones: DataFrame,
    fare_threshold: float = EXPENSIVE_FARE,
    miles_threshold: float = SHORT_MILES,
) -> DataFrame:
    """Count expensive short trips per vendor and pickup zone. `lift` is their share divided by the overall share."""
    counts = trips.groupBy("vendor_id", "pu_location_id").agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_expensive_short(fare_threshold, miles_threshold)).alias(
            "flagged_trips"
        ),
    )
    overall_share = counts.selectExpr(
        "try_divide(sum(flagged_trips), sum(trip_count))"
    ).scalar()
    share = F.expr("flagged_trips / trip_count")
    return look_up_zone(
        counts.filter("flagged_trips > 0"),
        zones,
        "pu_location_id",
        zone_name="zone_name",
    ).select(
        "vendor_id",
        "pu_location_id",
        "zone_name",
        "trip_count",
        "flagged_trips",
        share.alias("flagged_share"),
        (share / overall_share).alias("lift"),
    )


@dataclass(frozen=True)
class _ClipRange:
    """Clipping bounds for a fleet's rates, with a `centre` near the mean to keep the variance numerically stable."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0


def clipped_fare_per_mile(rates: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each fleet's mean fare per mile after iterative sigma clipping at `n_sigma` standard deviations.

    The retained rates always form a single interval, so trips are pre-aggregated once into counts per distinct rate.
    Each iteration is then one aggregation over those counts that collects one row per fleet to the driver.
    """
    counts = materialize(
        rates.groupBy("taxi_type", F.col("fare_per_mile").alias("rate")).count()
    )
    ranges: dict[str, _ClipRange] = {}
    while True:
        moments = _moments(counts, ranges)
        next_ranges = {
            row.taxi_type: _narrow_range(
                ranges.get(row.taxi_type, _ClipRange()), row, n_sigma
            )
            for row in moments.collect()
        }
        if next_ranges == ranges:
            return moments.drop("lowest", "highest")
        ranges = next_ranges


def _moments(counts: DataFrame, ranges: dict[str, _ClipRange]) -> DataFrame:
    def to_struct(bounds: _ClipRange):
        return F.expr(
            f"struct(double('{bounds.low}') low, double('{bounds.high}') high, double('{bounds.centre}') centre)"
        )

    fleet_cases = (
        F.when(F.col("taxi_type") == fleet, to_struct(bounds))
        for fleet, bounds in ranges.items()
    )
    return (
        counts.withColumn("range", F.coalesce(*fleet_cases, to_struct(_ClipRange())))
        .selectExpr(
            "*",
            "if(rate BETWEEN range.low AND range.high, rate, NULL) AS kept",
            "range.centre",
        )
        .groupBy("taxi_type", "centre")
        .agg(
            F.expr("sum(count) AS trip_count"),
            F.expr("sum(rate * count) / sum(count) AS raw_mean"),
            F.expr("sum(count) FILTER (WHERE kept IS NOT NULL) AS kept_trips"),
            F.expr("sum((kept - centre) * count) AS shift"),
            F.expr("sum(pow(kept - centre, 2) * count) AS squares"),
            F.expr("min(kept) AS lowest"),
            F.expr("max(kept) AS highest"),
        )
        .selectExpr(
            "taxi_type",
            "trip_count",
            "raw_mean",
            "kept_trips",
            "centre + shift / kept_trips AS clipped_mean",
            "sqrt(greatest(squares / kept_trips - pow(shift / kept_trips, 2), 0)) AS clipped_stddev",
            "lowest",
            "highest",
        )
    )


def _narrow_range(bounds: _ClipRange, stats: Row, n_sigma: float) -> _ClipRange:
    mean = stats.clipped_mean
    stddev = stats.clipped_stddev
    if mean is None or not math.isfinite(mean + stddev):
        return bounds
    if stats.lowest == stats.highest:
        return _ClipRange(bounds.low, bounds.high, stats.lowest)
    if abs(mean - bounds.centre) > 100 * stddev:
        # A sum of squares taken this far from the mean loses too much precision for clipping. Recentre and recompute.
        return _ClipRange(bounds.low, bounds.high, mean)
    low = mean - n_sigma * stddev
    high = mean + n_sigma * stddev
    if low <= stats.lowest and stats.highest <= high:
        return bounds
    return _ClipRange(max(low, bounds.low), min(high, bounds.high), mean)
