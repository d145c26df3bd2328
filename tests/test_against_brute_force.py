"""Compare operators that use buckets, range partitions or grid cells with brute-force results on small inputs."""

import math
import random
from collections import Counter
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest

from flagfall.operators.duplicates import near_duplicate_trip_groups
from flagfall.operators.joins import possible_matches
from flagfall.operators.outliers import clipped_fare_per_mile
from flagfall.operators.quantiles import exact_quantiles
from flagfall.operators.ranking import repeat_rows, with_row_index
from flagfall.plans import fares
from tests.builders import (
    seconds_after,
    make_df,
    sort_rows,
    collect_rows,
    make_trip,
    trips,
    collect_values,
)
from tests.sql_oracle import run_sql


def reference_quantile(values: list[float], fraction: str) -> float:
    return sorted(values)[max(math.ceil(Fraction(fraction) * len(values)), 1) - 1]


def test_exact_quantiles(spark):
    rng = random.Random(3)
    groups = {
        None: [5.0],
        "tied": [7.0] * 500 + [7.0 + rng.random() / 1e6 for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(333)]
        + [0.0, math.inf, -math.inf],
    }
    fractions = {
        "least": "0",
        "low": "0.07",
        "median": "0.5",
        "high": "0.9",
        "most": "1",
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, rows, "name string, x double")
    actual = exact_quantiles(
        df,
        "x",
        {name: float(fraction) for name, fraction in fractions.items()},
        ["name"],
    )
    assert collect_rows(actual) == sort_rows(
        (
            group,
            len(values),
            *(reference_quantile(values, fraction) for fraction in fractions.values()),
        )
        for group, values in groups.items()
    )


def test_row_index_is_contiguous_when_a_value_spans_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [5] * 3000 + list(range(1000))
    random.Random(4).shuffle(values)
    indexed = with_row_index(make_df(spark, zip(values), "x int"), ["x"], "number")
    assert collect_rows(indexed, "number", "x") == list(enumerate(sorted(values)))


def test_repeat_rows_across_chunks(spark):
    counts = {"one": 1, "full": 10, "over": 11, "many": 95}
    repeated = repeat_rows(
        make_df(spark, counts.items(), "name string, n bigint"), "n", chunk=10
    )
    assert Counter(collect_values(repeated, "name")) == counts


def reference_clipped_stats(rates: np.ndarray) -> list[float]:
    inliers = rates
    while not (in_bounds := abs(inliers - inliers.mean()) <= 3 * inliers.std()).all():
        inliers = inliers[in_bounds]
    return [len(rates), rates.mean(), len(inliers), inliers.mean(), inliers.std()]


def test_clipped_stats_match_reference_on_stored_tables(spark, small_dir):
    rates = (
        run_sql("SELECT taxi_type, fare_per_mile FROM rates", small_dir)
        .groupby("taxi_type")
        .fare_per_mile
    )
    actual = {
        taxi_type: stats
        for taxi_type, *stats in fares.clipped_fare_per_mile(spark, small_dir).collect()
    }
    assert actual == {
        taxi_type: pytest.approx(reference_clipped_stats(values.to_numpy()), rel=1e-9)
        for taxi_type, values in rates
    }


def test_clipping_is_numerically_stable_with_extreme_outlier(spark):
    groups = {
        "glitch": [7.0, 7.001, 7.002] * 20 + [7.1, 1e15],
        "flat": [0.1] * 30 + [500.0],
        "single": [3.0],
    }
    rows = [(taxi_type, rate) for taxi_type, rates in groups.items() for rate in rates]
    clipped = clipped_fare_per_mile(
        make_df(spark, rows, "taxi_type string, fare_per_mile double")
    )
    assert {taxi_type: stats for taxi_type, *stats in clipped.collect()} == {
        taxi_type: pytest.approx(reference_clipped_stats(np.array(rates)), rel=1e-9)
        for taxi_type, rates in groups.items()
    }


def reference_point_groups(
    points: list[tuple[int, int]], tolerance: int
) -> list[list[tuple[int, int]]]:
    groups = []
    for pickup, dropoff in points:
        linked = [
            g
            for g in groups
            if any(max(abs(pickup - p), abs(dropoff - d)) <= tolerance for p, d in g)
        ]
        groups = [g for g in groups if g not in linked] + [
            [(pickup, dropoff), *(point for g in linked for point in g)]
        ]
    return groups


def test_near_duplicate_groups(spark):
    # Times are offsets in seconds from the Unix epoch, which is a tile boundary on both grid axes.
    rng = random.Random(5)
    epoch = datetime(1970, 1, 1)
    points = [(rng.randrange(-900, 900), rng.randrange(-900, 900)) for _ in range(450)]
    points += [(5000 + 60 * step, 9000 - 60 * step) for step in range(40)]
    points += [(20_000, 20_000)] * 3 + [
        (21_000, 21_000),
        (21_061, 21_000),
        (22_000, 22_000),
        (22_000, 22_001),
    ]
    df = trips(
        spark,
        [
            make_trip(seconds_after(pickup, epoch), dropoff - pickup)
            for pickup, dropoff in points
        ],
    )
    assert collect_rows(
        near_duplicate_trip_groups(df), "first_pickup_ts", "last_dropoff_ts", "records"
    ) == sort_rows(
        (
            seconds_after(min(p for p, _ in group), epoch),
            seconds_after(max(d for _, d in group), epoch),
            len(group),
        )
        for group in reference_point_groups(points, 60)
        if len(set(group)) > 1
    )


def test_quantiles_are_exact_when_all_values_fall_in_one_bucket(spark):
    df = spark.range(5000).selectExpr("7 + id * 1e-9 AS x")
    actual = exact_quantiles(df, "x", {"low": 0.0002, "median": 0.5, "top": 1.0})
    assert collect_rows(actual) == [(5000, 7.0, 7 + 2499 * 1e-9, 7 + 4999 * 1e-9)]


def test_possible_matches_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(id % 3, 0) AS part", "0D AS fare")
    lookup_df = df.filter("id % 100 = 0").selectExpr("id", "part", "-fare AS fare")
    candidate_ids = collect_values(possible_matches(df, lookup_df, df.columns), "id")
    assert set(candidate_ids) >= set(range(0, 20_000, 100)) and len(candidate_ids) < 210
