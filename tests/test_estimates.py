import math

import numpy as np
import pytest

from flagfall.operators import estimates
from flagfall.operators.fares import fare_per_mile
from flagfall.plans import estimates as plans
from tests.builders import seconds_after, collect_rows, make_trip, trips
from tests.sql_oracle import run_sql


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(spark, medium_dir):
    monthly_pdf = run_sql(
        "SELECT taxi_type, month_start, list_sort(list(fare_per_mile)) FROM rates GROUP BY ALL",
        medium_dir,
    )
    rates = {
        (fleet, month.date()): values
        for fleet, month, values in monthly_pdf.itertuples(index=False)
    }
    actual = plans.approx_fare_rate_quantiles(spark, medium_dir).collect()
    assert len(actual) == 5 * len(rates)
    for fleet, month, percentile, count, rate in actual:
        (positions,) = np.nonzero(rates[fleet, month] == rate)
        assert count == len(rates[fleet, month])
        assert abs(positions + 1 - count * percentile / 100).min() <= count / 1000 + 1


def test_distinct_routes_from_stored_sketches(spark, medium_dir):
    exact_pdf = run_sql(
        """SELECT taxi_type, level, start, count(*), count(DISTINCT (pu_location_id, do_location_id))
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                unnest([pickup_date::TEXT, month_start::TEXT, 'None']) AS start
            FROM routed
        ) GROUP BY ALL""",
        medium_dir,
    )
    actual = plans.approx_distinct_routes(spark, medium_dir).collect()
    assert {
        (fleet, level, str(start)): (n, routes)
        for fleet, level, start, n, routes in actual
    } == {
        (fleet, level, start): (n, pytest.approx(routes, rel=0.05, abs=2))
        for fleet, level, start, n, routes in exact_pdf.itertuples(index=False)
    }


def test_fare_sample_is_unbiased_and_weighted(spark, medium_dir):
    march_pdf = run_sql(
        "SELECT * FROM rates WHERE taxi_type = 'yellow_taxi' AND month_start = '2023-03-01'",
        medium_dir,
    )
    sample_pdf = plans.sample_fare_series(spark, medium_dir).toArrow().to_pandas()
    by_day = march_pdf.groupby("pickup_date")
    assert (
        sample_pdf.groupby("pickup_date").size().tolist()
        == by_day.size().clip(upper=50).tolist()
    )
    assert sample_pdf.groupby("pickup_date").weight.sum().tolist() == pytest.approx(
        by_day.size().tolist()
    )
    join_keys = ["pickup_ts", "fare_per_mile"]
    for column in join_keys:
        march_pdf["share_below"] = (by_day[column].rank() - 0.5) / by_day[
            column
        ].transform("size")
        matched_pdf = sample_pdf[join_keys].merge(march_pdf.drop_duplicates(join_keys))
        assert len(matched_pdf) == len(sample_pdf)
        assert matched_pdf.share_below.mean() == pytest.approx(
            0.5, abs=2 / math.sqrt(len(sample_pdf))
        )


def test_samples_duplicates_independently_regardless_of_partitioning(spark):
    duplicate_rows = [
        make_trip(seconds_after(86400 * day), fare_amount=0.0) for day in range(20)
    ] * 100
    unique_rows = [
        make_trip(seconds_after(86400 * day + second))
        for day in range(20)
        for second in range(200)
    ]
    rates_df = fare_per_mile(trips(spark, duplicate_rows + unique_rows))
    sample = collect_rows(estimates.sample_fare_series(rates_df))
    assert sample == collect_rows(estimates.sample_fare_series(rates_df.repartition(3)))
    duplicates_per_day = (
        np.array([rate == 0 for _, _, rate, _ in sample]).reshape(20, 50).sum(axis=1)
    )
    assert duplicates_per_day.mean() == pytest.approx(50 / 3, abs=2.5)
    assert 5 < duplicates_per_day.min() < duplicates_per_day.max() < 30


def test_sampled_solo_share_is_within_tolerance_and_deterministic(
    spark, medium_dir, configure
):
    aggregates = "count(*), 100 * avg(coalesce(passenger_count = 1, false)::INT)"
    exact_pdf = run_sql(
        f"SELECT {aggregates} FROM trips GROUP BY taxi_type ORDER BY taxi_type",
        medium_dir,
    )
    actual = collect_rows(plans.sampled_solo_share(spark, medium_dir))
    for (_, sample_size, percent, margin), (total, true_percent) in zip(
        actual, exact_pdf.values, strict=True
    ):
        assert sample_size == pytest.approx(total / 10, abs=1.5 * math.sqrt(total))
        assert percent == pytest.approx(true_percent, abs=2 * margin)
        assert margin == pytest.approx(
            1.96 * math.sqrt(percent * (100 - percent) / sample_size)
        )
    configure("spark.sql.files.maxPartitionBytes", "100k")
    assert collect_rows(plans.sampled_solo_share(spark, medium_dir)) == actual


def test_same_named_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    path = f"{tmp_path}/trips.parquet"
    spark.range(1000, numPartitions=1).selectExpr(
        "id DIV 20 AS day", "id % 20 AS row"
    ).write.parquet(path, None, "day")
    sample = estimates.sample_stored_rows(spark.read.parquet(path), path, 0.1).collect()
    assert len(sample) == pytest.approx(100, abs=1.5 * math.sqrt(1000))
    assert len({row.row for row in sample}) > 15
