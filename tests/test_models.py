"""Evaluate the models on held-out months or against an exact reference solution."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flagfall.models import anomaly_scores, clusters, duration, forecast, solo, tariff
from flagfall.plans import predictions
from flagfall.plans.inputs import load_trips
from flagfall.sources.tables import read_table, table_path
from tests.builders import (
    seconds_after,
    make_df,
    raw_row,
    make_raw_df,
    collect_rows,
    make_trip,
    trips,
    collect_values,
)
from tests.sql_oracle import run_sql

PLAUSIBLE_TRIP_FILTER = (
    "trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800"
)
YEAR_2023_FILTER = "year(pickup_ts) = 2023"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_fare_regression_matches_numpy_least_squares(spark, awkward_dir):
    trips_pdf = run_sql(
        f"SELECT * FROM trips WHERE {PLAUSIBLE_TRIP_FILTER} AND fare_amount <= 500",
        awkward_dir,
    )
    expected = {}
    for taxi_type, group in trips_pdf.groupby("taxi_type"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.seconds / 60]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, group.fare_amount)
        expected[taxi_type] = pytest.approx(
            [len(group), *coefficients, np.sqrt(rss / len(group))], rel=1e-8
        )
    assert {
        taxi_type: fit
        for taxi_type, *fit in predictions.fare_regression(spark, awkward_dir).collect()
    } == expected


def test_fare_regression_returns_nulls_for_collinear_features(spark):
    collinear_trips = [
        make_trip(seconds=70 * n, trip_distance=0.3 * n, fare_amount=n * n / 2)
        for n in range(1, 30)
    ]
    df = trips(spark, [*collinear_trips, make_trip(taxi_type="green_taxi")])
    assert collect_rows(tariff.fare_regression(df)) == [
        ("green_taxi", 1, *[None] * 4),
        ("yellow_taxi", 29, *[None] * 4),
    ]


def test_predicted_durations_halve_the_error_of_the_mean(spark, small_dir):
    valid_pdf = run_sql(
        f"SELECT month(pickup_ts) m, seconds FROM trips WHERE {PLAUSIBLE_TRIP_FILTER} AND {YEAR_2023_FILTER}",
        small_dir,
    )
    scored_pdf = to_pandas(predictions.trip_duration_model(spark, small_dir))
    assert sorted(scored_pdf.duration_seconds) == sorted(
        valid_pdf.seconds[valid_pdf.m > 10]
    )
    baseline_mae = (
        (scored_pdf.duration_seconds - valid_pdf.seconds[valid_pdf.m <= 10].mean())
        .abs()
        .mean()
    )
    assert scored_pdf.predicted_seconds.between(1, 20_000).all()
    assert (
        scored_pdf.duration_seconds - scored_pdf.predicted_seconds
    ).abs().mean() <= baseline_mae / 2


def test_the_solo_classifier_ranks_and_is_calibrated(spark, medium_dir):
    scored_pdf = to_pandas(predictions.solo_trip_classifier(spark, medium_dir))
    holdout_pdf = run_sql(
        "SELECT 1 FROM trips WHERE pickup_date BETWEEN '2023-11-01' AND '2023-12-31'",
        medium_dir,
    )
    assert (
        len(scored_pdf) == len(holdout_pdf)
        and scored_pdf.solo_probability.between(0, 1).all()
    )
    labeled_pdf = scored_pdf.dropna(subset="is_solo")
    is_solo = labeled_pdf.is_solo.astype(bool)
    auc = (
        labeled_pdf.solo_probability.rank()[is_solo].mean() - (is_solo.sum() + 1) / 2
    ) / (~is_solo).sum()
    assert auc >= 0.65
    assert labeled_pdf.solo_probability.mean() == pytest.approx(
        is_solo.mean(), abs=0.03
    )


def test_models_handle_empty_training_set_without_label_leakage(spark):
    test_df = trips(
        spark,
        [
            make_trip(seconds=60 * n, passenger_count=float(n), pu_location_id=None)
            for n in (1, 5)
        ],
    )
    empty_df = trips(spark, [])
    predicted_df = duration.predict_durations(
        duration.fit_duration_model(empty_df), test_df
    )
    first, second = collect_values(predicted_df, "predicted_seconds")
    assert 60 < first == second < 3600
    probabilities = collect_values(
        solo.predict_solo(solo.fit_solo_model(empty_df), test_df), "solo_probability"
    )
    assert probabilities == pytest.approx([0.5, 0.5])


def test_duration_model_fit_is_independent_of_partitioning(spark, small_dir):
    df = load_trips(spark, small_dir)
    models = (
        duration.fit_duration_model(train_df) for train_df in (df, df.repartition(3))
    )
    first, second = (model.stages[-1].coefficients for model in models)
    assert first == second


def test_solo_share_imputes_missing_labels_from_pickup_zone(spark):
    labeled_trips = [make_trip(pu_location_id=1, passenger_count=1.0)] * 400 + [
        make_trip(pu_location_id=2, passenger_count=3.0)
    ] * 400
    df = trips(
        spark,
        labeled_trips
        + [make_trip(pu_location_id=1, passenger_count=count) for count in (None, 0.0)]
        * 100,
    )
    ((_, *metrics),) = solo.imputed_solo_share(solo.fit_solo_model(df), df).collect()
    assert metrics == [
        1000,
        400,
        200,
        40.0,
        pytest.approx(60, abs=1),
        pytest.approx(0, abs=0.5),
    ]


def test_imputed_solo_share_is_within_margin_when_passenger_counts_are_masked(
    spark, medium_dir
):
    labeled_df = load_trips(spark, medium_dir).where(solo.is_solo().isNotNull())
    true_solo_pct = dict(
        labeled_df.groupBy("taxi_type")
        .agg(100 * F.avg(solo.is_solo().cast("int")))
        .collect()
    )
    is_masked = "pmod(xxhash64(pickup_ts), 10) < if(hour(pickup_ts) >= 18, 6, 1)"
    masked_df = labeled_df.withColumn(
        "passenger_count", F.expr(f"if({is_masked}, NULL, passenger_count)")
    )
    for row in solo.imputed_solo_share(
        solo.fit_solo_model(masked_df), masked_df
    ).collect():
        assert (
            abs(row.imputed_pct - true_solo_pct[row.taxi_type]) <= row.margin_pct <= 1
        )
        assert row.recorded_pct < true_solo_pct[row.taxi_type] - 10


@pytest.fixture(
    scope="module", params=[365, 1], ids=["hot cell all year", "flood in training only"]
)
def flooded_dir(spark, medium_dir, tmp_path_factory, request) -> str:
    """Skew the medium dataset with 50% more trips: slow, multi-passenger, one route and hour, over `param` days."""
    data_dir = str(tmp_path_factory.mktemp("flooded"))
    ((zone,),) = run_sql("SELECT mode(pu_location_id) FROM trips", medium_dir).values
    pickup_times = (
        datetime(2023, 1, 1, 8) + timedelta(days=(100 + n % request.param) % 365)
        for n in range(23_000)
    )
    skew_df = make_raw_df(
        spark,
        (
            raw_row(ts, 2400, pulocationid=int(zone), passenger_count=4.0)
            for ts in pickup_times
        ),
    )
    read_table(spark, medium_dir, "yellow_trips").union(skew_df).write.parquet(
        table_path(data_dir, "yellow_trips")
    )
    read_table(spark, medium_dir, "green_trips").write.parquet(
        table_path(data_dir, "green_trips")
    )
    return data_dir


def test_models_meet_accuracy_thresholds_on_skewed_data(spark, flooded_dir):
    test_predicted_durations_halve_the_error_of_the_mean(spark, flooded_dir)
    test_the_solo_classifier_ranks_and_is_calibrated(spark, flooded_dir)
    test_the_forecast_beats_a_flat_rate(spark, flooded_dir)


def test_the_forecast_beats_a_flat_rate(spark, medium_dir):
    counts = run_sql(
        f"""SELECT pu_location_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n
        FROM trips WHERE pu_location_id IS NOT NULL AND {YEAR_2023_FILTER} GROUP BY ALL""",
        medium_dir,
    )
    mean_rates = (
        counts[counts.hour_start < "2023-12-01"].groupby("pu_location_id").n.sum()
        / 8016
    )
    forecast_pdf = to_pandas(predictions.zone_demand_forecast(spark, medium_dir)).merge(
        counts, how="left"
    )
    assert forecast_pdf.groupby(
        "pu_location_id"
    ).hour_start.nunique().to_dict() == dict.fromkeys(mean_rates.index, 744)
    assert len(forecast_pdf) == 744 * len(mean_rates)
    assert (forecast_pdf.actual_trips == forecast_pdf.n.fillna(0)).all() and (
        forecast_pdf.forecast_trips >= 0
    ).all()
    forecast_error, baseline_error = (
        np.linalg.norm(forecast_pdf.actual_trips - predicted)
        for predicted in (
            forecast_pdf.forecast_trips,
            forecast_pdf.pu_location_id.map(mean_rates),
        )
    )
    assert forecast_error < baseline_error


def test_forecast_follows_weekly_seasonality_regardless_of_actuals(spark):
    monday_trips = [make_trip(datetime(2023, 1, day, 8)) for day in (2, 9)] * 3
    hourly_df = forecast.hourly_pickups(
        trips(spark, [*monday_trips, make_trip(datetime(2023, 1, 17, 9))])
    )
    rates_df = forecast.fit_weekly_rates(hourly_df, date(2023, 1, 1), date(2023, 1, 14))
    forecast_df = forecast.forecast_hours(
        rates_df, hourly_df, date(2023, 1, 15), date(2023, 1, 21)
    )
    assert collect_rows(forecast_df.where("actual_trips + forecast_trips > 0")) == [
        (1, datetime(2023, 1, 16, 8), 0, 3.0),
        (1, datetime(2023, 1, 17, 9), 1, 0.0),
    ]


def test_weekly_rates_are_robust_to_single_outlier(spark):
    monday_counts = [
        (1, date(2023, 1, 2) + timedelta(weeks=week), 8, 10**6 if week == 4 else 20)
        for week in range(20)
    ]
    hourly_df = make_df(
        spark,
        monday_counts,
        "pu_location_id bigint, day date, hour int, trip_count bigint",
    )
    rates_df = forecast.fit_weekly_rates(hourly_df, date(2023, 1, 1), date(2023, 5, 20))
    assert max(collect_values(rates_df, "rate")) == pytest.approx(20, abs=2)


def test_zone_clusters_converge_and_explain_profile_variance(spark, medium_dir):
    pickups_pdf = run_sql(
        "SELECT pu_location_id, hour(pickup_ts) h FROM trips WHERE pu_location_id IS NOT NULL",
        medium_dir,
    )
    counts = pd.crosstab(pickups_pdf.pu_location_id, pickups_pdf.h).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters_pdf = (
        to_pandas(predictions.zone_demand_clusters(spark, medium_dir))
        .set_index("pu_location_id")
        .sort_index()
    )
    assert clusters_pdf.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert [
        cluster_id == members.index.min()
        for cluster_id, members in clusters_pdf.groupby("cluster_id")
    ] == [True] * 4

    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    np.testing.assert_allclose(clusters_pdf.centre_distance, min_distances, atol=1e-9)
    assert (clusters_pdf.centre_distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    hour_by_zone = {3: 0, 4: 0, 8: 5}
    df = trips(
        spark,
        [
            make_trip(seconds_after(3600 * hour), pu_location_id=zone)
            for zone, hour in hour_by_zone.items()
        ],
    )
    clusters_df = clusters.cluster_profiles(
        clusters.demand_profiles(df, min_trips=1), restarts=1
    )
    assert collect_rows(clusters_df) == [(3, 1, 3, 0.0), (4, 1, 3, 0.0), (8, 1, 8, 0.0)]
    identical_profiles_df = clusters.demand_profiles(
        df.where("pu_location_id < 8"), min_trips=1
    )
    assert collect_rows(clusters.cluster_profiles(identical_profiles_df)) == [
        (3, 1, 3, 0.0),
        (4, 1, 3, 0.0),
    ]


def test_injected_anomalies_score_high_with_expected_reason(spark, medium_dir):
    (pickup, dropoff, miles, seconds, fare), *_ = run_sql(
        """SELECT pu_location_id, do_location_id, median(trip_distance), median(seconds)::INT, median(fare_amount)
        FROM routed GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2""",
        medium_dir,
    ).itertuples(index=False)
    base_fields = {
        "pu_location_id": pickup,
        "do_location_id": dropoff,
        "trip_distance": miles,
        "fare_amount": fare,
    }
    # Synthetic trips on the busiest route, tagged with sentinel passenger counts that no real trip has.
    injected_trips = [
        make_trip(seconds=seconds, passenger_count=100.0, **base_fields),
        make_trip(
            seconds=seconds,
            passenger_count=101.0,
            **base_fields | {"fare_amount": fare * 30},
        ),
        make_trip(seconds=seconds * 100, passenger_count=102.0, **base_fields),
        make_trip(
            seconds=seconds,
            passenger_count=103.0,
            **base_fields | {"trip_distance": miles * 5000},
        ),
    ]
    df = load_trips(spark, medium_dir).unionByName(
        trips(spark, injected_trips), allowMissingColumns=True
    )
    scored_df = anomaly_scores.score_trips(anomaly_scores.fit_trip_baseline(df), df)
    scored_pdf = to_pandas(
        scored_df.select("passenger_count", "anomaly_score", "main_reason")
    )
    assert len(scored_pdf) == df.count() and np.isfinite(scored_pdf.anomaly_score).all()
    scored_pdf["rank"] = scored_pdf.anomaly_score.rank(pct=True)
    normal_trip, *anomalies = (
        scored_pdf[scored_pdf.passenger_count >= 100]
        .sort_values("passenger_count")
        .itertuples()
    )
    assert normal_trip.rank < 0.5
    assert [(anomaly.main_reason, anomaly.rank > 0.98) for anomaly in anomalies] == [
        ("fare", True),
        ("duration", True),
        ("distance", True),
    ]
