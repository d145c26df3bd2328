"""Machine learning queries over trips. Predictive models are trained on earlier months and scored on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import ROUTE_COLUMNS, TRIP_COLUMNS
from flagfall.functions.rules import duration_seconds
from flagfall.models import anomaly_scores, clusters, duration, forecast, solo, tariff
from flagfall.models.features import filter_plausible_trips
from flagfall.operators.filters import filter_pickup_days
from flagfall.plans.inputs import load_trips
from flagfall.sources.workspace import materialize

JANUARY_TO_OCTOBER = (date(2023, 1, 1), date(2023, 10, 31))
JANUARY_TO_NOVEMBER = (date(2023, 1, 1), date(2023, 11, 30))
NOVEMBER_AND_DECEMBER = (date(2023, 11, 1), date(2023, 12, 31))
DECEMBER = (date(2023, 12, 1), date(2023, 12, 31))


def _train_test_split(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    return filter_pickup_days(trips, *JANUARY_TO_OCTOBER), filter_pickup_days(
        trips, *NOVEMBER_AND_DECEMBER
    )


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of each fleet's effective tariff: base fare, price per mile and price per minute."""
    return tariff.fare_regression(load_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip duration model on January to October 2023, and predict durations for November and December."""
    train_df, test_df = _train_test_split(load_trips(spark, data_dir))
    scoring_df = filter_plausible_trips(test_df).select(
        "taxi_type",
        "pickup_ts",
        *ROUTE_COLUMNS,
        "trip_distance",
        duration_seconds().alias("duration_seconds")
    )
    return duration.predict_durations(duration.fit_duration_model(train_df), scoring_df)


def solo_trip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a solo trip classifier on January to October 2023, and predict probabilities for November and December."""
    train_df, test_df = _train_test_split(load_trips(spark, data_dir))
    scoring_df = test_df.select(
        "taxi_type", "pickup_ts", *ROUTE_COLUMNS, solo.is_solo().alias("is_solo")
    )
    return solo.predict_solo(solo.fit_solo_model(train_df), scoring_df)


def imputed_solo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's solo trip share, using imputation for trips with no recorded passenger count."""
    trips = load_trips(spark, data_dir)
    return solo.imputed_solo_share(solo.fit_solo_model(trips), trips)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every zone's hourly pickups for December 2023 from the earlier months of the year."""
    hourly_df = materialize(forecast.hourly_pickups(load_trips(spark, data_dir)))
    return forecast.forecast_hours(
        forecast.fit_weekly_rates(hourly_df, *JANUARY_TO_NOVEMBER), hourly_df, *DECEMBER
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day demand profile."""
    return clusters.cluster_profiles(
        clusters.demand_profiles(load_trips(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every valid trip from its distance, duration, fare, route and hour."""
    trips = load_trips(spark, data_dir).select(*TRIP_COLUMNS)
    return anomaly_scores.score_trips(anomaly_scores.fit_trip_baseline(trips), trips)
