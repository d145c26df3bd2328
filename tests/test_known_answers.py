"""Known-answer tests using 2023 New York taxi trip results and small hand-computed cases."""

from datetime import date, datetime

import pytest

from flagfall.functions.fences import QUARTILE_FENCES
from flagfall.operators import (
    anomalies,
    boroughs,
    fares,
    inspection,
    passengers,
    quantiles,
    volumes,
)
from tests.builders import make_df, collect_rows, make_trip, trips, collect_values

DAILY_SCHEMA = "pickup_date date, trip_count bigint"
BOROUGH_SCHEMA = "taxi_type string, trip_end string, borough string, trip_count bigint"

# Daily yellow taxi trip counts for 1 to 30 June 2023.
JUNE_COUNTS = """
    122151 117852 116954  99330 102484 120140 122796 118686 114179 111601
     96177 106265 116749 121704 126816 110323 105105  91349  85579 107277
    115339 120531 113509 108193  93648  99080 108548 105063 104311  94250
"""

# Yellow taxi pickup counts per borough.
YELLOW_PICKUPS = {
    "Bronx": 34636,
    "Brooklyn": 153844,
    "EWR": 3022,
    "Manhattan": 19596373,
    "Queens": 2156255,
    "Staten Island": 2033,
    "Unknown": 251027,
}


@pytest.fixture
def june(spark):
    return make_df(
        spark,
        [(date(2023, 6, day), int(n)) for day, n in enumerate(JUNE_COUNTS.split(), 1)],
        DAILY_SCHEMA,
    )


def rank_boroughs(spark, counts: dict, k: int) -> list[str | None]:
    counts_df = make_df(
        spark,
        [("yellow_taxi", "pickup", *count) for count in counts.items()],
        BOROUGH_SCHEMA,
    )
    return [
        borough
        for _, borough in collect_rows(
            boroughs.top_boroughs(counts_df, k), "rank", "borough"
        )
    ]


def test_june_fences(june):
    assert collect_rows(quantiles.quantile_fences(june, "trip_count")) == [
        (30, 106265, 113509, 95399.0, 124375.0)
    ]


def test_june_anomalies(june):
    anomalies_df = anomalies.daily_anomalies(june).filter("anomaly != 'Normal'")
    labels = {
        day.day: label
        for day, label in collect_rows(anomalies_df, "pickup_date", "anomaly")
    }
    assert labels == {15: "High", 18: "Low", 19: "Low", 25: "Low", 30: "Low"}
    assert set(
        collect_values(anomalies.daily_anomalies(june, rule=QUARTILE_FENCES), "anomaly")
    ) == {"Normal"}


def test_count_equal_to_outlier_fence_is_normal(spark):
    constant_df = make_df(
        spark, [(date(2023, 6, day), 7) for day in range(1, 6)], DAILY_SCHEMA
    )
    assert (
        collect_values(anomalies.daily_anomalies(constant_df), "anomaly")
        == ["Normal"] * 5
    )


def test_streaks_cross_months_and_end_at_a_missing_day(spark):
    labels = {
        "05-30": "Low",
        "05-31": "High",
        "06-01": "High",
        "06-03": "High",
        "06-04": "Normal",
        "06-05": "Normal",
    }
    rows = [
        (date.fromisoformat(f"2023-{day}"), 5, label, 1)
        for day, label in labels.items()
    ]
    labelled_df = make_df(spark, rows, f"{DAILY_SCHEMA}, anomaly string, zone int")
    streaks_df = anomalies.anomaly_streaks(labelled_df, ["zone"])
    assert collect_rows(streaks_df) == [
        (1, date(2023, 5, 31), date(2023, 6, 1), 2, "High", 10)
    ]


def test_top_five_boroughs(spark):
    assert rank_boroughs(spark, YELLOW_PICKUPS, 5) == [
        "Manhattan",
        "Queens",
        "Unknown",
        "Brooklyn",
        "Bronx",
    ]


def test_top_boroughs_breaks_ties_by_code_point_with_nulls_last(spark):
    assert rank_boroughs(spark, {None: 1, "É": 1, "a": 1, "Z": 1}, 4) == [
        "Z",
        "a",
        "É",
        None,
    ]


def test_peak_month_aggregates_across_years_and_breaks_ties_by_earliest_month(spark):
    months = [(2022, 3), (2023, 3), (2023, 5), (2023, 5), (2023, 1)]
    trips_df = trips(
        spark, [make_trip(datetime(year, month, 1)) for year, month in months]
    )
    assert collect_rows(volumes.peak_month(trips_df)) == [
        ("yellow_taxi", 3, "March", 2)
    ]


def test_avg_fare_per_mile_is_mean_of_ratios(spark):
    rates_df = fares.fare_per_mile(
        trips(spark, [make_trip(trip_distance=miles) for miles in (0.0, 1.0, 4.0)])
    )
    assert collect_rows(fares.fare_per_mile_with_avg(rates_df)) == [
        (2.5, 6.25),
        (10.0, 6.25),
    ]


def test_truncation_excludes_trips_under_one_mile(spark):
    trips_df = trips(spark, [make_trip(trip_distance=miles) for miles in (0.5, 1.0)])
    assert collect_values(
        fares.fare_per_mile(trips_df, truncate=True), "fare_per_mile"
    ) == [10.0]


@pytest.mark.parametrize(
    ("counts", "percent"), [([1.0, 2.0, 0.0, None], 25.0), ([1.0] + [2.0] * 799, 0.13)]
)
def test_solo_share_counts_all_trips_and_rounds_half_up(spark, counts, percent):
    trips_df = trips(spark, [make_trip(passenger_count=count) for count in counts])
    assert collect_rows(passengers.solo_trip_share(trips_df)) == [
        ("yellow_taxi", 1, len(counts), percent)
    ]


def test_global_aggregates_are_null_for_empty_input(spark):
    rates_df = fares.fare_per_mile(trips(spark, []))
    assert collect_rows(fares.avg_fare_per_mile(rates_df)) == [(None,)]
    assert collect_rows(quantiles.quantile_fences(rates_df, "fare_per_mile")) == [
        (0, None, None, None, None)
    ]


def test_trip_count_column_is_used_as_weight_only_when_specified(spark):
    rates_df = fares.fare_per_mile(
        trips(spark, [make_trip(), make_trip(passenger_count=2.0)])
    ).selectExpr("*", "7 AS trip_count")
    assert set(collect_values(inspection.table_profile(rates_df), "n_rows")) == {2}
    assert collect_values(passengers.solo_trip_share(rates_df), "total_trips") == [2]
    assert fares.fare_per_mile_with_avg(rates_df).count() == 2
    assert collect_values(volumes.daily_counts(rates_df), "trip_count") == [2]
    assert collect_values(
        volumes.daily_counts(rates_df, weight="trip_count"), "trip_count"
    ) == [14]
