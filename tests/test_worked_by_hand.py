"""Test the analyses on small trip datasets against manually calculated expected values."""

from datetime import date, datetime

import pytest

from flagfall.graph.zone_network import zone_triangles
from flagfall.jobs.corrections import compare_runs, publish_daily_borough_counts
from flagfall.operators import (
    anomalies,
    boroughs,
    drift,
    fares,
    quality,
    reversals,
    routes,
    timeline,
    volumes,
)
from flagfall.operators.cleaning import clean_trips, normalize_fleet
from tests.builders import (
    NOON,
    seconds_after,
    make_df,
    raw_row,
    make_raw_df,
    collect_rows,
    make_trip,
    trips,
    zones,
)

MIDNIGHT = datetime(2023, 3, 2)


@pytest.fixture
def lookup(spark):
    return zones(spark, {1: "East", 2: "West"})


def test_monthly_trend_uses_previous_calendar_month_and_resets_year_to_date(
    spark, lookup
):
    months = [(2022, 12)] * 2 + [(2023, 1)] * 3 + [(2023, 3)]
    trend_df = boroughs.monthly_borough_trend(
        trips(spark, [make_trip(datetime(*month, 9)) for month in months]), lookup
    )
    assert collect_rows(
        trend_df,
        "month_start",
        "trip_count",
        "previous_count",
        "change_pct",
        "year_to_date",
    ) == [
        (date(2022, 12, 1), 2, 0, None, 2),
        (date(2023, 1, 1), 3, 2, 50.0, 3),
        (date(2023, 3, 1), 1, 0, None, 4),
    ]


def test_daily_zone_series_fills_missing_dates(spark, lookup):
    trips_df = trips(
        spark,
        [make_trip(datetime(2023, 1, 1))] * 14 + [make_trip(datetime(2023, 1, 8))] * 7,
    )
    series_df = volumes.daily_zone_series(trips_df, lookup, 2023)
    assert series_df.count() == 2 * 365
    selected_days_df = series_df.filter(
        "location_id = 1 AND dayofyear(pickup_date) IN (1, 2, 7, 8, 15)"
    )
    assert [
        row[1:]
        for row in collect_rows(
            selected_days_df, "pickup_date", "trip_count", "mean_7d", "week_change"
        )
    ] == [
        (14, 14.0, None),
        (0, 7.0, None),
        (0, 2.0, None),
        (7, 1.0, -7),
        (0, 0.0, -7),
    ]


def test_zone_rollup_counts_distinct_days_per_level_and_separates_null_borough_from_subtotals(
    spark, lookup
):
    trips_df = trips(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(MIDNIGHT),
            make_trip(pu_location_id=None, fare_amount=1.0),
        ],
    )
    assert collect_rows(boroughs.zone_rollup(trips_df, lookup).drop("taxi_type")) == [
        ("borough", "East", None, 3, 30.0, 2),
        ("borough", None, None, 1, 1.0, 1),
        ("fleet", None, None, 4, 31.0, 2),
        ("total", None, None, 4, 31.0, 2),
        ("zone", "East", 1, 3, 30.0, 2),
        ("zone", None, None, 1, 1.0, 1),
    ]


def test_zone_triangles_counts_triangle_and_handles_leaf_node(spark):
    edges = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 4)]
    trips_df = trips(
        spark, [make_trip(pu_location_id=src, do_location_id=dst) for src, dst in edges]
    )
    assert collect_rows(zone_triangles(trips_df)) == [
        (1, 2, 1, 1.0),
        (2, 2, 1, 1.0),
        (3, 3, 1, 1 / 3),
        (4, 1, 0, None),
    ]


def test_fare_rate_density_uses_whole_dollar_buckets_and_caps_outliers(spark):
    trips_df = trips(
        spark,
        [
            make_trip(trip_distance=1.0, fare_amount=fare)
            for fare in (4.0, 4.99, 100.0, 7000.0)
        ],
    )
    density_df = fares.fare_rate_density(fares.fare_per_mile(trips_df))
    assert collect_rows(density_df, "bucket", "trip_count", "cumulative_share") == [
        (4, 2, 0.5),
        (100, 2, 1.0),
    ]


def test_compare_runs_returns_only_rows_with_different_counts(spark, lookup, tmp_path):
    unchanged_trip = make_trip(MIDNIGHT)
    old_run, new_run = (
        publish_daily_borough_counts(trips(spark, rows), lookup, str(tmp_path))
        for rows in (
            [unchanged_trip, make_trip(), make_trip(pu_location_id=2)],
            [unchanged_trip, make_trip(), make_trip(), make_trip(pu_location_id=None)],
        )
    )
    assert collect_rows(compare_runs(old_run, new_run).drop("pickup_date")) == [
        ("East", 1, 2, "changed"),
        ("West", 1, 0, "removed"),
        (None, 0, 1, "added"),
    ]


def test_delivery_audit_flags_only_valid_trips_as_suspect(spark):
    rows = [
        raw_row(delivered_at=seconds_after(72 * 3600)),
        raw_row(delivered_at=seconds_after(72 * 3600 + 1)),
        raw_row(datetime(2031, 1, 1), seconds=-1, delivered_at=NOON),
        raw_row(datetime(2009, 1, 1), fare_amount=-1.0, delivered_at=NOON),
    ]
    audit_df = quality.delivery_audit(normalize_fleet(make_raw_df(spark, rows)), 2023)
    assert collect_rows(audit_df) == [("yellow_taxi", "a.csv", 4, 1, 1, 1, 1, 1)]


def test_truncated_comparison_accepts_small_negative_fares_and_ignores_short_trips(
    spark,
):
    rows = [
        raw_row(trip_distance=0.5),
        raw_row(passenger_count=1.5),
        raw_row(fare_amount=-0.5, trip_distance=1.0),
    ]
    impact_df = quality.truncated_comparison_impact(
        normalize_fleet(make_raw_df(spark, rows)), 2023, 3
    )
    assert collect_rows(impact_df) == [
        ("green_taxi", "exact", 0, 0, 0, None),
        ("green_taxi", "truncated", 0, 0, 0, None),
        ("yellow_taxi", "exact", 2, 1, 2, 12.5),
        ("yellow_taxi", "truncated", 3, 3, 2, 2.25),
    ]


def test_each_reversal_cancels_one_charge(spark):
    rows = [
        raw_row(fare_amount=fare, pulocationid=None)
        for fare in (10.0, 10.0, 10.0, -10.0, 4.0, -4.0, -4.0, 0.0)
    ]
    revenue_df = reversals.net_fare_revenue(
        reversals.fare_entries(normalize_fleet(make_raw_df(spark, rows)))
    )
    assert collect_rows(revenue_df) == [
        ("yellow_taxi", NOON.date(), 4, 34.0, 2, 20.0, 1)
    ]


def test_totals_are_reconciled_with_itemized_charges_to_the_cent(spark):
    rows = [
        raw_row(tip_amount=0.1, extra=0.2, total_amount=total)
        for total in (10.3, 12.8, 10.29, None)
    ]
    reconciled_df = quality.charge_reconciliation(clean_trips(make_raw_df(spark, rows)))
    assert collect_rows(reconciled_df) == [
        ("yellow_taxi", 1, date(2023, 3, 1), 4, 1, 1, 1, 2.49)
    ]


def test_peak_window_spans_midnight_with_exclusive_end(spark):
    trips_df = trips(
        spark,
        [
            make_trip(seconds_after(offset, MIDNIGHT))
            for offset in (-9000, -600, 0, 2999, 3000)
        ],
    )
    assert collect_rows(timeline.peak_window_per_zone(trips_df)) == [
        (1, seconds_after(-600, MIDNIGHT), 3, 5)
    ]


def test_concurrent_trips_carry_over_midnight_with_exclusive_dropoff_time(spark):
    intervals = [(-60, 600), (10, 20), (30, 100), (40, 0)]
    trips_df = trips(
        spark,
        [
            make_trip(seconds_after(start, MIDNIGHT), duration)
            for start, duration in intervals
        ],
    )
    assert collect_rows(timeline.peak_concurrent_trips(trips_df).drop("taxi_type")) == [
        (date(2023, 3, 1), 1, seconds_after(-60, MIDNIGHT)),
        (date(2023, 3, 2), 2, seconds_after(10, MIDNIGHT)),
    ]


def test_turnaround_matches_pickup_to_latest_strictly_earlier_dropoff_within_one_hour(
    spark,
):
    dropoffs = [
        make_trip(
            seconds_after(end - 600, MIDNIGHT), pu_location_id=None, do_location_id=7
        )
        for end in (-100, 200)
    ]
    pickups = [
        make_trip(seconds_after(start, MIDNIGHT), pu_location_id=7, do_location_id=None)
        for start in (200, 300, 3801)
    ]
    assert collect_rows(
        timeline.zone_turnaround_times(trips(spark, dropoffs + pickups))
    ) == [
        (7, 0, 2, 2, 200.0),
        (7, 1, 1, 0, None),
    ]


def test_pooling_three_consecutive_solo_trips_saves_one_trip(spark):
    solo_trips = [
        make_trip(seconds_after(offset, MIDNIGHT))
        for offset in (-300, 0, 300, 601, 5000, 5000)
    ]
    solo_trips += [
        make_trip(seconds_after(9000), taxi_type=fleet)
        for fleet in ("yellow_taxi", "green_taxi")
    ]
    trips_df = trips(
        spark,
        [
            *solo_trips,
            make_trip(seconds_after(601, MIDNIGHT), passenger_count=2.0),
            make_trip(do_location_id=None),
        ],
    )
    assert collect_rows(timeline.solo_trip_pooling(trips_df)) == [
        (1, 2, 7, 5, 2, 2 / 7)
    ]


def test_traffic_delay_uses_fastest_decile_as_baseline(spark, lookup):
    trips_df = trips(
        spark, [make_trip(seconds=duration) for duration in (59, 180, 360, *[720] * 9)]
    )
    ((*keys_and_count, speed, delay_hours, delay_index),) = collect_rows(
        routes.traffic_delay_by_hour(trips_df, lookup)
    )
    assert keys_and_count == ["East", 4, 12, 11]
    assert (speed, delay_hours, delay_index) == pytest.approx(
        (22 / 1.95, 0.9, 7020 / 3960)
    )


def test_anomaly_shares_attributes_excess_trips_to_zones(spark):
    rows = [(date(2023, 6, day), zone, 5) for day in range(1, 6) for zone in (1, None)]
    rows += [(date(2023, 6, 6), 1, 25), (date(2023, 6, 6), 3, 5)]
    zone_counts_df = make_df(
        spark, rows, "pickup_date date, zone int, trip_count bigint"
    )
    assert collect_rows(
        anomalies.anomaly_shares(zone_counts_df, [], "zone").drop("pickup_date")
    ) == [
        (1, "High", 25, 5.0, 20.0, 1.0),
        (3, "High", 5, 0.0, 5.0, 0.25),
        (None, "High", 0, 5.0, -5.0, -0.25),
    ]


def test_monthly_drift_reports_first_value_with_max_cdf_gap_even_within_one_bucket(
    spark,
):
    fares_by_month = {
        1: [0.0, 2.0],
        2: [-0.0, 1.0, 3.0, 4.0],
        4: [9.0001, 9.0004],
        5: [9.0002, 9.0003] * 2,
    }
    rows = [
        make_trip(datetime(2023, month, 1), fare_amount=fare)
        for month, monthly_fares in fares_by_month.items()
        for fare in monthly_fares
    ]
    drift_df = drift.monthly_drift(trips(spark, rows), drift.trip_measures())
    assert collect_rows(
        drift_df.filter("measure IN ('fare_amount', 'trip_distance')").drop("taxi_type")
    ) == [
        ("fare_amount", date(2023, 2, 1), 4, 2, 0.5, 2.0),
        ("fare_amount", date(2023, 5, 1), 4, 2, 0.5, 9.0001),
        ("trip_distance", date(2023, 2, 1), 4, 2, 0.0, 2.0),
        ("trip_distance", date(2023, 5, 1), 4, 2, 0.0, 2.0),
    ]
