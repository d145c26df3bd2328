import math
from datetime import date, datetime

import pyarrow.compute as pc
import pytest

from flagfall.fleets import GREEN, TRIP_COLUMNS, TRIP_TYPES, YELLOW
from flagfall.operators import cleaning, filters
from flagfall.operators.zones import enrich_trips, normalize_zones
from flagfall.plans import cleaning as cleaning_plans
from flagfall.plans import quality as quality_plans
from flagfall.sources.tables import read_table_as_stored
from tests.builders import (
    NOON,
    seconds_after,
    make_df,
    raw_row,
    make_raw_df,
    collect_rows,
    make_trip,
    trips,
    collect_values,
    zones,
)
from tests.sql_oracle import run_sql


def test_infers_fleet_from_timestamp_columns_and_preserves_extra_columns(spark):
    raw_df = make_raw_df(
        spark, [raw_row(fleet=GREEN, taxi_type="yellow_taxi", ehail_fee=1.5)], GREEN
    )
    cleaned_df = cleaning.clean_trips(raw_df)
    assert collect_rows(cleaned_df, "taxi_type", "source_taxi_type", "ehail_fee") == [
        ("green_taxi", "yellow_taxi", 1.5)
    ]


def test_rejects_table_without_matching_timestamp_columns(spark):
    with pytest.raises(ValueError, match="Not a trip table"):
        cleaning.clean_trips(
            make_df(
                spark, [], "tpep_pickup_datetime string, lpep_dropoff_datetime string"
            )
        )


def test_normalizes_source_column_case_and_types(spark):
    schema = """
        TPEP_Pickup_Datetime timestamp_ntz, tpep_dropoff_datetime string, PULocationID string,
        Trip_Distance int, fare_amount string, `odd.name` string
    """
    raw_df = make_df(
        spark,
        [
            (seconds_after(0.5), str(NOON), "7", 2, fare, "kept")
            for fare in ("9.5", "n/a")
        ],
        schema,
    )
    cleaned_df = cleaning.clean_trips(raw_df)
    assert dict(cleaned_df.select(*TRIP_COLUMNS).dtypes) == TRIP_TYPES
    assert collect_rows(cleaned_df, *TRIP_COLUMNS) == [
        ("yellow_taxi", NOON, NOON, 7, None, None, 2.0, 9.5)
    ]
    assert collect_values(cleaned_df, "`odd.name`") == ["kept"]


@pytest.mark.parametrize(
    ("truncate", "kept"), [(False, [0.0, 3.0]), (True, [-0.5, 0.0, 3.0])]
)
def test_fares_must_be_finite_and_non_negative(spark, truncate, kept):
    raw_df = make_raw_df(
        spark,
        [
            raw_row(fare_amount=fare)
            for fare in (None, math.nan, math.inf, -1.0, -0.5, 0.0, 3.0)
        ],
    )
    assert (
        collect_values(cleaning.clean_trips(raw_df, truncate=truncate), "fare_amount")
        == kept
    )


def test_cleaning_keeps_duplicates_negative_durations_and_null_optional_fields(spark):
    rows = [
        raw_row(),
        raw_row(),
        raw_row(seconds=-5),
        raw_row(passenger_count=None, pulocationid=None),
    ]
    assert cleaning.clean_trips(make_raw_df(spark, rows)).count() == 4


def test_validates_timestamp_strings_without_converting_them(spark):
    raw_df = make_raw_df(spark, [raw_row("junk"), raw_row("2023-1-1 1:0:0")])
    valid_df = cleaning.filter_valid_timestamps(raw_df, ["tpep_pickup_datetime"])
    assert collect_values(valid_df, "tpep_pickup_datetime") == ["2023-1-1 1:0:0"]


def test_cast_all_to_string_round_trips(spark, awkward_dir):
    source_df = read_table_as_stored(spark, awkward_dir, "yellow_trips")
    string_df = cleaning_plans.cast_all_to_string(spark, awkward_dir)
    assert string_df.dtypes == [(name, "string") for name in source_df.columns]
    restored_df = string_df.selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in source_df.dtypes
        )
    )
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, source_df.collect())
    )
    assert collect_rows(cleaning.cast_all_to_string(string_df)) == collect_rows(
        string_df
    )
    assert "2023-03-04 12:00:00.5" in collect_values(string_df, "delivered_at")


def test_zone_join_keeps_trips_with_unmatched_or_null_keys(spark):
    enriched_df = enrich_trips(
        trips(spark, [make_trip(pu_location_id=key) for key in (1, 9, None)]),
        zones(spark, {1: "Unknown", 2: "East"}),
    )
    assert collect_rows(enriched_df, "pickup_borough", "dropoff_borough") == [
        ("Unknown", "East"),
        *[(None, "East")] * 2,
    ]


def test_duplicate_lookup_key_duplicates_matching_trips(spark):
    lookup_df = zones(spark, {1: "East"}).union(zones(spark, {1: "West"}))
    assert collect_values(
        enrich_trips(trips(spark, [make_trip()]), lookup_df), "pickup_borough"
    ) == ["East", "West"]


def test_rejects_lookup_missing_required_columns(spark):
    with pytest.raises(ValueError, match="zone_name"):
        normalize_zones(
            make_df(spark, [], "LocationID int, Borough string, service_zone string")
        )


def test_expensive_short_thresholds_are_exclusive_and_dates_inclusive(spark):
    first = datetime(2023, 1, 1)
    last = datetime(2023, 1, 7, 23, 59, 59)
    timestamps = (seconds_after(-1, first), first, last, seconds_after(1, last))
    rows = [
        make_trip(timestamp, fare_amount=50.01, trip_distance=0.0)
        for timestamp in timestamps
    ]
    rows += [
        make_trip(first, fare_amount=50.0, trip_distance=0.5),
        make_trip(first, fare_amount=60.0, trip_distance=1.0),
    ]
    filtered_df = filters.filter_expensive_short(
        trips(spark, rows), first.date(), last.date()
    )
    assert collect_values(filtered_df, "pickup_ts") == [first, last]


@pytest.mark.parametrize(
    ("first", "expected"),
    [(date(2023, 1, 1), 3), (date(2022, 12, 31), 4), (date(2023, 12, 1), 0)],
)
def test_date_filter_matches_padded_and_unpadded_months(spark, first, expected):
    timestamps = [
        "2022-12-31 1:0:0",
        "2023-1-5 1:0:0",
        "2023-01-05 01:00:00",
        "2023-10-1T1:0:0",
        "2023-11-01 01:00:00",
    ]
    cleaned_df = cleaning.clean_trips(make_raw_df(spark, map(raw_row, timestamps)))
    assert (
        filters.filter_pickup_days(cleaned_df, first, date(2023, 10, 31)).count()
        == expected
    )


def test_udf_filters_receive_nulls_and_drop_rows_with_null_results(spark):
    passenger_counts = [None, math.nan, 1.0, 2.0]
    trips_df = trips(
        spark,
        [
            make_trip(pu_location_id=key, passenger_count=count)
            for key, count in enumerate(passenger_counts)
        ],
    )

    def get_matching_ids(filter_fn, predicate) -> list[int]:
        return collect_values(
            filter_fn(trips_df, predicate, ["passenger_count"]), "pu_location_id"
        )

    assert get_matching_ids(filters.filter_with_udf, lambda count: count is None) == [0]
    assert get_matching_ids(
        filters.filter_with_udf, lambda count: True if count == 2 else None
    ) == [3]
    assert get_matching_ids(
        filters.filter_with_batch_rule, lambda counts: pc.is_nan(counts)
    ) == [1]


def test_table_profiles(spark, small_dir):
    row_counts = dict(
        run_sql("SELECT taxi_type, count(*) FROM trips GROUP BY 1", small_dir).values
    )
    zone_columns = [
        f"{end}_{name}"
        for end in ("pickup", "dropoff")
        for name in ("borough", "zone", "service_zone")
    ]
    expected = []
    for fleet in (GREEN, YELLOW):
        columns = (
            read_table_as_stored(spark, small_dir, fleet.table).columns + zone_columns
        )
        shape = (row_counts[fleet.taxi_type], len(columns))
        expected += [
            (fleet.taxi_type, position, name, *shape)
            for position, name in enumerate(columns, 1)
        ]
    assert (
        collect_rows(
            quality_plans.enriched_table_profile(spark, small_dir).drop("data_type")
        )
        == expected
    )
    combined_profile = collect_rows(quality_plans.table_profile(spark, small_dir))
    assert combined_profile[1] == (
        2,
        "pickup_ts",
        "timestamp_ntz",
        sum(row_counts.values()),
        14,
    )
