import os
from datetime import date, datetime

import pytest

from flagfall.jobs.corrections import CorrectableTrips
from flagfall.jobs.daily_zone_counts import DailyZoneCounts
from flagfall.jobs.file_loader import FileLoader
from flagfall.jobs.monthly_trips import MonthlyTrips
from flagfall.jobs.quarantine import split_records
from flagfall.operators.cleaning import normalize_fleet
from flagfall.operators.zones import enrich_trips
from flagfall.plans import storage
from flagfall.plans.catalog import get_reference_sql
from flagfall.sources.batch_table import BatchTable
from flagfall.sources.day_table import DayTable
from flagfall.sources.files import Location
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
    zones,
)
from tests.sql_oracle import assert_matches_sql
from tests.stops import stopped_before


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, os.path.relpath(tmp_path / "année 2023"), ["kind"])

    def make_batch(*rows):
        return make_df(spark, rows, "kind string, x int")

    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(8, make_batch())
    assert collect_rows(table.read()) == []
    table.append(9, make_batch(("a/b", 1), ("07", 2)))
    table.append(9, make_batch(("a/b", 1)))
    with stopped_before("_commits/10"):
        table.replace(10, make_batch(("07", 3)), [("07",)])
    assert collect_rows(table.read()) == [("07", 2), ("a/b", 1)]
    table.replace(10, make_batch(("07", 4)), [("07",)])
    assert collect_rows(table.read()) == [("07", 4), ("a/b", 1)]
    assert collect_rows(table.read([("a/b",)])) == [("a/b", 1)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.append(12, make_batch())


def test_batches_from_another_writer_are_visible_without_relisting_commits(
    spark, tmp_path, monkeypatch
):
    table, other_writer = (BatchTable(spark, str(tmp_path)) for _ in range(2))
    table.append(1, spark.range(1))
    assert table.last_batch() == other_writer.last_batch() == 1
    real_glob, listed_uris = Location.glob, []
    monkeypatch.setattr(
        Location,
        "glob",
        lambda self, pattern: listed_uris.append(self.uri) or real_glob(self, pattern),
    )
    for batch_id in (2, 3):
        other_writer.append(batch_id, spark.range(1))
    assert table.read().count() == 3
    assert not any(uri.endswith("_commits") for uri in listed_uris)


def test_skewed_month_and_day_partitions_are_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "TIMESTAMP_NTZ '2023-03-01' AS pickup_ts", "3 AS month"
    )
    by_month = BatchTable(spark, f"{tmp_path}/months", ["month"])
    by_day = DayTable(
        spark, f"{tmp_path}/days", "id bigint, pickup_ts timestamp_ntz, month int"
    )
    by_month.append(1, df)
    by_day.add(df)
    for stored_df in (by_month.read(), by_day.read()):
        assert stored_df.count() == 4000 and len(stored_df.inputFiles()) >= 3


def test_every_row_is_accepted_or_quarantined(spark, tmp_path):
    rows = [
        raw_row(),
        raw_row("", fare_amount=-1.0, tip_amount=2.5),
        raw_row(trip_distance=None, tip_amount=0.0),
    ]
    split = split_records(
        normalize_fleet(make_raw_df(spark, rows)), f"{tmp_path}/split"
    )
    assert split.accepted.count() == 1
    assert collect_rows(split.quarantined, "reason", "pickup_text", "tip_amount") == [
        ("bad_distance", "2023-03-01 12:00:00", 0.0),
        ("bad_pickup_time", "", 2.5),
    ]


def test_month_partition_is_read_and_overwritten_independently(spark, tmp_path):
    def make_enriched_df(*rows):
        return enrich_trips(trips(spark, rows), zones(spark, {1: "East"}))

    april = datetime(2023, 4, 1)
    table = MonthlyTrips(spark, str(tmp_path))
    table.write(
        make_enriched_df(
            make_trip(), make_trip(taxi_type="green_taxi"), make_trip(april)
        )
    )
    (april_file,) = table.read_month(2023, 4).inputFiles()
    assert "/taxi_type=yellow_taxi/year=2023/month=4/" in april_file

    table.rewrite_month(
        make_enriched_df(
            make_trip(fare_amount=11.0), make_trip(april, fare_amount=99.0)
        ),
        2023,
        3,
    )
    stored_rows = collect_rows(table.read(), "taxi_type", "month", "fare_amount")
    assert stored_rows == [("yellow_taxi", 3, 11.0), ("yellow_taxi", 4, 10.0)]
    assert table.read_month(2023, 4).inputFiles() == [april_file]


def test_files_load_exactly_once_after_crash_before_ledger_commit(spark, tmp_path):
    def make_records(*file_names):
        rows = [raw_row(source_file=name) for name in file_names] + [
            raw_row("no time", source_file="bad")
        ]
        return normalize_fleet(make_raw_df(spark, rows))

    loader = FileLoader(spark, str(tmp_path))
    assert loader.load(make_records("a", "a")) == 2
    with stopped_before("ledger/_commits/2"):
        loader.load(make_records("a", "a", "A"))
    assert collect_values(loader.trips(), "source_file") == ["a", "a"]

    restarted_loader = FileLoader(spark, str(tmp_path))
    assert [
        restarted_loader.load(make_records("a", "a", "A", "c")) for _ in range(2)
    ] == [2, 0]
    assert collect_values(restarted_loader.trips(), "source_file") == [
        "A",
        "a",
        "a",
        "c",
    ]
    ledger_rows = collect_rows(
        restarted_loader.ledger(), "source_file", "loaded_in_run", "rows_read"
    )
    assert ledger_rows == [("A", 2, 1), ("a", 1, 2), ("bad", 1, 1), ("c", 2, 1)]


def test_late_trips_are_upserted_into_daily_counts_idempotently(spark, tmp_path):
    def make_delivery(file_name, *rows):
        return trips(spark, rows).selectExpr("*", f"'{file_name}' AS source_file")

    table = DailyZoneCounts(spark, str(tmp_path))
    table.merge(
        1,
        make_delivery(
            "first", make_trip(pu_location_id=None), make_trip(datetime(2023, 1, 1))
        ),
    )
    january_files = [
        path for path in table.read().inputFiles() if "month=2023-01-01" in path
    ]
    late_df = make_delivery("late", make_trip(pu_location_id=None), make_trip())
    with stopped_before("_commits/2"):
        table.merge(2, late_df)
    table.merge(2, late_df)
    table.merge(2, late_df)
    assert collect_rows(table.read().drop("taxi_type")) == [
        (date(2023, 1, 1), 1, 1, 10.0, 1),
        (date(2023, 3, 1), 1, 1, 10.0, 2),
        (date(2023, 3, 1), None, 2, 20.0, 2),
    ]
    assert january_files and set(january_files) < set(table.read().inputFiles())


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1)])
def test_latest_file_version_is_kept_regardless_of_arrival_order(
    spark, tmp_path, order
):
    def make_version(version):
        return make_raw_df(
            spark,
            [raw_row(fare_amount=float(version), delivered_at=seconds_after(version))]
            * version,
        )

    table = CorrectableTrips(spark, str(tmp_path))
    table.store(make_raw_df(spark, [raw_row(), raw_row(source_file="b.csv")]))
    with stopped_before("resent/_commits/1"):
        table.apply(make_version(2))
    assert collect_values(table.read(), "fare_amount") == [10.0, 10.0]
    for version in order:
        table.apply(make_version(version))
    corrected_rows = collect_rows(table.read(), "source_file", "fare_amount", "resent")
    assert corrected_rows == [
        ("a.csv", 2.0, True),
        ("a.csv", 2.0, True),
        ("b.csv", 10.0, False),
    ]


@pytest.mark.parametrize(
    "query", [storage.upsert_daily_zone_counts, storage.apply_resent_files]
)
def test_incremental_load_applies_new_deliveries_exactly_once(
    spark, small_dir, tmp_path, query
):
    for name in ("yellow_trips", "green_trips", "yellow_resent_trips"):
        initial_df = read_table(spark, small_dir, name).filter(
            "delivered_at < '2023-06-15'"
        )
        initial_df.write.parquet(table_path(tmp_path, name))
    query(spark, str(tmp_path), f"{tmp_path}/table")
    for _ in range(2):
        assert_matches_sql(
            query(spark, small_dir, f"{tmp_path}/table"),
            get_reference_sql(query),
            small_dir,
        )
