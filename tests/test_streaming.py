"""The job is restarted for every delivery, so each test also covers checkpoint recovery."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flagfall import cli
from flagfall.fleets import FLEETS, GREEN, YELLOW
from flagfall.sources.day_table import DayTable
from flagfall.sources.tables import SCHEMAS
from flagfall.streaming.dashboards import DailyAnomalies, SlidingFareRate, TopBoroughs
from flagfall.streaming.delivery_health import DeliveryHealth
from flagfall.streaming.reversals import FareReversals
from flagfall.streaming.source import read_record_stream
from flagfall.streaming.trips import DistinctTrips, EnrichedTrips
from flagfall.streaming.zone_activity import (
    ExpensiveShortAlerts,
    HourlyZoneCounts,
    ZonePickupSessions,
)
from tests.builders import (
    NOON,
    seconds_after,
    make_arrow_table,
    raw_row,
    collect_rows,
    collect_values,
    zones,
)
from tests.costs import measured


class StreamingJobDirs:
    """A landing directory and the working directory of the streaming job that consumes it."""

    def __init__(self, root: Path):
        self.path = root / "landing"
        self.job_folder = str(root / "job")
        self._files = 0
        for fleet in FLEETS:
            (self.path / fleet.table).mkdir(parents=True)

    def land(self, *rows: dict, fleet=YELLOW) -> None:
        self._files += 1
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[fleet.table]),
            self.path / fleet.table / f"{self._files}.parquet",
        )

    def forget_batch(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash between writing the batch and committing it."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            Path(self.job_folder, "checkpoint/commits", name).unlink()

    def spoil_days(self, *days: str) -> None:
        """Corrupt the files in the given pickup day partitions so that the job fails if it reads them."""
        files = [
            file
            for day in days
            for file in Path(self.job_folder).glob(f"*/pickup_day={day}/part-*")
        ]
        assert files
        for file in files:
            file.write_text("no longer Parquet")

    def deliver(self, job, *rows: dict):
        """Write the rows to the landing directory, process all available input, and return the job's result."""
        if rows:
            self.land(*rows)
        job.drain(read_record_stream(job.spark, str(self.path)))
        return job.result()


@pytest.fixture
def landing(spark, tmp_path) -> StreamingJobDirs:
    return StreamingJobDirs(tmp_path)


@pytest.fixture
def lookup(spark):
    return zones(spark, {1: "East", 2: "West"})


def test_single_file_batches_recover_from_crash_without_data_loss(
    spark, landing, lookup
):
    job = EnrichedTrips(spark, landing.job_folder, lookup)
    landing.land(raw_row(), raw_row("no time"))
    landing.land(raw_row())
    landing.land(raw_row(fleet=GREEN, pulocationid=9), fleet=GREEN)
    job.drain(read_record_stream(spark, str(landing.path), max_files_per_batch=1))
    landing.forget_batch(1)
    stored_rows = collect_rows(landing.deliver(job), "taxi_type", "pickup_borough")
    assert stored_rows == [
        ("green_taxi", None),
        ("yellow_taxi", "East"),
        ("yellow_taxi", "East"),
    ]


def test_top_boroughs_are_reranked_and_state_survives_batch_replay(
    spark, landing, lookup
):
    class CrashAfterWriteJob(TopBoroughs):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        landing.deliver(
            CrashAfterWriteJob(spark, landing.job_folder, lookup, k=1), raw_row()
        )
    job = TopBoroughs(spark, landing.job_folder, lookup, k=1)
    assert collect_rows(job.result(), "trip_end", "borough") == [
        ("dropoff", "West"),
        ("pickup", "East"),
    ]
    ranking_df = landing.deliver(job, *[raw_row(pulocationid=None)] * 2)
    assert collect_rows(ranking_df, "trip_end", "borough", "trip_count") == [
        ("dropoff", "West", 3),
        ("pickup", None, 2),
    ]


def test_removes_duplicate_delivered_years_later_in_different_format(spark, landing):
    overrides = {"pulocationid": None, "passenger_count": float("nan")}
    job = DistinctTrips(spark, landing.job_folder)
    landing.deliver(job, *[raw_row(fare_amount=0.0, **overrides)] * 2)
    landing.land(
        raw_row(
            "2023-3-1T12:0:0",
            fare_amount=-0.0,
            delivered_at=datetime(2030, 1, 1),
            **overrides,
        ),
        raw_row(),
    )
    cli.main(
        [
            "stream",
            "deduplicate_trips",
            "--landing",
            str(landing.path),
            "--output",
            landing.job_folder,
        ]
    )
    assert collect_values(job.result(), "fare_amount") == [0.0, 10.0]


def test_deduplication_only_looks_up_trips_from_stored_days(spark, landing, tmp_path):
    row_with_nulls = raw_row(pulocationid=None, passenger_count=None)
    job = DistinctTrips(spark, landing.job_folder)
    landing.deliver(job, row_with_nulls)
    with measured(spark, tmp_path / "log") as metrics:
        trips_df = landing.deliver(
            job,
            row_with_nulls,
            raw_row(),
            *(raw_row(seconds_after(n, datetime(2023, 3, 2))) for n in range(1000)),
        )
    assert trips_df.count() == 1002
    assert metrics.rows_read < 4500


def test_invalid_and_replayed_batches_add_no_rows(spark, landing):
    job = DistinctTrips(spark, landing.job_folder)
    assert landing.deliver(job, raw_row(None), raw_row(fare_amount=None)).count() == 0
    # 1582-10-10 was skipped in the switch from the Julian to the Gregorian calendar.
    landing.deliver(
        job,
        *(
            raw_row(f"{day} 23:59:59")
            for day in ["0001-01-01", "1582-10-10", "9999-12-31"] * 2
        ),
    )
    landing.forget_batch(1)
    assert landing.deliver(job).count() == 3


def test_late_and_future_trips_are_quarantined_without_affecting_counts(spark, landing):
    job = HourlyZoneCounts(spark, landing.job_folder)
    landing.deliver(
        job,
        raw_row(seconds_after(59 * 60)),
        raw_row(datetime(2031, 1, 1), delivered_at=NOON),
    )
    counts_df = landing.deliver(
        job,
        *(raw_row(delivered_at=seconds_after(72 * 3600 + offset)) for offset in (0, 1)),
    )
    assert collect_rows(counts_df) == [(NOON, 1, 2, 20.0)]
    assert collect_values(job.set_aside(), "reason") == ["future", "late"]


def test_late_trip_updates_published_sliding_windows(spark, landing, lookup):
    job = SlidingFareRate(spark, landing.job_folder, lookup, days=2)
    landing.deliver(job, raw_row(datetime(2023, 3, 13)))
    windows_df = landing.deliver(
        job,
        raw_row(datetime(2023, 3, 12), fare_amount=20.0),
        raw_row(trip_distance=0.0),
    )
    assert collect_rows(
        windows_df, "period_start", "trip_count", "avg_fare_per_mile"
    ) == [
        (date(2023, 3, 11), 1, 10.0),
        (date(2023, 3, 12), 2, 7.5),
        (date(2023, 3, 13), 1, 5.0),
    ]


def test_late_trips_update_anomaly_labels_for_next_month(spark, landing):
    job = DailyAnomalies(spark, landing.job_folder)
    assert collect_values(landing.deliver(job, raw_row()), "anomaly") == [None]
    labelled_df = landing.deliver(job, *[raw_row(datetime(2023, 2, 5))] * 2)
    assert collect_rows(labelled_df.drop("taxi_type")) == [
        (date(2023, 2, 5), 2, None, None, None),
        (date(2023, 3, 1), 1, 2.0, 2.0, "Low"),
    ]


def test_alerts_are_upserted(spark, landing, lookup):
    def flagged_row(pickup, fare, zone_id=None):
        return raw_row(
            pickup, fare_amount=fare, trip_distance=0.0, pulocationid=zone_id
        )

    job = ExpensiveShortAlerts(spark, landing.job_folder, lookup)
    landing.deliver(
        job, flagged_row(NOON, 80.0), flagged_row(NOON, 51.0, zone_id=1), raw_row()
    )
    assert collect_rows(
        landing.deliver(job, flagged_row(seconds_after(-60), 70.0))
    ) == [
        (NOON.date(), 1, "zone 1", 1, NOON, 51.0),
        (NOON.date(), None, None, 2, seconds_after(-60), 80.0),
    ]


def test_late_pickup_merges_sessions_across_month_boundary(spark, landing):
    def ts(seconds):
        return seconds_after(seconds, datetime(2023, 4, 1))

    job = ZonePickupSessions(spark, landing.job_folder)
    assert (
        landing.deliver(
            job, *(raw_row(ts(seconds)) for seconds in (-900, 900, 1801))
        ).count()
        == 3
    )
    sessions_df = landing.deliver(job, raw_row(ts(0)))
    assert collect_rows(sessions_df) == [
        (1, ts(-900), ts(900), 3, 30.0),
        (1, ts(1801), ts(1801), 1, 10.0),
    ]


def test_reversals_match_charges_across_restarts_in_either_order(spark, landing):
    def fare_row(fare, days):
        return raw_row(
            fare_amount=fare,
            pulocationid=None,
            delivered_at=datetime(2023, 3, 25) + timedelta(days),
        )

    job = FareReversals(spark, landing.job_folder)
    assert (
        landing.deliver(
            job, fare_row(10.0, 0), fare_row(10.0, 0), fare_row(-7.0, 10)
        ).count()
        == 0
    )
    pairs_df = landing.deliver(
        job,
        fare_row(-10.0, 14),
        fare_row(-10.0, 14.001),
        fare_row(7.0, 0),
        fare_row(5.0, 1),
        fare_row(-5.0, 1),
    )
    assert collect_values(pairs_df, "fare_amount") == [5.0, 7.0, 10.0, 10.0]
    landing.forget_batch(1)
    assert collect_values(landing.deliver(job, fare_row(-5.0, 2)), "fare_amount") == [
        5.0,
        5.0,
        7.0,
        10.0,
        10.0,
    ]


def test_charges_are_not_rescanned_when_no_reversal_or_duplicate_can_exist(
    spark, landing, tmp_path
):
    job = FareReversals(spark, landing.job_folder)
    landing.deliver(job, raw_row(), raw_row(fare_amount=-3.0))
    late_rows = [
        raw_row(fare_amount=fare, delivered_at=datetime(2023, 3, 5))
        for fare in (-10.0, 3.0)
    ]
    with measured(spark, tmp_path / "log") as metrics:
        pairs_df = landing.deliver(
            job,
            *late_rows,
            *(raw_row(seconds_after(n, datetime(2023, 3, 4))) for n in range(1000)),
        )
    assert collect_values(pairs_df, "fare_amount") == [10.0]
    assert metrics.rows_read < 5500


def test_reversals_with_edge_case_delivery_times_match_once_after_crash_between_writes(
    spark, landing, monkeypatch
):
    def add_then_crash(*args, real_add=DayTable.add, **kwargs):
        real_add(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def fare_rows(*fares):
        delivery_times = (None, datetime(1969, 12, 31, 23, 59, 58, 500_000))
        return [
            raw_row(fare_amount=fare, dolocationid=None, delivered_at=ts)
            for fare in fares
            for ts in delivery_times
        ]

    job = FareReversals(spark, landing.job_folder)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DayTable, "add", add_then_crash)
        landing.deliver(job, *fare_rows(10.0, -7.0))
    assert landing.deliver(job, raw_row("no time")).count() == 0
    assert collect_values(
        landing.deliver(job, *fare_rows(-10.0, 7.0, 7.0)), "fare_amount"
    ) == [7.0, 7.0, 10.0]


@pytest.mark.parametrize(
    ("job_type", "days"), [(DistinctTrips, [3, 9]), (FareReversals, [3, 3])]
)
def test_batch_with_late_trip_reads_only_affected_day_partitions(
    spark, landing, job_type, days
):
    def row_for_day(day, **overrides):
        return raw_row(datetime(2023, 3, day), **overrides)

    job = job_type(spark, landing.job_folder)
    landing.deliver(
        job,
        row_for_day(2),
        row_for_day(3),
        row_for_day(4),
        row_for_day(4, fare_amount=-1.0),
    )
    landing.spoil_days("2023-03-02", "2023-03-04")
    landing.land(row_for_day(9), row_for_day(3), row_for_day(3, fare_amount=-10.0))
    job.drain(read_record_stream(spark, str(landing.path)))
    for file in Path(landing.job_folder).glob("*/pickup_day=2023-03-0[24]/part-*"):
        file.unlink()
    assert [pickup.day for pickup in collect_values(job.result(), "pickup_ts")] == days


def test_out_of_order_files_are_counted_by_delivery_day(spark, landing):
    job = DeliveryHealth(spark, landing.job_folder)
    march = datetime(2023, 3, 2, 23, 59)
    landing.deliver(
        job, raw_row(delivered_at=march), raw_row(delivered_at=datetime(2023, 6, 1))
    )
    landing.land(*[raw_row(fleet=GREEN, delivered_at=march)] * 5, fleet=GREEN)
    assert collect_rows(
        landing.deliver(job, raw_row("no time", delivered_at=march))
    ) == [
        ("green_taxi", march.date(), 5, 0, 0),
        ("yellow_taxi", march.date(), 2, 1, 0),
        ("yellow_taxi", date(2023, 6, 1), 1, 0, 1),
    ]
