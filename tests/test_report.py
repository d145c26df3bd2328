import json
from datetime import datetime
from pathlib import Path

import pytest

from flagfall import cli
from flagfall.fleets import GREEN, YELLOW
from flagfall.jobs.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    published_row_counts,
    read_report,
    run_report,
)
from flagfall.operators.cleaning import normalize_fleet
from flagfall.operators.zones import DROPOFF_ZONE_COLUMNS, PICKUP_ZONE_COLUMNS
from flagfall.sources.files import Location
from flagfall.sources.json_results import (
    ArrayResult,
    RunFolder,
    sink_json_results,
    write_json_arrays,
)
from tests.builders import make_df, raw_row, make_raw_df, collect_rows, zones
from tests.stops import stopped_before

ZONE_COLUMNS = [*PICKUP_ZONE_COLUMNS, *DROPOFF_ZONE_COLUMNS]
ROWS = [
    raw_row(datetime(2023, 1, 1), fare_amount=60.0, trip_distance=0.0),
    raw_row(trip_distance=1.0),
    *[raw_row(trip_distance=4.0, pulocationid=None, passenger_count=2.0)] * 2,
    raw_row(datetime(2023, 6, 10)),
    raw_row(datetime(2023, 6, 9)),
    raw_row("no time"),
]


def generate_report(spark, run, rows=ROWS, settings=DEFAULT_SETTINGS) -> RunFolder:
    # A source column that happens to be named `trip_count` must not affect the aggregated counts.
    raw = {
        YELLOW: make_raw_df(spark, rows).selectExpr("*", "9 AS trip_count"),
        GREEN: make_raw_df(spark, [], GREEN),
    }
    return run_report(
        normalize_fleet(*raw.values()),
        zones(spark, {1: "Éast", 2: "West"}),
        run,
        settings,
        lambda: raw,
    )


def snapshot_files(run: RunFolder) -> dict[Path, tuple[int, bytes]]:
    files = (path for path in Path(run.location.uri).rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def load(run: RunFolder, name: str) -> list[dict]:
    return json.loads(Path(run.location.uri, f"{name}.json").read_text())


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> RunFolder:
    return generate_report(
        spark, RunFolder(spark, str(tmp_path_factory.mktemp("report")))
    )


def test_results_have_names_and_fields_expected_by_charts(finished):
    boroughs = [
        {"Pickup_Borough": "Éast", "count": 4},
        {"Pickup_Borough": None, "count": 2},
    ]
    assert (
        load(finished, "yellow_pickup")
        == load(finished, "yellow_pickup_top5")
        == boroughs
    )
    assert load(finished, "yellow_dropoff") == [{"Dropoff_Borough": "West", "count": 6}]
    assert load(finished, "green_dropoff_top5") == []
    assert load(finished, "yellow_filtered_trip_counts") == [
        {"day_of_week": 1, "count": 1}
    ]
    assert load(finished, "most_popular_months") == [
        {"taxi_type": "yellow_taxi", "month": 3, "trips": 3}
    ]
    assert load(finished, "yellow_june_2023_anomalies") == [
        {"date": "2023-06-09", "count": 1, "anomaly": "Normal"},
        {"date": "2023-06-10", "count": 1, "anomaly": "Normal"},
    ]
    fares_df = read_report(finished).filter(
        "result_name = 'yellow_march_2023_fare_per_mile'"
    )
    assert collect_rows(fares_df, "fare_per_mile", "avg_fare_per_mile") == [
        (2.5, 5.0),
        (2.5, 5.0),
        (10.0, 5.0),
    ]
    assert finished.is_complete()


def test_summary_profiles_each_fleet(spark, finished):
    profile = load(finished, "summary/yellow_taxi_profile")
    preview = load(finished, "summary/yellow_taxi_preview")
    assert [column["column_name"] for column in profile] == list(preview[0])
    assert list(preview[0]) == [
        *make_raw_df(spark, []).columns,
        "trip_count",
        *ZONE_COLUMNS,
    ]
    assert (profile[0]["n_rows"], profile[0]["n_columns"], len(preview)) == (
        6,
        len(profile),
        6,
    )
    assert load(finished, "summary/green_taxi_profile")[0]["n_rows"] == 0
    assert [share["solo_pct"] for share in load(finished, "summary/solo_share")] == [
        66.67
    ]


def test_interrupted_run_resumes_without_including_new_trips(spark, tmp_path, finished):
    interrupted_run = RunFolder(spark, str(tmp_path))
    with stopped_before("top5.json"):
        generate_report(spark, interrupted_run)
    snapshot = snapshot_files(interrupted_run)
    assert (
        interrupted_run.is_published("yellow_pickup")
        and not interrupted_run.is_complete()
    )
    with pytest.raises(RuntimeError, match="yellow_pickup_top5"):
        interrupted_run.complete(DEFAULT_SETTINGS.results)
    # Simulate a partial file left by an interrupted write.
    (
        interrupted_run.location / DEFAULT_SETTINGS.fare_result / "part-0.json"
    ).write_text('{"fare_per_mile": 1')

    resumed_run = generate_report(
        spark, RunFolder(spark, str(tmp_path), interrupted_run.run_id), rows=ROWS * 2
    )
    assert (
        resumed_run.is_complete()
        and snapshot.items() <= snapshot_files(resumed_run).items()
    )
    assert collect_rows(read_report(resumed_run)) == collect_rows(read_report(finished))


def test_later_runs_leave_completed_run_unchanged(spark, finished):
    snapshot = snapshot_files(finished)
    generate_report(spark, finished, rows=[])
    empty_run = generate_report(
        spark, RunFolder(spark, str(Path(finished.location.uri).parent)), rows=[]
    )
    assert snapshot_files(finished) == snapshot
    assert dict(published_row_counts(empty_run).collect()) == dict.fromkeys(
        DEFAULT_SETTINGS.results, 0
    )
    assert len(DEFAULT_SETTINGS.results) == 12


def test_run_cannot_resume_with_different_settings(spark, finished):
    with pytest.raises(ValueError, match="cannot go on"):
        generate_report(spark, finished, settings=ReportSettings(truncate=True))


def test_json_array_exceeding_max_records_is_rejected(spark, tmp_path):
    with pytest.raises(Exception, match="publish it as JSON Lines"):
        write_json_arrays(
            {"long": ArrayResult(spark.range(4))},
            Location(spark, str(tmp_path)),
            max_records=3,
        )
    assert not (tmp_path / "long.json").exists()


@pytest.mark.parametrize("name", ["../up", "_hidden", "a:b", ""])
def test_unsafe_result_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="must start with"):
        sink_json_results(spark, {name: make_df(spark, [], "x int")}, str(tmp_path))


def test_cli_generates_report_from_csv_with_custom_settings(spark, tmp_path, capsys):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,East,Quay,Inner\n"
    )
    (tmp_path / "trips-1.csv").write_text(
        "tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,trip_distance,fare_amount,VendorID\n"
        "2024-02-01 10:00:00,2024-02-01 10:10:00,1,2,-0.5,2\n"
    )
    path_args = [
        "--trips",
        f"{tmp_path}/trips-*.csv",
        "--zones",
        f"{tmp_path}/zones.csv",
        "--output",
        str(tmp_path),
    ]
    cli.main(
        [
            "report",
            *path_args,
            *"--format csv --run-id night --year 2024 --anomaly-month 2 --truncate".split(),
        ]
    )
    run = RunFolder(spark, str(tmp_path), "night")
    assert load(run, "yellow_february_2024_anomalies") == [
        {"date": "2024-02-01", "count": 1, "anomaly": "Normal"}
    ]
    assert load(run, "yellow_pickup") == [{"Pickup_Borough": "East", "count": 1}]
    profile, (trip,) = load(run, "summary/yellow_taxi_profile"), load(
        run, "summary/yellow_taxi_preview"
    )
    assert [column["column_name"] for column in profile[4:]] == [
        "fare_amount",
        "vendorid",
        *ZONE_COLUMNS,
    ]
    assert (profile[5]["data_type"], trip["vendorid"]) == ("bigint", 2)
    assert run.location.uri in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "solo_trip_share" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "peak_month",
            "--data",
            small_dir,
            "--output",
            str(tmp_path),
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    (result_path,) = tmp_path.glob("taxi_data_*/most_popular_months.json")
    assert [peak["taxi_type"] for peak in json.loads(result_path.read_text())] == [
        "yellow_taxi",
        "green_taxi",
    ]
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 2
