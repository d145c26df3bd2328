"""All file contents in these tests, including the malformed lines, are synthetic."""

import gzip

import pytest
from pyspark.sql import SparkSession

from flagfall import cli
from flagfall.jobs.csv_tables import describe_exports, load_csv_exports
from flagfall.plans.boroughs import pickup_borough_counts
from flagfall.session import build_session
from flagfall.sources import csv_files
from flagfall.sources.files import Location
from flagfall.sources.json_results import ResultFolder
from flagfall.sources.tables import read_table_as_stored
from tests.awkward_data import CSV_FILES
from tests.builders import collect_rows, collect_values

HEADER = "tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID"
TRIP_HEADER = f"{HEADER},trip_distance,fare_amount"
TRIP_ROW = "2023-03-01 12:00:00,2023-3-1T12:10:00,1,2,10"


def test_maps_fields_using_per_file_headers(spark, tmp_path, caplog):
    for i, lines in enumerate(CSV_FILES.values()):
        (tmp_path / f"export {i}.csv").write_text("\n".join(lines))
    files = csv_files.read_csv_files(spark, f"{tmp_path}/*.csv")
    records_df = csv_files.scan_trips_csv(files)
    assert collect_rows(
        records_df,
        "taxi_type",
        "pickup_text",
        "pu_location_id",
        "trip_distance",
        "fare_amount",
    ) == [
        ("green_taxi", " 2023-03-01 12:00:00 ", None, None, None),
        ("green_taxi", "2023-03-01 12:00:00", 4, 1.0, 7.5),
        ("green_taxi", "2023-03-02 12:00:00", None, 2.0, 0.5),
        ("green_taxi", "lpep_pickup_datetime", None, None, None),
        *[("green_taxi", None, None, None, None)] * 2,
        *[("yellow_taxi", "2023-06-01 10:00:00", None, None, None)] * 2,
    ]
    skipped_df = csv_files.report_unrecognised_files(
        files, ResultFolder(Location(spark, f"{tmp_path}/notes"))
    )
    assert [name[-5:] for name in collect_values(skipped_df, "file_name")] == [
        "2.csv",
        "3.csv",
    ]
    assert f"{tmp_path}/notes/unrecognised_files" in caplog.text


def test_only_empty_and_space_only_lines_are_blank_regardless_of_config(
    spark, tmp_path, configure
):
    for i in range(30):
        (tmp_path / f"{i}.csv").write_text(
            "\n".join([HEADER, "\t", "", "  ", " \t\t", "\x01", HEADER, "a,b,1"])
        )
    configure("spark.sql.files.openCostInBytes", "0")
    build_session(settings={"spark.executor.memory": "2g"})
    original_conf = spark.conf.getAll
    records_df = csv_files.scan_trips_csv(
        csv_files.read_csv_files(spark, str(tmp_path))
    )
    assert collect_values(records_df, "pickup_text") == sorted(
        ["\t", " \t\t", "\x01", "tpep_pickup_datetime", "a"] * 30
    )
    assert records_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        SparkSession.getActiveSession().conf.getAll
        == SparkSession.builder.getOrCreate().conf.getAll
        == original_conf
    )


def test_header_detection_does_not_scan_entire_file(spark, tmp_path):
    compressed = gzip.compress(
        f"{HEADER}\n".encode() + b"a,b,1 and a long remark\n" * 5_000_000,
        compresslevel=1,
    )
    (tmp_path / "cut short.csv.gz").write_bytes(compressed[:-100])
    files = csv_files.read_csv_files(spark, str(tmp_path))
    assert collect_values(files.headers, "header") == [HEADER]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.lines.count()


def test_drops_only_header_when_file_spans_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "long.csv").write_text(
        "\n".join([HEADER, *(f"a,b,{i}" for i in range(1000))])
    )
    records_df = csv_files.scan_trips_csv(
        csv_files.read_csv_files(spark, str(tmp_path))
    )
    assert collect_values(records_df, "pu_location_id") == list(range(1000))
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_handles_gzip_bom_crlf_and_empty_files(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\na,b,1\n".encode())
    )
    (tmp_path / "windows.csv").write_bytes(f"{HEADER}\r\na,b,2\r\n".encode("utf-8-sig"))
    (tmp_path / "empty.csv").write_text("")
    records_df = csv_files.scan_trips_csv(
        csv_files.read_csv_files(spark, str(tmp_path))
    )
    assert collect_values(records_df, "pu_location_id") == [1, 2]


def test_reads_extra_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'Remarks,{HEADER},Tip_Amount\n"wet, slow",a,b,1,2.50\n'
    )
    (tmp_path / "b.csv").write_text(f"{HEADER}\na,b,2\n")
    files = csv_files.read_csv_files(spark, str(tmp_path))
    records_df = csv_files.scan_trips_csv(
        files, {"tip_amount": "double", "remarks": "string"}
    )
    assert collect_rows(records_df, "pu_location_id", "fields.*") == [
        (1, 2.5, "wet, slow"),
        (2, None, None),
    ]


def test_infers_schema_from_all_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'whole,mixed,time,,unused\n1,1,2023-01-01 10:00:00,1\n"-2",2.5,,x,"",surplus\n'
    )
    schema_df = csv_files.infer_csv_schema(
        csv_files.read_csv_files(spark, str(tmp_path))
    )
    assert collect_rows(schema_df.drop("file")) == [
        (1, "whole", "integer", 2),
        (2, "mixed", "double", 2),
        (3, "time", "timestamp", 1),
        (4, None, "string", 2),
        (5, "unused", "string", 0),
    ]


def test_scan_zones_csv_preserves_values(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        '"Zone","LocationID","Borough","service_zone"\n"Quay, ""Old""",1, Éast ,N/A\n"",2,,a\\b\n'
    )
    zones_df = csv_files.scan_zones_csv(spark, str(path))
    assert collect_rows(zones_df) == [
        (1, " Éast ", 'Quay, "Old"', "N/A"),
        (2, None, "", "a\\b"),
    ]


def test_loaded_exports_are_queryable_and_all_skipped_files_are_reported(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    data_dir = str(tmp_path / "data")
    exports_dir.mkdir()
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,East,Quay,Inner\n"
    )
    (exports_dir / "a.csv").write_text(
        f"{TRIP_HEADER},Tip_Amount,It's.odd,source_file\n{TRIP_ROW}, 2.5 ,007,x\ndamaged\n"
    )
    cli.main(
        [
            "load",
            "--exports",
            str(exports_dir),
            "--data",
            data_dir,
            "--zones",
            f"{tmp_path}/zones.csv",
        ]
    )
    assert collect_rows(pickup_borough_counts(spark, data_dir)) == [
        ("yellow_taxi", "East", 1)
    ]

    (exports_dir / "b.csv").write_text(
        f"VendorID,{TRIP_HEADER.replace('tpep', 'lpep')}\n1.0,{TRIP_ROW}\n"
    )
    non_trip_files = [f"note-{i:02d}.csv" for i in range(14)]
    for name in non_trip_files:
        (exports_dir / name).write_text("no,trips\n")
    load_result = load_csv_exports(spark, [str(exports_dir)], data_dir)
    assert collect_rows(pickup_borough_counts(spark, data_dir)) == [
        ("green_taxi", "East", 1),
        ("yellow_taxi", "East", 1),
    ]
    yellow_df = read_table_as_stored(spark, data_dir, "yellow_trips")
    assert collect_rows(
        yellow_df, "tip_amount", "`it's.odd`", "exported_source_file"
    ) == [(2.5, "007", "x"), (None,) * 3]
    skipped_paths = collect_values(
        load_result.read_lines("unrecognised_files", "file_name string"), "file_name"
    )
    assert [path.rpartition("/")[2] for path in skipped_paths] == non_trip_files


def test_infers_extra_column_types_from_valid_trips_per_fleet(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{TRIP_HEADER},tip,code\n{TRIP_ROW},-0.0,+7\n{TRIP_ROW},NaN,07\nno,time,1,2,3,text,text\n"
    )
    (tmp_path / "b.csv").write_text(
        f"CODE,Tip,seen,{TRIP_HEADER}\n{10**20},0,2023-01-01 10:00:00,{TRIP_ROW}\n"
    )
    (tmp_path / "c.csv").write_text("lpep_pickup_datetime,lpep_dropoff_datetime,tip\n")
    profile_df = describe_exports(csv_files.read_csv_files(spark, str(tmp_path)))
    assert collect_rows(
        profile_df.filter(
            "column_name IN ('tip', 'code', 'seen', 'tpep_dropoff_datetime')"
        )
    ) == [
        ("green_taxi", "tip", "string", 0, 0, 0, None),
        ("yellow_taxi", "code", "integer", 3, 3, 2, 1e20),
        ("yellow_taxi", "seen", "timestamp", 3, 1, 1, None),
        ("yellow_taxi", "tip", "double", 3, 3, 2, 0.0),
        ("yellow_taxi", "tpep_dropoff_datetime", "timestamp", 3, 3, 1, None),
    ]
