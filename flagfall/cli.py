"""Command-line interface: `python -m flagfall COMMAND`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flagfall.jobs.csv_tables import load_csv_exports
from flagfall.jobs.report import (
    DEFAULT_SETTINGS,
    ReportSettings,
    report_from_csv,
    report_from_parquet,
)
from flagfall.operators.zones import normalize_zones
from flagfall.plans.catalog import named_queries
from flagfall.session import build_session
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

REPORTS = {"parquet": report_from_parquet, "csv": report_from_csv}
STREAMS = {
    "enriched_trips": EnrichedTrips,
    "deduplicate_trips": DistinctTrips,
    "top_boroughs": TopBoroughs,
    "sliding_fare_rate": SlidingFareRate,
    "daily_anomalies": DailyAnomalies,
    "hourly_zone_counts": HourlyZoneCounts,
    "expensive_short_alerts": ExpensiveShortAlerts,
    "zone_busy_spells": ZonePickupSessions,
    "fare_reversals": FareReversals,
    "delivery_health": DeliveryHealth,
}


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = ReportSettings(
        args.year,
        args.anomaly_month,
        args.fare_month,
        args.top,
        args.truncate,
        args.infer_types,
    )
    run = REPORTS[args.format](
        spark, args.trips, args.zones, args.output, args.run_id, settings
    )
    for name in run.summary.location.glob("*.json"):
        print(name.removesuffix(".json"))
        spark.read.json((run.summary.location / name).uri, multiLine=True).show(100)
    print(run.location.uri)


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    print(load_csv_exports(spark, args.exports, args.data, args.zones).location.uri)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    result = query(
        spark, args.data, **({"output_dir": args.output} if args.output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class = STREAMS[args.name]
    zones = (
        [normalize_zones(spark.read.parquet(args.zones))]
        if _has_parameter(job_class, "zones")
        else []
    )
    records = read_record_stream(spark, args.landing, args.max_files)
    job_class(spark, args.output, *zones).start(records, args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flagfall", description="Taxi trip analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    report = commands.add_parser(
        "report", help="run the whole analysis and publish its JSON results"
    )
    report.add_argument(
        "--trips",
        nargs="+",
        required=True,
        help="a Parquet table per fleet, or CSV folders or globs",
    )
    report.add_argument(
        "--zones", required=True, help="the zone lookup, in the same format"
    )
    report.add_argument(
        "--output", required=True, help="folder that gets one subfolder per run"
    )
    report.add_argument("--format", choices=REPORTS, default="parquet")
    report.add_argument(
        "--run-id", help="name this run, or finish a stopped run of this name"
    )
    report.add_argument("--year", type=int, default=DEFAULT_SETTINGS.year)
    report.add_argument(
        "--anomaly-month",
        type=int,
        choices=range(1, 13),
        default=DEFAULT_SETTINGS.anomaly_month,
    )
    report.add_argument(
        "--fare-month",
        type=int,
        choices=range(1, 13),
        default=DEFAULT_SETTINGS.fare_month,
    )
    report.add_argument(
        "--top",
        type=int,
        default=DEFAULT_SETTINGS.top,
        help="length of the borough rankings",
    )
    report.add_argument(
        "--truncate",
        action="store_true",
        help="drop fractions in comparisons, as older runs did",
    )
    report.add_argument(
        "--no-infer-types",
        dest="infer_types",
        action="store_false",
        help="show further CSV columns as text",
    )
    report.set_defaults(run=run_report)

    load = commands.add_parser(
        "load", help="turn CSV exports into a data folder that any query can read"
    )
    load.add_argument(
        "--exports",
        nargs="+",
        required=True,
        help="folders or globs of headered CSV files",
    )
    load.add_argument(
        "--data", required=True, help="folder that gets a Parquet table per fleet"
    )
    load.add_argument("--zones", help="the zone lookup as CSV, to store beside them")
    load.set_defaults(run=run_load)

    query = commands.add_parser("query", help="run one ready-made query")
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="NAME",
        help="one of the names that `list` shows",
    )
    query.add_argument(
        "--data", required=True, help="folder that holds the Parquet tables"
    )
    query.add_argument(
        "--output", help="where a query that stores or publishes something keeps it"
    )
    query.add_argument(
        "--save",
        help="write the returned rows to this new Parquet folder instead of showing them",
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.set_defaults(run=run_query)

    stream = commands.add_parser(
        "stream", help="keep a table up to date as trip files arrive"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with the subfolders yellow_trips and green_trips",
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's table and checkpoint"
    )
    stream.add_argument(
        "--zones", help="the zone lookup as Parquet, for the jobs that use it"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of stopping",
    )
    stream.add_argument(
        "--max-files", type=int, help="most files per fleet in one batch"
    )
    stream.set_defaults(run=run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    if (
        args.command == "query"
        and args.output
        and not _has_parameter(named_queries()[args.name], "output_dir")
    ):
        parser.error(f"{args.name} stores nothing; use --save to keep its rows")
    if (
        args.command == "stream"
        and not args.zones
        and _has_parameter(STREAMS[args.name], "zones")
    ):
        parser.error(f"{args.name} needs --zones")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    args.run(build_session(f"flagfall {args.command}", args.master), args)


def _has_parameter(function: object, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters
