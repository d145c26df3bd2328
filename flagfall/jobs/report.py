"""Build the trip report, publishing twelve results from both fleets' trips and the zone lookup."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS, YELLOW, Fleet, detect_fleet
from flagfall.functions.rules import fare_rate, has_distance, is_expensive_short
from flagfall.functions.times import within_month
from flagfall.jobs import chart_results as charts
from flagfall.operators.anomalies import daily_anomalies
from flagfall.operators.boroughs import borough_totals, rank_boroughs
from flagfall.operators.cleaning import (
    filter_valid_records,
    normalize_fleet,
    parse_timestamps,
)
from flagfall.operators.fares import fare_per_mile_with_avg
from flagfall.operators.filters import filter_calendar_month, filter_pickup_days
from flagfall.operators.inspection import enriched_source_rows, table_profile
from flagfall.operators.passengers import solo_trip_share
from flagfall.operators.volumes import daily_counts, peak_month, weekday_counts
from flagfall.operators.zones import normalize_zones
from flagfall.sources.batch_table import BatchTable
from flagfall.sources.csv_columns import scan_all_columns
from flagfall.sources.csv_files import (
    CsvFiles,
    read_csv_files,
    report_unrecognised_files,
    scan_trips_csv,
    scan_zones_csv,
)
from flagfall.sources.json_results import ArrayResult, Results, RunFolder
from flagfall.sources.workspace import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_IS_YELLOW = f"taxi_type = '{YELLOW.taxi_type}'"
_TRIP_COUNT_COLUMN = "trip_count"


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration. Expensive short trips are counted over the first seven days of `year`.

    If `infer_types` is set, the CSV summary makes an extra pass to infer the types of columns that no result uses.
    Otherwise, it reports them as strings.
    """

    year: int = 2023
    anomaly_month: int = 6
    fare_month: int = 3
    top: int = 5
    truncate: bool = False
    infer_types: bool = True

    @property
    def first_week(self) -> tuple[date, date]:
        return date(self.year, 1, 1), date(self.year, 1, 7)

    @property
    def anomaly_result(self) -> str:
        return charts.anomaly_result_name(self.year, self.anomaly_month)

    @property
    def fare_result(self) -> str:
        return charts.fare_result_name(self.year, self.fare_month)

    @property
    def array_results(self) -> list[str]:
        borough_results = [
            *charts.borough_result_names(),
            *charts.borough_result_names(self.top),
        ]
        return [
            *borough_results,
            charts.WEEKDAY_RESULT,
            self.anomaly_result,
            charts.PEAK_MONTH_RESULT,
        ]

    @property
    def results(self) -> list[str]:
        return [*self.array_results, self.fare_result]


DEFAULT_SETTINGS = ReportSettings()


def aggregate_trips(
    trips: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute all trip counts needed by the report in a single pass, using grouping sets."""
    in_fare_chart = F.expr(_IS_YELLOW) & within_month(
        "pickup_ts", settings.year, settings.fare_month
    )
    keyed_trips = trips.withColumns(
        {
            "day": F.to_date("pickup_ts"),
            "is_expensive_short": is_expensive_short(),
            "fare_per_mile": F.when(
                in_fare_chart & has_distance(settings.truncate), fare_rate()
            ),
        }
    )
    grouping_sets = [
        *([column] for column in ROUTE_COLUMNS),
        ["day", "passenger_count", "is_expensive_short"],
        ["fare_per_mile"],
    ]
    grouped = keyed_trips.groupingSets(
        [["taxi_type", *keys] for keys in grouping_sets],
        "taxi_type",
        *chain(*grouping_sets),
    )
    is_pickup = F.when(F.grouping("pu_location_id") == 0, True).when(
        F.grouping("do_location_id") == 0, False
    )
    return grouped.agg(
        is_pickup.alias("is_pickup"), F.count("*").alias(_TRIP_COUNT_COLUMN)
    )


class TripAggregates:
    """Three views of the stored output of `aggregate_trips`, each with a `trip_count`.

    `locations` counts each fleet's pickups and drop-offs by location id. `days` counts its trips by pickup day,
    passenger count and whether they are expensive and short. `rates` counts the fare chart's trips by fare per mile.
    """

    def __init__(self, counts: DataFrame):
        self.locations = counts.filter("is_pickup IS NOT NULL").withColumn(
            "location_id", F.coalesce(*ROUTE_COLUMNS)
        )
        self.days = counts.filter("day IS NOT NULL").selectExpr(
            "*", "cast(day AS timestamp_ntz) AS pickup_ts"
        )
        self.rates = counts.filter("fare_per_mile IS NOT NULL").select(
            "fare_per_mile", _TRIP_COUNT_COLUMN
        )


def report_results(
    aggregates: TripAggregates,
    zones: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> Results:
    """Build the twelve named results, ready to publish."""
    by_borough = materialize(rank_boroughs(borough_totals(aggregates.locations, zones)))
    yellow = aggregates.days.filter(_IS_YELLOW)
    expensive_short = filter_pickup_days(
        yellow.filter("is_expensive_short"), *settings.first_week
    )
    daily = daily_counts(
        filter_calendar_month(yellow, settings.year, settings.anomaly_month),
        weight=_TRIP_COUNT_COLUMN,
    )
    return {
        **charts.borough_results(by_borough),
        **charts.borough_results(
            by_borough.filter(F.col("rank") <= settings.top), settings.top
        ),
        charts.WEEKDAY_RESULT: charts.weekday_result(
            weekday_counts(expensive_short, _TRIP_COUNT_COLUMN)
        ),
        settings.anomaly_result: charts.anomaly_result(daily_anomalies(daily)),
        charts.PEAK_MONTH_RESULT: charts.peak_month_result(
            peak_month(aggregates.days, _TRIP_COUNT_COLUMN)
        ),
        settings.fare_result: fare_per_mile_with_avg(
            aggregates.rates, _TRIP_COUNT_COLUMN
        ),
    }


def summary_results(
    aggregates: TripAggregates,
    enriched: Mapping[Fleet, DataFrame],
    settings: ReportSettings,
) -> Results:
    """Summarize each fleet's solo trip share and the schema and size of its `enriched` table."""
    shares = solo_trip_share(
        aggregates.days, truncate=settings.truncate, weight=_TRIP_COUNT_COLUMN
    )
    results = {"summary/solo_share": ArrayResult(shares)}
    for fleet, table in enriched.items():
        profile = table_profile(
            aggregates.days.filter(F.col("taxi_type") == fleet.taxi_type),
            table.dtypes,
            _TRIP_COUNT_COLUMN,
        )
        ordered_profile = ArrayResult(
            profile.selectExpr("*", "position AS order"), "order"
        )
        results[f"summary/{fleet.taxi_type}_profile"] = ordered_profile
    return results


def run_report(
    records: DataFrame,
    zones: DataFrame,
    run: RunFolder,
    settings: ReportSettings = DEFAULT_SETTINGS,
    load_source_tables: Callable[[], Mapping[Fleet, DataFrame]] = dict,
) -> RunFolder:
    """Validate normalized records, publish any results missing from `run`, and mark it complete.

    The trip aggregates are checkpointed with the run. A restart therefore does not recompute them, and its results
    stay consistent with those already published even if more trips have arrived since.

    `load_source_tables` returns each fleet's rows with their source column names, for the summary's profile and preview.
    """
    run.begin(asdict(settings))
    if not run.is_complete():
        checkpoint = BatchTable(records.sparkSession, (run.location / "_digest").uri)
        checkpoint.append(
            1,
            aggregate_trips(filter_valid_records(records, settings.truncate), settings),
        )
        aggregates = TripAggregates(checkpoint.read())
        enriched = {
            fleet: enriched_source_rows(raw, fleet, zones, settings.truncate)
            for fleet, raw in load_source_tables().items()
        }
        run.publish(
            {
                **report_results(aggregates, zones, settings),
                **summary_results(aggregates, enriched, settings),
            }
        )
        for fleet, table in enriched.items():
            run.summary.publish_first_rows(
                f"{fleet.taxi_type}_preview", table, PREVIEW_ROWS
            )
        run.complete(settings.results)
    log.info("Report %s is complete in %s", run.run_id, run.location.uri)
    return run


def report_from_parquet(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> RunFolder:
    """Run the report on one raw Parquet table per fleet. Pass the `run_id` of an interrupted run to resume it."""
    raw_tables = [spark.read.parquet(path) for path in trip_paths]
    zones = normalize_zones(spark.read.parquet(zones_path))
    run = RunFolder(spark, output_dir, run_id)
    tables_by_fleet = {detect_fleet(table.columns): table for table in raw_tables}
    return run_report(
        normalize_fleet(*raw_tables), zones, run, settings, lambda: tables_by_fleet
    )


def report_from_csv(
    spark: SparkSession,
    exports: Sequence[str] | CsvFiles,
    zones_path: str,
    output_dir: str,
    run_id: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> RunFolder:
    """Run the report on folders or globs of CSV files with headers. The run's summary lists files without trips."""
    files = (
        exports
        if isinstance(exports, CsvFiles)
        else read_csv_files(spark, list(exports))
    )
    run = RunFolder(spark, output_dir, run_id)
    report_unrecognised_files(files, run.summary)

    def load_source_tables() -> dict[Fleet, DataFrame]:
        trips = scan_all_columns(files).cleaned(settings.truncate)
        return trips.typed_tables(trips.infer_types() if settings.infer_types else {})

    records = parse_timestamps(scan_trips_csv(files))
    return run_report(
        records, scan_zones_csv(spark, zones_path), run, settings, load_source_tables
    )


def read_report(
    run: RunFolder, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read all published records of a run into one DataFrame. `label` holds each record's grouping key."""
    arrays = run.read_arrays(settings.array_results, charts.ARRAY_SCHEMA).selectExpr(
        "result_name",
        "coalesce(Pickup_Borough, Dropoff_Borough, string(day_of_week), string(date), taxi_type) AS label",
        "coalesce(count, trips) AS trip_count",
        "anomaly",
        "month",
    )
    fares = run.read_lines(settings.fare_result, charts.FARE_SCHEMA)
    return arrays.unionByName(
        fares.withColumn("result_name", F.lit(settings.fare_result)),
        allowMissingColumns=True,
    )


def published_row_counts(
    run: RunFolder, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return (result_name, row_count) for all twelve results by reading back the published output."""
    records = read_report(run, settings)
    zero_counts = records.sparkSession.tvf.explode(F.lit(settings.results)).selectExpr(
        "col AS result_name", "0 AS rows"
    )
    counts = records.selectExpr("result_name", "1 AS rows").union(zero_counts)
    return counts.groupBy("result_name").agg(F.sum("rows").alias("row_count"))
