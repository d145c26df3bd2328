"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.fleets import FLEETS
from flagfall.operators import estimates
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.routes import heavy_hitter_routes
from flagfall.plans.inputs import WITH_TRIPS, load_march_rates, load_rates, load_trips
from flagfall.sources.batch_table import BatchTable
from flagfall.sources.tables import read_table, table_path
from flagfall.sources.workspace import default_output_path


def approx_fare_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of fare per mile for each fleet and month, with a rank error of at most 0.1%."""
    return estimates.approx_fare_rate_quantiles(load_rates(spark, data_dir))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily route sketches per fleet, and use them to estimate distinct routes per day, month and overall."""
    sketch_table = BatchTable(
        spark, output_dir or default_output_path(spark, "route-sketches")
    )
    sketch_table.replace(
        sketch_table.next_batch(),
        estimates.daily_route_sketches(load_trips(spark, data_dir)),
    )
    return estimates.distinct_routes(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes with at least 0.2% of all trips. Counts are exact, as estimating is no cheaper here."""
    return heavy_hitter_routes(load_trips(spark, data_dir)).withColumnRenamed(
        "trip_count", "estimated_trips"
    )


APPROX_HEAVY_ROUTES_SQL = f"""{WITH_TRIPS}
SELECT pu_location_id, do_location_id, count(*) AS estimated_trips, sum(count(*)) OVER ()::BIGINT AS total_trips
FROM routed GROUP BY 1, 2 QUALIFY estimated_trips >= 0.002 * total_trips
"""


def sample_fare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 50 yellow taxi fares per mile for each March 2023 day, for plotting."""
    return estimates.sample_fare_series(load_march_rates(spark, data_dir))


def sampled_solo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's solo trip share from a 10% sample. Only sampled rows are cleaned."""
    samples = (
        estimates.sample_stored_rows(
            read_table(spark, data_dir, fleet.table),
            table_path(data_dir, fleet.table),
            0.1,
        )
        for fleet in FLEETS
    )
    return estimates.solo_share_with_margin(clean_trips(*samples))
