"""Queries that iterate, fit models or persist tables must handle empty input, such as a day with no data."""

import pyarrow.parquet as pq
import pytest

from flagfall.plans import fares, network, predictions, quality, storage
from flagfall.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(small_dir, name)).empty_table(),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        fares.clipped_fare_per_mile,
        fares.fare_series_index,
        quality.near_duplicate_trip_groups,
        network.zone_pagerank,
        network.zone_communities,
        predictions.zone_demand_clusters,
        predictions.trip_anomaly_scores,
        quality.monthly_trip_drift,
        storage.load_new_files,
        storage.settle_trips,
        storage.upsert_daily_zone_counts,
        storage.store_trips_by_month,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
