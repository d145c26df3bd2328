"""Check the physical plan properties that queries need to scale to very large tables."""

import re

import pytest

from flagfall.operators.joins import broadcast_if_small
from flagfall.plans import boroughs, cleaning, estimates, fares, movement, volumes
from flagfall.plans.inputs import load_zones


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    (scan,) = re.findall(
        r"FileScan.*", get_executed_plan(volumes.daily_counts(spark, small_dir))
    )
    assert "GreaterThanOrEqual(fare_amount,0.0)" in scan
    assert "StringStartsWith(tpep_pickup_datetime,2023-06-)" in scan
    read_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert read_columns == [
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
    ]


def test_enrichment_avoids_shuffle_and_parses_timestamps_once(
    spark, small_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(cleaning.enrich_trips_with_zones(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "ShuffleQueryStage" not in plan and "Python" not in plan
    assert len([line for line in plan.splitlines() if "regexp_extract" in line]) == 1


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_only_small_tables_are_broadcast(
    spark, small_dir, configure, max_bytes, strategy
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = broadcast_if_small(load_zones(spark, small_dir), max_bytes)
    assert strategy in get_executed_plan(
        spark.range(9).toDF("location_id").join(lookup_df, "location_id")
    )


@pytest.mark.parametrize(
    "query",
    [
        boroughs.zone_rollup,
        volumes.anomaly_streaks,
        fares.expensive_short_hotspots,
        movement.route_travel_times,
        movement.busiest_hour_per_zone,
        movement.peak_concurrent_trips,
        movement.zone_turnaround_times,
        estimates.approx_heavy_routes,
        estimates.sample_fare_series,
    ],
)
def test_trips_are_scanned_once_without_cartesian_joins(spark, small_dir, query):
    plan = re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*",
        "",
        get_executed_plan(query(spark, small_dir)),
    )
    scan_exchange_ids = {
        re.findall(r"plan_id=\d+", plan[: scan.start()])[-1]
        for scan in re.finditer(r"FileScan.*yellow_trips", plan)
    }
    assert len(scan_exchange_ids) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "query", [boroughs.pickup_borough_counts, boroughs.top_dropoff_boroughs]
)
def test_zones_are_joined_once_after_aggregation(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    (join_subtree,) = plan.split("Join ")[1:]
    assert join_subtree.splitlines()[1].lstrip(" :+-").startswith("Aggregate")
