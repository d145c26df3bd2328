from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flagfall.jobs.settlement import settle_trips
from flagfall.plans import storage
from flagfall.plans.inputs import WITH_TRIPS
from flagfall.sources.workspace import materialize
from tests.builders import NOON, seconds_after, raw_row, make_raw_df, collect_rows
from tests.costs import measured
from tests.sql_oracle import connect


def brute_force_outcomes(data_dir: str) -> list[tuple]:
    """Return (taxi_type, pickup_ts, outcome, fare) per row, comparing trips with the same route and fare pairwise."""
    with connect(data_dir) as connection:
        rows = connection.sql(
            f"""{WITH_TRIPS} SELECT taxi_type, pu_location_id, do_location_id, trip_distance, fare_amount, pickup_ts,
                dropoff_ts, if(passenger_count = 0, '0', passenger_count::TEXT), is_valid,
                seconds IS NOT NULL AND distance_ok AND isfinite(fare_amount) AND fare_amount < 0 FROM records"""
        ).fetchall()
    outcomes = []
    trips_by_key = defaultdict(set)
    reversed_keys = set()
    for (
        fleet,
        *route,
        fare,
        pickup,
        dropoff,
        passenger_count,
        is_valid,
        is_reversal,
    ) in rows:
        if is_reversal:
            reversed_keys.add((fleet, *route, -fare, pickup, dropoff))
        if (
            is_valid
            and (pickup, dropoff, passenger_count)
            not in trips_by_key[fleet, *route, fare]
        ):
            trips_by_key[fleet, *route, fare].add((pickup, dropoff, passenger_count))
        else:
            outcomes.append(
                (
                    fleet,
                    pickup,
                    "reversal" if is_reversal else "repeat" if is_valid else "invalid",
                    fare,
                )
            )
    for key, unvisited in trips_by_key.items():
        while unvisited:
            group = [min(unvisited, key=lambda trip: trip[0])]
            unvisited.remove(group[0])
            for member in group if None not in key else []:
                matches = {
                    t
                    for t in unvisited
                    if all(abs(t[i] - member[i]).total_seconds() <= 60 for i in (0, 1))
                }
                unvisited -= matches
                group += matches
            first_outcome = (
                "cancelled"
                if any((*key, *member[:2]) in reversed_keys for member in group)
                else "settled"
            )
            outcomes += [
                (key[0], t[0], "retry" if i else first_outcome, key[-1])
                for i, t in enumerate(group)
            ]
    return outcomes


def test_outcomes_match_brute_force_reference(spark, awkward_dir):
    counts, totals = Counter(), Counter()
    for fleet, pickup, outcome, fare in brute_force_outcomes(awkward_dir):
        counts[key := (fleet, pickup and pickup.date(), outcome)] += 1
        totals[key] = None if outcome == "invalid" else totals[key] + fare
    actual = storage.settle_trips(spark, awkward_dir).collect()
    assert {row[:3]: row.row_count for row in actual} == counts
    assert {row[:3]: row.fare_total for row in actual} == pytest.approx(dict(totals))
    assert len({row.outcome for row in actual}) == 6


def test_source_columns_are_preserved_and_reversed_retry_cancels_trip(
    spark, tmp_path, nothing_is_small
):
    rows = {
        "repeat": raw_row(),
        "settled": raw_row(delivered_at=NOON),
        "cancelled": raw_row(seconds_after(900)),
        "retry": raw_row(seconds_after(960)),
        "reversal": raw_row(
            seconds_after(960), fare_amount=-10.0, passenger_count=None
        ),
        "invalid": raw_row("no time", fare_amount=-10.0),
    }
    raw_df = materialize(
        make_raw_df(
            spark,
            [row | {"store_and_fwd_flag": outcome} for outcome, row in rows.items()],
        )
    )
    tables = settle_trips(raw_df, folder=f"{tmp_path}/tables")
    assert collect_rows(tables.settled, "outcome", "store_and_fwd_flag") == [
        ("settled", "settled")
    ]
    assert collect_rows(tables.others, "outcome", "store_and_fwd_flag") == [
        (name, name) for name in sorted(rows)[:-1]
    ]


def test_unrelated_trips_are_not_shuffled_and_retries_match_at_any_time_offset(
    spark, tmp_path, nothing_is_small
):
    def timestamp_col(seconds: int):
        offset_sql = f"if(id < 50000, id * 1001, (id - 50000) * 1001 + 60) + {seconds}"
        return F.expr(
            f"string(TIMESTAMP_NTZ '2023-01-01' + INTERVAL 1 SECOND * ({offset_sql}))"
        )

    df = spark.range(50_500, numPartitions=2).crossJoin(
        F.broadcast(make_raw_df(spark, [raw_row()]))
    )
    columns = {
        "tpep_pickup_datetime": timestamp_col(0),
        "tpep_dropoff_datetime": timestamp_col(600),
        "source_file": F.sha2(timestamp_col(0), 512),
    }
    raw_df = materialize(df.withColumns(columns).drop("id"))
    with measured(spark, tmp_path / "log") as metrics:
        tables = settle_trips(raw_df, folder=f"{tmp_path}/tables")
    outcome_counts_df = tables.settled.union(tables.others).groupBy("outcome").count()
    assert collect_rows(outcome_counts_df) == [("retry", 500), ("settled", 50_000)]
    assert 0 < metrics.shuffled_bytes < 40 * 50_500
