"""Reconcile raw rows into settled (completed and paid) trips, recording why every other row is excluded.

Each row gets the first `outcome` that applies:

- `reversal`: it reverses a fare.
- `invalid`: it fails validation.
- `repeat`: it is an exact duplicate of a trip delivered earlier or at the same time.
- `retry`: it is a near-duplicate of an earlier meter record, with almost the same timestamps.
- `cancelled`: its fare, or that of one of its retries, was reversed.
- `settled`: all others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS, TRIP_COLUMNS
from flagfall.functions.numbers import is_finite
from flagfall.functions.rules import rejection_reason
from flagfall.functions.times import wall_seconds
from flagfall.operators.cleaning import normalize_fleet
from flagfall.operators.duplicates import near_duplicate_members
from flagfall.operators.joins import (
    broadcast_if_small,
    certain_misses,
    join_null_safe,
    join_skew_safe,
    possible_matches,
)
from flagfall.operators.reversals import MATCH_COLUMNS
from flagfall.sources.files import write_split
from flagfall.sources.workspace import materialize, scratch_scope

_TOLERANCES_PER_BUCKET = 8


@dataclass(frozen=True)
class Settlement:
    settled: DataFrame
    others: DataFrame


def settle_trips(
    *raw_tables: DataFrame, folder: str, tolerance: int = 60
) -> Settlement:
    """Classify the rows of raw Parquet tables and write them in full to `<folder>/settled=true` or `<folder>/settled=false`.

    Most rows have no duplicate, retry or reversal. Shuffling one numeric key per row identifies them, so the full rows
    are written without a shuffle. For the rest, outcomes are computed on one narrow row per distinct trip and joined
    back. One write produces both tables, so each source row lands in exactly one. `folder` must not exist yet.
    """
    records = normalize_fleet(
        *(table.withColumn("_arrival", _arrival_order_key()) for table in raw_tables)
    )
    reason = rejection_reason()
    is_reversal = (reason == "bad_fare") & is_finite("fare_amount")
    records = records.withColumn(
        "outcome", F.when(is_reversal, "reversal").when(reason.isNotNull(), "invalid")
    )
    with scratch_scope():
        candidates, unmatched = _split_match_candidates(records, tolerance)
        classified = join_skew_safe(
            candidates,
            _find_duplicate_or_unsettled_trips(candidates, tolerance),
            TRIP_COLUMNS,
            ["_arrival"],
            "left",
        )
        classified = classified.unionByName(unmatched, allowMissingColumns=True)
        outcome = F.expr(
            "coalesce(outcome, if(_arrival > _first, 'repeat', _verdict), 'settled')"
        )
        output_df = classified.withColumns(
            {"outcome": outcome, "settled": outcome == "settled"}
        )
        output_df = output_df.drop("_arrival", "_first", "_verdict")
        write_split(output_df, folder, "settled")
    stored = records.sparkSession.read.schema(output_df.schema).parquet(folder)
    return Settlement(
        stored.filter("settled").drop("settled"),
        stored.filter("NOT settled").drop("settled"),
    )


def _arrival_order_key() -> Column:
    """Build a deterministic sort key for duplicates: delivery time, then a hash of the file path and row index."""
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return (
        F.zeroifnull(wall_seconds("delivered_at")).cast("decimal(13)")
        * F.expr(f"{2**64}BD")
        + position_hash
    )


def _split_match_candidates(
    records: DataFrame, tolerance: int
) -> tuple[DataFrame, DataFrame]:
    """Split records into materialized match candidates, whose outcome may depend on another record, and the rest.

    Duplicates, retries and reversals share fleet, route, distance and absolute fare, and start at most `tolerance`
    seconds apart. The blocking key `_slot` combines a hash of those fields with a time bucket. Records near the end
    of a bucket are also counted in the next one, so any matching pair shares a key.
    """
    pickup_seconds = wall_seconds("pickup_ts")
    bucket_width = _TOLERANCES_PER_BUCKET * (tolerance + 1)
    trip_hash = F.shiftright(
        F.xxhash64("taxi_type", *ROUTE_COLUMNS, "trip_distance", F.abs("fare_amount")),
        1,
    )
    bucketed = records.withColumn(
        "_slot", trip_hash + F.floor(pickup_seconds / bucket_width)
    )
    is_near_bucket_end = (
        F.pmod(pickup_seconds, F.lit(bucket_width)) + tolerance >= bucket_width
    )
    candidate_keys = materialize(
        bucketed.select(
            "_slot",
            F.explode(F.sequence(F.lit(0), is_near_bucket_end.cast("int"))).alias(
                "step"
            ),
        )
        .groupBy(F.expr("_slot + step AS slot"))
        .agg(F.count("*").alias("records"), F.max("step").alias("step"))
        .filter("records > 1")
        .selectExpr("explode(sequence(slot - step, slot)) AS _slot")
    )
    candidates, unmatched = (
        filter_fn(bucketed, candidate_keys, ["_slot"]).drop("_slot")
        for filter_fn in (possible_matches, certain_misses)
    )
    return materialize(candidates), unmatched


def _find_duplicate_or_unsettled_trips(records: DataFrame, tolerance: int) -> DataFrame:
    """Return the distinct trips that are duplicated or unsettled, with their `_first` arrival and `_verdict`."""
    distinct_records = materialize(
        records.filter("NOT outcome <=> 'invalid'")
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("_arrival").alias("_first"))
    )
    reversals = distinct_records.filter("fare_amount < 0").withColumn(
        "fare_amount", -F.col("fare_amount")
    )
    reversal_keys = materialize(
        reversals.selectExpr(*MATCH_COLUMNS, "true AS is_reversed").distinct()
    )

    def with_reversal_flag(trips: DataFrame) -> DataFrame:
        return join_null_safe(
            trips, broadcast_if_small(reversal_keys), MATCH_COLUMNS, "left"
        )

    trips = distinct_records.filter("fare_amount >= 0")
    members = materialize(with_reversal_flag(near_duplicate_members(trips, tolerance)))
    sort_key = "struct(pickup_ts, dropoff_ts, passenger_count)"
    groups = members.groupBy("group").agg(
        F.expr(f"min({sort_key}) AS first"), F.expr("any(is_reversed) AS any_reversed")
    )
    member_flags = join_skew_safe(
        members, materialize(groups), ["group"], ["_first"]
    ).selectExpr(*TRIP_COLUMNS, f"{sort_key} > first AS is_retry", "any_reversed")
    verdict_expr = "CASE WHEN is_retry THEN 'retry' WHEN is_reversed OR any_reversed THEN 'cancelled' END"
    return materialize(
        join_null_safe(
            with_reversal_flag(trips),
            broadcast_if_small(materialize(member_flags)),
            TRIP_COLUMNS,
            "left",
        )
        .withColumn("_verdict", F.expr(verdict_expr))
        .filter("copies > 1 OR _verdict IS NOT NULL")
        .select(*TRIP_COLUMNS, "_first", "_verdict")
    )
