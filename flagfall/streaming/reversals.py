"""Streaming job that matches fare reversals to their original charges."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import trip_schema
from flagfall.functions.times import from_wall_seconds, wall_seconds
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.ranking import repeat_rows
from flagfall.operators.reversals import (
    MATCH_COLUMNS,
    count_deliveries,
    fare_entries,
    match_reversals,
)
from flagfall.sources.day_table import DayTable, count_by_day
from flagfall.sources.files import Location, write_if_absent
from flagfall.sources.workspace import materialize, materialize_split
from flagfall.streaming.job import ForeachBatchJob

_TRIP_SCHEMA = trip_schema(MATCH_COLUMNS)
_ENTRY_SCHEMA = (
    f"{_TRIP_SCHEMA}, delivered_at timestamp_ntz, copies bigint, batch bigint"
)
_PAIR_SCHEMA = f"{_TRIP_SCHEMA}, charged_at timestamp_ntz, reversed_at timestamp_ntz"


class FareReversals(ForeachBatchJob):
    """Append every pair of a reversal and a matching charge delivered up to `within_hours` earlier.

    Charges and reversals are stored as per-batch counts, partitioned by pickup day. Both sides of a pair have the same
    pickup time, so a batch scans only the charge partitions for its reversals' days, and vice versa.
    Unlike a stream-stream join, this also matches records from files that arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 14 * 24):
        super().__init__(spark, folder)
        self.within_hours = within_hours
        self._charges = DayTable(spark, f"{folder}/charges", _ENTRY_SCHEMA)
        self._reversals = DayTable(spark, f"{folder}/reversals", _ENTRY_SCHEMA)
        self._pairs = Location(spark, f"{folder}/table")

    def transform(self, records: DataFrame) -> DataFrame:
        return fare_entries(records).select(
            *MATCH_COLUMNS, "is_reversal", "delivered_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_lit = F.lit(batch_id).cast("bigint")
        target = self._pairs / f"batch={batch_id}"
        stats = count_by_day(
            batch_df, "is_reversal", first_delivery=wall_seconds(F.min("delivered_at"))
        )
        entries = count_deliveries(
            self.in_shares(batch_df, batch_df.columns, sum(row.rows for row in stats))
        )
        split_dfs = materialize_split(
            entries.withColumn("batch", batch_lit), F.col("is_reversal")
        )
        reversals, charges = (df.drop("is_reversal") for df in split_dfs)

        # Pairs are written first, so if they are absent, no previous attempt has written any of this batch's entries.
        all_new = not target.exists()
        if all_new:
            write_if_absent(
                repeat_rows(
                    materialize(self._match(charges, reversals, stats, batch_lit)),
                    "pairs",
                ),
                target,
            )
        for table, new_df, is_reversal in (
            (self._charges, charges, False),
            (self._reversals, reversals, True),
        ):
            days = [row.day for row in stats if row.is_reversal == is_reversal]
            table.add(new_df, days, among=F.col("batch") == batch_lit, all_new=all_new)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(_PAIR_SCHEMA).parquet(self._pairs.uri).drop("batch")
        )

    def _match(
        self,
        charges: DataFrame,
        reversals: DataFrame,
        stats: list[Row],
        batch_lit: Column,
    ) -> DataFrame:
        """Match a batch's entries against each other and against earlier batches, returning pairs with their counts."""
        keys = list(MATCH_COLUMNS)
        is_earlier = F.col("batch") < batch_lit
        reversal_days = [row.day for row in stats if row.is_reversal]
        all_charges = charges.union(
            self._charges.like(reversals, keys, reversal_days).filter(is_earlier)
        )
        pairs = match_reversals(
            all_charges, broadcast_if_small(reversals), self.within_hours
        )

        charge_stats = [
            row
            for row in stats
            if not row.is_reversal and row.first_delivery is not None
        ]
        if not charge_stats:
            return pairs
        # A reversal delivered before all these charges cannot match. If files arrive in order, no stored reversal can.
        delivery_cutoff = from_wall_seconds(
            F.lit(min(row.first_delivery for row in charge_stats) - 1)
        )
        is_candidate = is_earlier & (F.col("delivered_at") > delivery_cutoff)
        candidate_reversals = self._reversals.like(
            charges, keys, [row.day for row in charge_stats], is_candidate
        )
        return pairs.union(
            match_reversals(charges, candidate_reversals, self.within_hours)
        )
