"""Data quality monitoring for file deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import is_late, rejection_reason
from flagfall.sources.workspace import materialize
from flagfall.streaming.job import UpsertJob

_KEY = ("taxi_type", "delivery_date", "year")
_COUNTS = ("n_rows", "n_invalid", "n_late")


class DeliveryHealth(UpsertJob):
    """Count total, invalid and late rows per fleet and delivery date.

    Each batch's counts are added to the stored totals, so out-of-order files are always counted.
    """

    partition_by = ("year",)

    def transform(self, records: DataFrame) -> DataFrame:
        is_valid = rejection_reason().isNull()
        return records.select(
            "taxi_type",
            F.to_date("delivered_at").alias("delivery_date"),
            F.year("delivered_at").alias("year"),
            F.lit(1).alias("n_rows"),
            (~is_valid).cast("int").alias("n_invalid"),
            (is_valid & is_late()).cast("int").alias("n_late"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            batch_id,
            materialize(_sum_counts(batch_df)),
            lambda old, new: _sum_counts(old.unionByName(new)),
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY).agg(*(F.sum(name).alias(name) for name in _COUNTS))
