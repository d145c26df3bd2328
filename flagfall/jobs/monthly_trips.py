"""Enriched trips partitioned by fleet and pickup month, so that reports can avoid scanning the raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS
from flagfall.operators.filters import filter_calendar_month
from flagfall.operators.zones import ENRICHED_COLUMNS
from flagfall.sources.batch_table import BatchTable


class MonthlyTrips:
    """A table of trips at `path`, partitioned by `taxi_type`, `year` and `month`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, ["taxi_type", "year", "month"])

    def write(self, enriched: DataFrame) -> None:
        """Overwrite the entire table with `enriched`."""
        self._table.replace(self._table.next_batch(), _with_month(enriched))

    def rewrite_month(self, enriched: DataFrame, year: int, month: int) -> None:
        """Overwrite one month's partitions with the matching rows of `enriched`, even if there are none."""
        month_trips = _with_month(filter_calendar_month(enriched, year, month))
        self._table.replace(
            self._table.next_batch(), month_trips, _partitions(year, month)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_month(self, year: int, month: int) -> DataFrame:
        """Read one month for both fleets, without listing or opening files in other partitions."""
        return self._table.read(_partitions(year, month))


def _with_month(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        *ENRICHED_COLUMNS,
        F.year("pickup_ts").alias("year"),
        F.month("pickup_ts").alias("month")
    )


def _partitions(year: int, month: int) -> list[tuple[str, int, int]]:
    return [(fleet.taxi_type, year, month) for fleet in FLEETS]
