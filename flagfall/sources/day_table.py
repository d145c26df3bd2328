"""An append-only Parquet table partitioned by pickup day, for streaming jobs that need the full trip history."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.joins import join_null_safe, possible_matches
from flagfall.sources.files import Location
from flagfall.sources.workspace import materialize, materialize_split

_DAY = "pickup_day"


def count_by_day(
    rows: DataFrame, *group_cols: str, **aggregations: Column
) -> list[Row]:
    """Collect row counts and any extra `aggregations` per pickup `day` (a string) and low-cardinality `group_cols`."""
    totals = rows.groupBy(F.to_date("pickup_ts").alias("day"), *group_cols).agg(
        F.count("*").alias("rows"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return totals.withColumn("day", F.col("day").cast("string")).collect()


class DayTable:
    """A deduplicated table at `path`. `schema` must include `pickup_ts`. Concurrent writers are not supported.

    Appends skip existing rows, so they are idempotent and can be retried after a failure without a commit log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._root = Location(spark, path)
        self._reader = spark.read.schema(schema)

    def read(self) -> DataFrame:
        return (
            self._reader.parquet(self._root.uri).drop(_DAY)
            if self._root.exists()
            else self._reader.parquet()
        )

    def like(
        self,
        rows: DataFrame,
        keys: list[str],
        days: Iterable[str],
        among: Column | None = None,
    ) -> DataFrame:
        """Return all stored rows that match `rows` on `keys`, possibly with a few false positives.

        `rows` must be materialized and `keys` must include the pickup time. Only the partitions for `days`, the pickup
        days of `rows`, are scanned, and they are not shuffled. `among` is an additional filter on the stored rows. If
        it matches nothing, `rows` is not read.
        """
        partition_paths = [
            (self._root / f"{_DAY}={day}").uri for day in self._stored_days(days)
        ]
        existing_df = self._reader.parquet(*partition_paths)
        if among is not None:
            existing_df = existing_df.filter(among)
        if not partition_paths or (among is not None and existing_df.isEmpty()):
            return existing_df.limit(0)
        return possible_matches(existing_df, rows, keys)

    def add(
        self,
        rows: DataFrame,
        days: Iterable[str] | None = None,
        among: Column | None = None,
        all_new: bool = False,
    ) -> None:
        """Append the `rows` not already stored. `rows` must be distinct. A skewed day is written by multiple tasks.

        Optional hints reduce the work: `days` lists the pickup days of `rows`; `among` is a predicate they all satisfy,
        which lets Parquet skip files that cannot contain duplicates; and `all_new` skips deduplication entirely.
        If `all_new` is set or `days` is omitted, `rows` is read twice and should be materialized.
        """
        new_df = rows if all_new else self._unseen(rows, days, among)
        (
            new_df.withColumn(_DAY, F.to_date("pickup_ts"))
            .repartitionByRange("pickup_ts", F.xxhash64(*rows.columns))
            .sortWithinPartitions(_DAY, "pickup_ts")
            .write.parquet(self._root.uri, "append", _DAY)
        )

    def _unseen(
        self, rows: DataFrame, days: Iterable[str] | None, among: Column | None
    ) -> DataFrame:
        """Materialize and return the `rows` not yet stored. Only rows whose day partition exists can be duplicates."""
        existing_days = self._stored_days(
            [row.day for row in count_by_day(rows)] if days is None else days
        )
        overlap_df, new_df = materialize_split(
            rows, F.to_date("pickup_ts").isin(existing_days)
        )
        if not existing_days:
            return new_df
        existing_df = self.like(overlap_df, rows.columns, existing_days, among)
        return new_df.union(
            materialize(join_null_safe(overlap_df, existing_df, rows.columns, "anti"))
        )

    def _stored_days(self, days: Iterable[str]) -> list[str]:
        """Return the `days` that already have a partition."""
        return sorted(
            {
                folder.partition("=")[2] for folder in self._root.glob(f"{_DAY}=*")
            }.intersection(days)
        )
