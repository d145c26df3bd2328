"""Apply resent files, which fully replace previously delivered versions, and diff the resulting reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small
from flagfall.operators.volumes import daily_counts
from flagfall.operators.zones import with_pickup_borough
from flagfall.sources.batch_table import BatchTable
from flagfall.sources.json_results import RunFolder, sink_json_results
from flagfall.sources.workspace import materialize

_DAILY_RESULT = "daily_borough_counts"
_DAILY_SCHEMA = "pickup_date date, borough string, trip_count bigint"


def _latest_versions(resent: DataFrame) -> DataFrame:
    versions = resent.groupBy("source_file").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return broadcast_if_small(materialize(versions), MAX_FILE_LIST_BYTES)


def apply_versions(original: DataFrame, resent: DataFrame) -> DataFrame:
    """Replace all original raw rows of each resent file with the rows of its latest version."""
    latest_versions = _latest_versions(resent)
    latest_rows = resent.join(latest_versions, ["source_file", "delivered_at"], "semi")
    return (
        original.join(latest_versions, "source_file", "anti")
        .unionByName(latest_rows)
        .select(*original.columns)
    )


class CorrectableTrips:
    """A merge-on-read table of a fleet's raw rows and their corrections, stored under `folder`.

    Resent versions are stored alongside the original rows and replace them at read time. The cost of a correction
    therefore scales with the resent files rather than the table, and it becomes visible atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._original = BatchTable(spark, f"{folder}/original")
        self._resent = BatchTable(spark, f"{folder}/resent")

    def store(self, raw: DataFrame) -> None:
        """Append original rows, skipping deliveries already stored (keyed by `source_file` and `delivered_at`)."""
        batch_id = self._original.next_batch()
        if batch_id > 1:
            (min_delivered_at,) = raw.select(
                F.min("delivered_at").cast("string")
            ).first()
            recent_rows = self._original.read().filter(
                F.col("delivered_at") >= F.lit(min_delivered_at).cast("timestamp_ntz")
            )
            existing_keys = materialize(
                recent_rows.select("source_file", "delivered_at").distinct()
            )
            raw = raw.join(
                broadcast_if_small(existing_keys, MAX_FILE_LIST_BYTES),
                existing_keys.columns,
                "anti",
            ).to(raw.schema)
        self._original.append(batch_id, raw.withColumn("resent", F.lit(False)))

    def apply(self, resent: DataFrame) -> None:
        """Append only versions newer than those stored, so that corrections are idempotent and order-independent."""
        batch_id = self._resent.next_batch()
        if batch_id > 1:
            stored_versions = _latest_versions(self._resent.read()).toDF(
                "held_file", "held_at"
            )
            resent = resent.join(
                stored_versions,
                F.expr("source_file = held_file AND delivered_at <= held_at"),
                "anti",
            )
        self._resent.append(batch_id, resent.withColumn("resent", F.lit(True)))

    def read(self) -> DataFrame:
        """Return the rows with corrections applied. The `resent` column flags rows that come from a correction."""
        original = self._original.read()
        return (
            original
            if self._resent.last_batch() is None
            else apply_versions(original, self._resent.read())
        )


def publish_daily_borough_counts(
    trips: DataFrame, zones: DataFrame, output_dir: str
) -> RunFolder:
    """Publish trip counts per day and pickup borough as a new run."""
    counts = daily_counts(with_pickup_borough(trips, zones), ["borough"])
    return sink_json_results(trips.sparkSession, {_DAILY_RESULT: counts}, output_dir)


def compare_runs(old_run: RunFolder, new_run: RunFolder) -> DataFrame:
    """Return the days and boroughs whose count differs between two runs of `publish_daily_borough_counts`."""
    old_counts, new_counts = (
        run.read_lines(_DAILY_RESULT, _DAILY_SCHEMA) for run in (old_run, new_run)
    )
    change_type = "CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END"
    return (
        old_counts.selectExpr("*", "true AS is_old")
        .union(new_counts.selectExpr("*", "false"))
        .groupBy("pickup_date", "borough")
        .agg(
            F.expr("sum(if(is_old, trip_count, 0)) AS old_count"),
            F.expr("sum(if(is_old, 0, trip_count)) AS new_count"),
        )
        .filter("old_count != new_count")
        .withColumn("change_type", F.expr(change_type))
    )
