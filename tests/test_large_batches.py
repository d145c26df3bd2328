"""Streaming jobs that keep per-trip state must not hold a large batch in a single task's memory."""

import pytest

from flagfall.streaming.reversals import FareReversals
from flagfall.streaming.trips import DistinctTrips
from tests.costs import measured

ROW_COUNT = 160_000
JOBS = [
    (DistinctTrips, 150_000),
    (FareReversals, 10_000),
]


@pytest.mark.parametrize(("job_type", "stored"), JOBS)
def test_partitioning_large_batch_reduces_task_memory_without_changing_result(
    spark, tmp_path, job_type, stored
):
    # Synthetic data: 150,000 trips, of which the first 5,000 are duplicated and then reversed.
    records_df = spark.range(ROW_COUNT, numPartitions=1).selectExpr(
        "concat('fleet ', id % 2) AS taxi_type",
        "timestampadd(SECOND, int(id % 5000), TIMESTAMP_NTZ '2023-03-01') AS pickup_ts",
        "timestampadd(SECOND, int(id % 5000), TIMESTAMP_NTZ '2023-03-01 00:10:00') AS dropoff_ts",
        "if(id < 150000, id DIV 5000, 0) AS pu_location_id",
        "nullif(id % 5, 0) AS do_location_id",
        "if(id % 4 = 0, double('NaN'), 1D) AS passenger_count",
        "if(id < 150000, 0D, double('-0.0')) AS trip_distance",
        "if(id < 155000, 10D, -10D) AS fare_amount",
        "TIMESTAMP_NTZ '2023-03-02' AS delivered_at",
    )

    def run_job(rows_per_task):
        job = job_type(spark, f"{tmp_path}/job-{rows_per_task}")
        job.rows_per_task = rows_per_task
        with measured(spark, tmp_path / f"log-{rows_per_task}") as metrics:
            job.write_batch(job.transform(records_df), 0)
        return job.result(), metrics.task_memory_bytes

    (baseline_df, baseline_bytes), (partitioned_df, partitioned_bytes) = run_job(
        ROW_COUNT
    ), run_job(ROW_COUNT // 16)
    assert partitioned_bytes < baseline_bytes / 2
    assert partitioned_df.count() == baseline_df.count() == stored
    assert partitioned_df.exceptAll(baseline_df).isEmpty()
