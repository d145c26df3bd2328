from pyspark.sql import functions as F

from flagfall.jobs.quarantine import split_records
from flagfall.operators.cleaning import normalize_fleet
from flagfall.sources.workspace import materialize
from tests.builders import raw_row, make_raw_df
from tests.costs import measured


def test_split_records_does_not_buffer_rows_in_memory(spark, tmp_path):
    raw_df = make_raw_df(spark, [raw_row(), raw_row("no time")])
    records_df = normalize_fleet(
        materialize(raw_df.withColumn("copy", F.expr("explode(sequence(1, 10000))")))
    )
    original_conf = spark.conf.getAll
    with measured(spark, tmp_path / "log") as metrics:
        split = split_records(records_df, f"{tmp_path}/split")
    assert split.accepted.count() == split.quarantined.count() == 10_000
    assert metrics.task_memory_bytes == 0
    assert spark.conf.getAll == original_conf
