"""Split records into accepted trips and quarantined rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import rejection_reason
from flagfall.sources.files import write_split

_RAW_TIME_COLUMNS = ("pickup_text", "dropoff_text")


@dataclass(frozen=True)
class QuarantineSplit:
    accepted: DataFrame
    quarantined: DataFrame


def split_records(records: DataFrame, output_dir: str) -> QuarantineSplit:
    """Write valid trips to `<output_dir>/verdict=accepted` and all others to `<output_dir>/verdict=quarantined`.

    Quarantined rows keep all columns, including raw timestamp strings and the rejection `reason`. One write produces
    both tables, so the source is read once and each row lands in exactly one. `output_dir` must not exist yet.
    """
    is_rejected = F.isnotnull("reason")
    classified = records.withColumn("reason", rejection_reason()).withColumns(
        {
            **{name: F.when(is_rejected, F.col(name)) for name in _RAW_TIME_COLUMNS},
            "verdict": F.when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    write_split(classified, output_dir, "verdict")
    stored = records.sparkSession.read.schema(classified.schema).parquet(output_dir)
    return QuarantineSplit(
        accepted=stored.filter("verdict = 'accepted'").drop(
            "verdict", "reason", *_RAW_TIME_COLUMNS
        ),
        quarantined=stored.filter("verdict = 'quarantined'").drop("verdict"),
    )
