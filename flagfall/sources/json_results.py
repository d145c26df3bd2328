"""Read and write named JSON results, with one directory per run.

A small result is a single file, `<name>.json`, containing an array of flat objects, the format charts consume. A result
that scales with trip volume is a directory, `<name>/`, of JSON Lines files written in parallel. Null fields are always
written.
"""

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.columns import quoted
from flagfall.sources.files import Location, TemporaryFolder

MAX_ARRAY_RECORDS = 100_000

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


@dataclass(frozen=True)
class ArrayResult:
    """A small result, ordered by the integer column `position_column`, which is excluded from the output."""

    rows: DataFrame
    position_column: str | None = None


Results = Mapping[str, ArrayResult | DataFrame]


def new_run_id() -> str:
    """Return a UTC timestamp with a random suffix to avoid collisions. It omits colons, which break Hadoop paths."""
    return f"{datetime.now(UTC):%Y-%m-%d_%H-%M-%S}_{uuid.uuid4().hex[:8]}"


class ResultFolder:
    """A directory of named results, each published atomically."""

    def __init__(self, location: Location):
        self.location = location

    def is_published(self, name: str) -> bool:
        """`name` may lead through subfolders, as `summary/solo_share` does."""
        path = "/".join(map(_validate_name, name.split("/")))
        return (self.location / f"{path}.json").exists() or (
            self.location / path / "_PUBLISHED"
        ).exists()

    def publish(self, results: Results) -> None:
        """Write `results`, skipping any that are already published."""
        pending = {
            name: result
            for name, result in results.items()
            if not self.is_published(name)
        }
        write_json_arrays(
            {name: r for name, r in pending.items() if isinstance(r, ArrayResult)},
            self.location,
        )
        for name, result in pending.items():
            if isinstance(result, DataFrame):
                self._publish_lines(name, result)

    def publish_first_rows(self, name: str, df: DataFrame, limit: int) -> None:
        """Publish up to `limit` arbitrary rows as a JSON array, scanning only as much input as needed."""
        if not self.is_published(name):
            records = _as_records(name, ArrayResult(df)).take(limit)
            (self.location / f"{name}.json").write_text(
                f"[{', '.join(row.record for row in records)}]\n"
            )

    def _publish_lines(self, name: str, df: DataFrame) -> None:
        target = self.location / name
        if target.exists():
            target.rename_to(
                self.location / "_unfinished" / f"{name}-{uuid.uuid4().hex}"
            )
        df.write.json(target.uri, ignoreNullFields=False)
        # Write the marker last because object stores do not commit directories atomically.
        (target / "_PUBLISHED").write_text("")

    def read_arrays(self, names: Iterable[str], schema: str) -> DataFrame:
        """Read multiple array results in one scan, tagging each record with its `result_name`."""
        paths = [(self.location / f"{name}.json").uri for name in names]
        records = scan_json_results(self.location.spark, paths, schema)
        return records.selectExpr(
            "substring_index(_metadata.file_name, '.', 1) AS result_name", "*"
        )

    def read_lines(self, name: str, schema: str) -> DataFrame:
        return scan_json_results(
            self.location.spark, (self.location / name).uri, schema, arrays=False
        )


class RunFolder(ResultFolder):
    """The `taxi_data_<run_id>` directory under `output_dir`. Omit `run_id` to start a new run.

    The `summary` subdirectory holds summaries of the run's input, as opposed to analysis results.
    """

    def __init__(self, spark: SparkSession, output_dir: str, run_id: str | None = None):
        self.run_id = _validate_name(run_id or new_run_id())
        super().__init__(Location(spark, output_dir) / f"taxi_data_{self.run_id}")
        self.summary = ResultFolder(self.location / "summary")

    def begin(self, settings: Mapping) -> None:
        """Record the run's settings or, on restart, validate that they are unchanged."""
        marker = self.location / "_STARTED"
        if not marker.exists():
            marker.write_text(json.dumps(settings))
        elif (saved_settings := json.loads(marker.read_text())) != settings:
            raise ValueError(
                f"Run {self.run_id} was started with {saved_settings} and cannot go on with {settings}"
            )

    def complete(self, names: Iterable[str]) -> None:
        """Mark the run complete. Raise `RuntimeError` if any of `names` is not published."""
        names = sorted(names)
        if missing := [name for name in names if not self.is_published(name)]:
            raise RuntimeError(f"Run {self.run_id} has not published {missing}")
        if not self.is_complete():
            (self.location / "_COMPLETE").write_text(json.dumps(names))

    def is_complete(self) -> bool:
        return (self.location / "_COMPLETE").exists()


def sink_json_results(
    spark: SparkSession, results: Results, output_dir: str, run_id: str | None = None
) -> RunFolder:
    """Publish named results as a single run and mark it complete."""
    run = RunFolder(spark, output_dir, run_id)
    run.publish(results)
    run.complete(results)
    return run


def scan_json_results(
    spark: SparkSession, paths: str | list[str], schema: str, arrays: bool = True
) -> DataFrame:
    """Read JSON array or JSON Lines files with `schema`. Malformed input fails instead of producing null rows."""
    return spark.read.schema(schema).json(paths, multiLine=arrays, mode="FAILFAST")


def write_json_arrays(
    results: Mapping[str, ArrayResult],
    folder: Location,
    max_records: int = MAX_ARRAY_RECORDS,
) -> None:
    """Write each result to `<folder>/<name>.json` in a single Spark job. Each file is written atomically.

    Each array is built by a single task, so the job fails if a result exceeds `max_records` rows.
    """
    if not results:
        return
    records = reduce(
        DataFrame.union, (_as_records(name, result) for name, result in results.items())
    )
    row_num = F.row_number().over(
        Window.partitionBy("name").orderBy("position", "record")
    )
    error_message = F.concat(
        "name", F.lit(f" has over {max_records} records; publish it as JSON Lines")
    )
    arrays = (
        records.withColumn(
            "position",
            F.when(row_num <= max_records, row_num).otherwise(
                F.raise_error(error_message)
            ),
        )
        .groupBy("name")
        .agg(
            F.expr(
                "'[' || array_join(sort_array(collect_list(struct(position, record))).record, ', ') || ']'"
            )
        )
    )
    temp_folder = TemporaryFolder(folder, "_staging")
    staging = temp_folder.location / "arrays"
    arrays.write.partitionBy("name").text(staging.uri, compression="none")
    part_files = {
        unquote(path.split("/")[0].removeprefix("name=")): path
        for path in staging.glob("name=*/part-*")
    }
    for name in results:
        if name in part_files:
            (staging / part_files[name]).rename_to(folder / f"{name}.json")
        else:
            (folder / f"{name}.json").write_text("[]\n")
    temp_folder.remove()


def _as_records(name: str, result: ArrayResult) -> DataFrame:
    fields = ", ".join(
        quoted(column)
        for column in result.rows.columns
        if column != result.position_column
    )
    return result.rows.selectExpr(
        f"{name!r} AS name",
        f"bigint({quoted(result.position_column) if result.position_column else 0}) AS position",
        f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS record",
    )


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only letters, digits, '_' and '-'"
        )
    return name
