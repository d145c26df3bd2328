"""Read CSV files with headers whose column layouts vary between files.

Spark's CSV reader binds fields by position, using one header for all files, so a file with a different column order
is silently misread. This module joins each line to its own file's header instead. Files are still split across
tasks, and the query plan does not depend on the number of layouts.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS, NUMERIC_COLUMN_MAPPING, TRIP_TYPES
from flagfall.functions.csv_fields import (
    field_value,
    split_fields,
    parse_field,
    infer_value_type,
    widest_type,
)
from flagfall.operators.joins import MAX_FILE_LIST_BYTES, broadcast_if_small
from flagfall.operators.zones import normalize_zones
from flagfall.session import reader_with_task_per_split
from flagfall.sources.json_results import ResultFolder
from flagfall.sources.workspace import materialize

log = logging.getLogger(__name__)

_IS_NOT_BLANK = "trim(line) != ''"
# The lower 33 bits of this ID are the row number within the partition.
_STARTS_FILE = (
    f"monotonically_increasing_id() % {2**33} = 0 AND _metadata.file_block_start = 0"
)


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, separated into headers and data lines.

    `headers` (file, file_name, header) has one row per file; `lines` (file, line) holds the non-blank data lines.
    `file` is the join key. `file_name` identifies the file in records and reports, and defaults to its full path.
    """

    headers: DataFrame
    lines: DataFrame


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> CsvFiles:
    """Read all files matching a directory, a glob or a list of either. The header scan reads one line per task."""
    text_df = reader_with_task_per_split(spark).text(paths, recursiveFileLookup=True)
    flagged_lines = text_df.selectExpr("_metadata.file_path", "value", _STARTS_FILE)
    # A union inherits the SparkSession of its left DataFrame.
    lines = (
        spark.range(0)
        .selectExpr("'' AS file", "'' AS line", "false AS is_header")
        .limit(0)
        .union(flagged_lines)
    )
    first_lines = _first_row_of_each_task(lines)
    headers = first_lines.filter("is_header").selectExpr(
        "file", "file AS file_name", "line AS header"
    )
    data_lines = lines.filter(f"NOT is_header AND {_IS_NOT_BLANK}")
    return CsvFiles(
        materialize(headers.hint("rebalance")), data_lines.drop("is_header")
    )


def _first_row_of_each_task(df: DataFrame) -> DataFrame:
    """Apply only the LocalLimit of `limit(1)`, without the GlobalLimit, so each task stops after its first row."""
    spark = df.sparkSession
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(
            spark._jsparkSession, df.limit(1)._jdf.logicalPlan().child()
        ),
        spark,
    )


def csv_files_from_lines(numbered_lines: DataFrame) -> CsvFiles:
    """Build `CsvFiles` from (file_name, line_no, line_text) rows. Each file's lowest-numbered line is its header."""
    lines = numbered_lines.selectExpr(
        "file_name AS file", "line_no", "line_text AS line"
    )
    headers = materialize(
        lines.groupBy("file").agg(
            F.min_by("line", "line_no").alias("header"),
            F.min("line_no").alias("header_no"),
        )
    )
    header_numbers = broadcast_if_small(headers.drop("header"), MAX_FILE_LIST_BYTES)
    data_lines = lines.join(header_numbers, "file").filter(
        f"line_no > header_no AND {_IS_NOT_BLANK}"
    )
    return CsvFiles(
        headers.selectExpr("file", "file AS file_name", "header"),
        data_lines.select("file", "line"),
    )


def trip_layouts(files: CsvFiles) -> DataFrame:
    """Return `headers` with the lowercased column `names` and the `taxi_type` inferred from them (null if unknown)."""
    names = F.transform(
        split_fields("header"), lambda field: F.lower(field_value(field))
    )
    fleet_matches = (
        F.when(
            (_index_of(fleet.pickup_column) >= 0)
            & (_index_of(fleet.dropoff_column) >= 0),
            fleet.taxi_type,
        )
        for fleet in FLEETS
    )
    return files.headers.withColumn("names", names).withColumn(
        "taxi_type", F.coalesce(*fleet_matches)
    )


def report_unrecognised_files(files: CsvFiles, folder: ResultFolder) -> DataFrame:
    """Publish as `unrecognised_files`, and return, the (file_name, header) of every file without a fleet's times."""
    name = "unrecognised_files"
    folder.publish(
        {
            name: trip_layouts(files)
            .filter("taxi_type IS NULL")
            .select("file_name", "header")
        }
    )
    skipped_files = folder.read_lines(name, "file_name string, header string")
    if not skipped_files.isEmpty():
        log.warning(
            "Skipping files that have neither fleet's time columns: see %s",
            (folder.location / name).uri,
        )
    return skipped_files


def scan_trips_csv(
    files: CsvFiles, extra_schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each trip file line into a record with `file_name`, fleet, raw timestamps and typed numeric columns.

    `extra_schema` maps additional columns to `string`, `bigint` or `double`. They are returned in the `fields` struct.

    Header matching is case-insensitive and uses the first occurrence of a duplicate name. Malformed lines are kept;
    missing, empty or unparseable fields become null. `report_unrecognised_files` lists the skipped files.
    """
    extra_schema = extra_schema or {}
    indexes = {
        "pickup_text": _index_by_fleet(
            {fleet.taxi_type: fleet.pickup_column for fleet in FLEETS}
        ),
        "dropoff_text": _index_by_fleet(
            {fleet.taxi_type: fleet.dropoff_column for fleet in FLEETS}
        ),
        **{name: _index_of(source) for source, name in NUMERIC_COLUMN_MAPPING.items()},
    }
    base_cols = [
        parse_field(name, TRIP_TYPES.get(name, "string")).alias(name)
        for name in indexes
    ]
    extra_cols = [
        parse_field(f"_{i}", extra_schema[name]).alias(name)
        for i, name in enumerate(extra_schema)
    ]
    indexes |= {f"_{i}": _index_of(name.lower()) for i, name in enumerate(extra_schema)}
    layouts = (
        trip_layouts(files)
        .filter("taxi_type IS NOT NULL")
        .withColumns(indexes)
        .drop("header", "names")
    )
    selected_fields = F.struct(*(F.get("fields", name).alias(name) for name in indexes))
    return (
        files.lines.join(broadcast_if_small(layouts, MAX_FILE_LIST_BYTES), "file")
        .withColumn("fields", split_fields("line"))
        # Emit the fields from a generator so each line is split only once, even when downstream filters use them.
        .select("file_name", "taxi_type", F.inline(F.array(selected_fields)))
        .select(
            "file_name",
            "taxi_type",
            *base_cols,
            *([_wide_struct(extra_cols).alias("fields")] if extra_cols else []),
        )
    )


def _wide_struct(columns: list[Column]) -> Column:
    """Build a struct wrapped in an identity `transform`, which halves the runtime of a wide scan.

    This excludes it from whole-stage codegen, whose method would otherwise be too large for the JVM to compile.
    """
    return F.transform(F.array(F.struct(*columns)), lambda struct: struct)[0]


def _index_of(name: str) -> Column:
    return F.array_position("names", name).cast("int") - 1


def _index_by_fleet(names: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("taxi_type") == taxi_type, _index_of(name))
            for taxi_type, name in names.items()
        )
    )


def infer_csv_schema(files: CsvFiles) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all of the column's values."""
    header_fields = files.headers.select(
        "file", F.posexplode(split_fields("header")).alias("index", "field")
    )
    column_stats = (
        files.lines.select(
            "file", F.posexplode(split_fields("line")).alias("index", "field")
        )
        .withColumn("value", field_value("field"))
        .groupBy("file", "index", infer_value_type("value").alias("kind"))
        .count()
        .filter("kind IS NOT NULL")
        .groupBy("file", "index")
        .agg(F.collect_list("kind").alias("kinds"), F.sum("count").alias("n_values"))
    )
    return header_fields.join(column_stats, ["file", "index"], "left").select(
        "file",
        F.expr("index + 1").alias("position"),
        field_value("field").alias("column_name"),
        widest_type("kinds").alias("data_type"),
        F.zeroifnull("n_values").alias("n_values"),
    )


def scan_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV with a header. Empty fields are null; quoted empty fields are empty strings."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, nullValue="\0"
    )
    return normalize_zones(raw_df)
