"""Load CSV exports with schema drift into typed trip tables, and profile their columns."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.fleets import FLEETS, Fleet
from flagfall.operators.cleaning import union_fleets
from flagfall.operators.inspection import value_profile
from flagfall.sources.csv_columns import ExportedRecords, scan_all_columns
from flagfall.sources.csv_files import (
    CsvFiles,
    read_csv_files,
    report_unrecognised_files,
    scan_zones_csv,
)
from flagfall.sources.files import Location, TemporaryFolder
from flagfall.sources.json_results import ResultFolder, new_run_id
from flagfall.sources.tables import SCHEMAS, table_path
from flagfall.sources.workspace import scratch_scope

_TYPE_NAMES = {"bigint": "integer", "timestamp_ntz": "timestamp"}
_PROFILE_SCHEMA = """taxi_type string, column_name string, data_type string, n_rows bigint, n_values bigint,
    n_distinct bigint, value_total double"""


def load_csv_exports(
    spark: SparkSession,
    exports: Sequence[str] | CsvFiles,
    data_dir: str,
    zones_path: str | None = None,
) -> ResultFolder:
    """Load CSV folders or globs, and optionally the zone lookup file, into `data_dir` for use by any query.

    All records are kept, including malformed ones. Known columns get their declared types; extra ones stay strings.
    The tables are fully overwritten, so reloading the same exports changes only `delivered_at`, the load time in UTC.

    Returns this load's folder under `_loads`, with its `unrecognised_files` and any tables that it `replaced`.
    """
    files = (
        exports
        if isinstance(exports, CsvFiles)
        else read_csv_files(spark, list(exports))
    )
    load_folder = ResultFolder(Location(spark, data_dir) / f"_loads/{new_run_id()}")
    report_unrecognised_files(files, load_folder)
    staging = TemporaryFolder(load_folder.location, "_staging")
    with scratch_scope():
        known_types = {
            name: dtype
            for fleet in FLEETS
            for name, dtype in _declared_column_types(fleet).items()
            if name != "delivered_at"
        }
        records = scan_all_columns(files, known_types).stored()
        tables = {fleet.table: _build_raw_table(records, fleet) for fleet in FLEETS}
        if zones_path:
            tables["taxi_zones"] = scan_zones_csv(spark, zones_path).withColumnRenamed(
                "location_id", "locationid"
            )
        for name, table in tables.items():
            table.write.parquet((staging.location / name).uri)
    for name in tables:
        target = Location(spark, table_path(data_dir, name))
        if target.exists():
            target.rename_to(load_folder.location / "replaced" / name)
        (staging.location / name).rename_to(target)
    staging.remove()
    return load_folder


def describe_exports(files: CsvFiles) -> DataFrame:
    """Profile the cleaned, typed trips, returning one row per fleet and column with its type and value statistics."""
    trips = scan_all_columns(files).cleaned().stored()
    inferred_types = trips.infer_types()
    profiles = [files.lines.sparkSession.createDataFrame([], _PROFILE_SCHEMA).limit(0)]
    for fleet, table in trips.typed_tables(inferred_types).items():
        fleet_types = {
            name: inferred.kind
            for (taxi_type, name), inferred in inferred_types.items()
            if taxi_type == fleet.taxi_type
        }
        type_names = [
            fleet_types.get(name) or _TYPE_NAMES.get(spark_type, spark_type)
            for name, spark_type in table.dtypes
        ]
        data_type = F.map_from_arrays(F.lit(table.columns), F.lit(type_names))[
            F.col("column_name")
        ]
        profiles.append(
            value_profile(table).withColumns(
                {"taxi_type": F.lit(fleet.taxi_type), "data_type": data_type}
            )
        )
    return union_fleets(*profiles)


def _declared_column_types(fleet: Fleet) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[fleet.table])
    }


def _build_raw_table(records: ExportedRecords, fleet: Fleet) -> DataFrame:
    """Select a fleet's declared columns, then any extras. Exported names that collide with metadata get a prefix."""
    loaded_at = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    metadata = {"source_file": F.col("file_name"), "delivered_at": loaded_at}
    columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _declared_column_types(fleet).items()
    } | metadata
    for name in records.columns.get(fleet, []):
        columns[f"exported_{name}" if name in metadata else name] = F.col("fields")[
            name
        ]
    return records.of(fleet).select(
        *(column.alias(name) for name, column in columns.items())
    )
