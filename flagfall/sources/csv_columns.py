"""Read all header columns from CSV exports and infer their types from the data."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS, NUMERIC_COLUMN_MAPPING, Fleet
from flagfall.functions.csv_fields import infer_value_type, widest_type
from flagfall.operators.cleaning import filter_valid_records, parse_timestamps
from flagfall.sources.csv_files import CsvFiles, scan_trips_csv, trip_layouts
from flagfall.sources.workspace import materialize

_SHORT_VALUE_BYTES = 6


@dataclass(frozen=True)
class InferredType:
    """A column's kind (`integer`, `double`, `timestamp` or `string`) and the Spark type that fits all its values."""

    kind: str = "string"
    spark_type: str = "string"


InferredTypes = Mapping[tuple[str, str], InferredType]


@dataclass(frozen=True)
class ExportedRecords:
    """The `records` from `scan_trips_csv`, with all source columns in `fields`, and the column names per fleet."""

    records: DataFrame
    columns: Mapping[Fleet, list[str]]

    def cleaned(self, truncate: bool = False) -> "ExportedRecords":
        """Return a copy with timestamps parsed and invalid trips filtered out."""
        return replace(
            self, records=filter_valid_records(parse_timestamps(self.records), truncate)
        )

    def stored(self) -> "ExportedRecords":
        """Return a materialized copy that can be reused without reparsing the files."""
        return replace(self, records=materialize(self.records, "taxi_type"))

    def of(self, fleet: Fleet) -> DataFrame:
        return self.records.filter(F.col("taxi_type") == fleet.taxi_type)

    def infer_types(self) -> InferredTypes:
        """Infer the narrowest type for each column not cast during cleaning, keyed by (taxi type, column name)."""
        extra_columns = {
            fleet.taxi_type: set(names) - _cleaned_column_mapping(fleet).keys()
            for fleet, names in self.columns.items()
        }
        if not (names := sorted(set().union(*extra_columns.values()))):
            return {}
        values = F.posexplode(
            F.array(*(F.col("fields")[name] for name in names))
        ).alias("at", "value")
        # Short values repeat often, so deduplicate them in the first aggregation before inferring their types.
        is_short = F.octet_length("value") <= _SHORT_VALUE_BYTES
        keys = F.when(is_short, F.col("value")).alias("short"), F.when(
            ~is_short, infer_value_type("value")
        ).alias("kind")
        kinds = F.collect_set(F.coalesce("kind", infer_value_type("short")))
        # Integers that could overflow a bigint keep the `integer` kind but use a wider Spark type.
        spark_type_expr = """CASE WHEN kind = 'timestamp' THEN 'timestamp_ntz' WHEN kind != 'integer' THEN kind
            WHEN longest <= 18 THEN 'bigint' WHEN longest <= 38 THEN 'decimal(38)' ELSE 'double' END"""
        types = (
            self.records.select("taxi_type", values)
            .groupBy("taxi_type", "at", *keys)
            .agg(F.max(F.octet_length("value")).alias("longest"))
            .groupBy("taxi_type", F.lit(names)[F.col("at")].alias("name"))
            .agg(widest_type(kinds).alias("kind"), F.max("longest").alias("longest"))
            .selectExpr("taxi_type", "name", "kind", spark_type_expr)
        )
        return {
            row[:2]: InferredType(*row[2:])
            for row in types.collect()
            if row.name in extra_columns[row.taxi_type]
        }

    def typed_tables(self, types: InferredTypes) -> dict[Fleet, DataFrame]:
        """Return each fleet's `cleaned` trips with source column names. Columns with no inferred type stay strings."""

        def cast_column(fleet: Fleet, name: str) -> Column:
            if cleaned_name := _cleaned_column_mapping(fleet).get(name):
                return F.col(cleaned_name)
            return F.col("fields")[name].try_cast(
                types.get((fleet.taxi_type, name), InferredType()).spark_type
            )

        return {
            fleet: self.of(fleet).select(
                *(cast_column(fleet, name).alias(name) for name in names)
            )
            for fleet, names in self.columns.items()
        }


def scan_all_columns(
    files: CsvFiles, types: Mapping[str, str] | None = None
) -> ExportedRecords:
    """Read every column found in any trip file header, with lowercase names. Columns not in `types` are strings."""
    header_columns = (
        trip_layouts(files)
        .selectExpr("taxi_type", "posexplode(names) AS (at, name)")
        .dropna()
    )
    min_positions = (
        header_columns.groupBy("taxi_type", "name")
        .agg(F.min("at").alias("at"))
        .collect()
    )
    sorted_columns = sorted(min_positions, key=lambda row: (row.at, row.name))
    columns = {
        fleet: [row.name for row in sorted_columns if row.taxi_type == fleet.taxi_type]
        for fleet in FLEETS
    }
    records = scan_trips_csv(
        files,
        {row.name: (types or {}).get(row.name, "string") for row in sorted_columns},
    )
    return ExportedRecords(
        records, {fleet: names for fleet, names in columns.items() if names}
    )


def _cleaned_column_mapping(fleet: Fleet) -> dict[str, str]:
    """Map the source columns that are cast during cleaning to their names in the cleaned schema."""
    return {
        fleet.pickup_column: "pickup_ts",
        fleet.dropoff_column: "dropoff_ts",
        **NUMERIC_COLUMN_MAPPING,
    }
