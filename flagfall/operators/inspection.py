"""Table profiling and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from flagfall.fleets import FLEETS, NUMERIC_COLUMN_MAPPING, TRIP_COLUMNS, Fleet
from flagfall.functions.columns import quoted
from flagfall.functions.numbers import is_finite
from flagfall.operators.cleaning import clean_trips, union_fleets
from flagfall.operators.ranking import preview_rows
from flagfall.operators.totals import count_trips
from flagfall.operators.zones import (
    DROPOFF_ZONE_COLUMNS,
    ENRICHED_COLUMNS,
    PICKUP_ZONE_COLUMNS,
    enrich_trips,
)


def table_profile(
    df: DataFrame,
    dtypes: Sequence[tuple[str, str]] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per column, with its position and data type and the table's row and column counts.

    Pass `dtypes` when `df` lacks the profiled table's columns, and `weight` when `df` holds pre-aggregated row counts.
    """
    dtypes = df.dtypes if dtypes is None else dtypes
    names, types = (F.lit(list(values)) for values in zip(*dtypes))
    return (
        count_trips(df, weight=weight)
        .select("trip_count", F.posexplode(names).alias("index", "column_name"))
        .select(
            F.expr("index + 1 AS position"),
            "column_name",
            F.get(types, "index").alias("data_type"),
            F.zeroifnull("trip_count").alias("n_rows"),
            F.lit(len(dtypes)).alias("n_columns"),
        )
    )


def value_profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count, distinct count and sum of finite numeric values."""
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr("NULL" if field.dataType == DoubleType() else quoted(field.name))
            .cast("string")
            .alias("text"),
            F.expr(
                quoted(field.name)
                if isinstance(field.dataType, NumericType)
                else "NULL"
            )
            .cast("double")
            .alias("x"),
        )
        for field in df.schema
    ]
    zero_counts = df.sparkSession.tvf.explode(F.lit(df.columns)).selectExpr(
        "col AS column_name", "0L AS count"
    )
    counts = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", "text", "x")
        .count()
    )
    has_value = F.expr("text IS NOT NULL OR x IS NOT NULL")
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(has_value, F.col("count")).otherwise(0)).alias("n_values"),
            F.count_if(has_value).alias("n_distinct"),
            F.sum(F.when(is_finite("x"), F.expr("x * count"))).alias("value_total"),
        )
    )


def enriched_source_rows(
    raw: DataFrame, fleet: Fleet, zones: DataFrame, truncate: bool = False
) -> DataFrame:
    """Return a fleet's valid trips with only their unmodified source columns, followed by the six zone columns."""
    required_columns = {
        fleet.pickup_column,
        fleet.dropoff_column,
        *NUMERIC_COLUMN_MAPPING,
    }
    with_source = raw.select(
        F.struct("*").alias("source"),
        *(name for name in raw.columns if name.lower() in required_columns)
    )
    enriched = enrich_trips(clean_trips(with_source, truncate=truncate), zones)
    return enriched.select("source.*", *PICKUP_ZONE_COLUMNS, *DROPOFF_ZONE_COLUMNS)


def enriched_table_profile(
    trips: DataFrame,
    zones: DataFrame,
    source_columns: Mapping[str, Sequence[tuple[str, str]]],
) -> DataFrame:
    """Profile each fleet's source and zone columns. `source_columns` maps each taxi type to (name, type) pairs."""
    enriched = enrich_trips(trips, zones)
    zone_columns = enriched.select(*PICKUP_ZONE_COLUMNS, *DROPOFF_ZONE_COLUMNS).dtypes

    def profile_fleet(taxi_type: str) -> DataFrame:
        fleet_trips = enriched.filter(F.col("taxi_type") == taxi_type)
        profile = table_profile(
            fleet_trips, [*source_columns[taxi_type], *zone_columns]
        )
        return profile.select(F.lit(taxi_type).alias("taxi_type"), "*")

    return union_fleets(*map(profile_fleet, source_columns))


def preview_enriched_trips(
    trips: DataFrame, zones: DataFrame, n: int = 20
) -> DataFrame:
    """Return each fleet's first `n` trips in a deterministic order. Zones are joined after the limit is applied."""
    projected = trips.select(*TRIP_COLUMNS)
    preview = union_fleets(
        *(
            preview_rows(projected.filter(F.col("taxi_type") == fleet.taxi_type), n)
            for fleet in FLEETS
        )
    )
    return enrich_trips(preview, zones).select(*ENRICHED_COLUMNS, "row_no")
