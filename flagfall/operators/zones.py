"""Zone lookup normalization and enrichment of trips with pickup and drop-off zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import TRIP_COLUMNS
from flagfall.functions.columns import quoted
from flagfall.operators.joins import broadcast_if_small

PICKUP_ZONE_COLUMNS = ("pickup_borough", "pickup_zone", "pickup_service_zone")
DROPOFF_ZONE_COLUMNS = ("dropoff_borough", "dropoff_zone", "dropoff_service_zone")
ENRICHED_COLUMNS = (*TRIP_COLUMNS, *PICKUP_ZONE_COLUMNS, *DROPOFF_ZONE_COLUMNS)

_ATTRIBUTES = ("borough", "zone_name", "service_zone")
_SOURCE_NAMES = {"locationid": "location_id", "zone": "zone_name"}


def normalize_zones(raw: DataFrame) -> DataFrame:
    """Normalize the lookup to (location_id, borough, zone_name, service_zone), matching names case-insensitively."""
    source_columns = {
        _SOURCE_NAMES.get(column.lower(), column.lower()): quoted(column)
        for column in raw.columns
    }
    if missing := [
        name for name in ("location_id", *_ATTRIBUTES) if name not in source_columns
    ]:
        raise ValueError(f"Not a zone lookup: {missing} are missing from {raw.columns}")
    return raw.selectExpr(
        f"try_cast({source_columns['location_id']} AS bigint) AS location_id",
        *(f"string({source_columns[name]}) AS {name}" for name in _ATTRIBUTES),
    )


def look_up_zone(
    df: DataFrame, zones: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Left join zone attributes, given as `new_name="lookup_column"`, on the location id column `key`.

    Rows with a null or unmatched id are kept with null attributes.
    """
    lookup = zones.selectExpr(
        "location_id AS _zone_id",
        *(f"{name} AS {alias}" for alias, name in attributes.items()),
    )
    return df.join(
        broadcast_if_small(lookup), F.expr(f"{quoted(key)} = _zone_id"), "left"
    ).drop("_zone_id")


def join_pickup_zone(
    trips: DataFrame, zones: DataFrame, key: str = "pu_location_id"
) -> DataFrame:
    return look_up_zone(
        trips, zones, key, **dict(zip(PICKUP_ZONE_COLUMNS, _ATTRIBUTES))
    )


def join_dropoff_zone(
    trips: DataFrame, zones: DataFrame, key: str = "do_location_id"
) -> DataFrame:
    return look_up_zone(
        trips, zones, key, **dict(zip(DROPOFF_ZONE_COLUMNS, _ATTRIBUTES))
    )


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the borough, zone and service zone for both the pickup and drop-off locations."""
    return join_dropoff_zone(join_pickup_zone(trips, zones), zones)


def with_pickup_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup borough as `borough`."""
    return look_up_zone(df, zones, "pu_location_id", borough="borough")
