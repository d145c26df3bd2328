"""Taxi fleet definitions and the cleaned trip schema."""

from collections.abc import Iterable
from dataclasses import dataclass

# Cleaned trip schema. Sources have no primary key, so these columns also serve as the deduplication key.
TRIP_TYPES = {
    "taxi_type": "string",
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)
ROUTE_COLUMNS = ("pu_location_id", "do_location_id")

# Maps the lowercase numeric source columns shared by both fleets to their names in the cleaned schema.
NUMERIC_COLUMN_MAPPING = {
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
}


@dataclass(frozen=True)
class Fleet:
    """A taxi fleet, identified by the names of its pickup and dropoff timestamp columns."""

    name: str
    pickup_column: str
    dropoff_column: str

    @property
    def taxi_type(self) -> str:
        return f"{self.name}_taxi"

    @property
    def table(self) -> str:
        return f"{self.name}_trips"


YELLOW = Fleet("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = Fleet("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
FLEETS = (YELLOW, GREEN)


def detect_fleet(columns: Iterable[str]) -> Fleet:
    """Return the first fleet whose pickup and dropoff columns are both in `columns` (case-insensitive)."""
    names = {column.lower() for column in columns}
    for fleet in FLEETS:
        if {fleet.pickup_column, fleet.dropoff_column} <= names:
            return fleet
    expected = " or ".join(
        f"{fleet.pickup_column} and {fleet.dropoff_column}" for fleet in FLEETS
    )
    raise ValueError(
        f"Not a trip table: expected the time columns {expected}, but found {sorted(names)}"
    )


def trip_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema string for `columns`. Columns outside the cleaned trip schema default to `string`."""
    return ", ".join(f"{name} {TRIP_TYPES.get(name, 'string')}" for name in columns)
