"""Detect exact duplicate trips and near-duplicates with slightly different timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS, TRIP_COLUMNS
from flagfall.functions.columns import window_by
from flagfall.functions.rules import has_route
from flagfall.functions.times import from_wall_seconds, wall_seconds
from flagfall.graph.components import connected_components
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.workspace import materialize

_MATCH_COLUMNS = ("taxi_type", *ROUTE_COLUMNS, "trip_distance", "fare_amount")
_CELLS_PER_TILE = 512


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its number of `copies` and its earliest delivery time."""
    return trips.groupBy(*TRIP_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("delivered_at").alias("first_delivered_at")
    )


def near_duplicate_trip_groups(trips: DataFrame, tolerance: int = 60) -> DataFrame:
    """Find groups of records that match on fleet, route, distance and fare, but differ in at least one timestamp.

    Two records match if both their pickups and their drop-offs are at most `tolerance` seconds apart; each group is a
    connected component of matches. To avoid a record-level self-join, records are bucketed into a grid of pickup time
    by drop-off time, with cells small enough that all records in a cell match. Only adjacent cells are compared.
    """
    return (
        _grouped_cells(trips, tolerance)
        .groupBy(*_MATCH_COLUMNS, "group")
        .agg(
            F.expr("min(array_min(slices.pickup)) AS first_pickup"),
            F.expr("max(array_max(slices.pickup)) AS last_pickup"),
            F.expr("min(array_min(slices.first_dropoff)) AS first_dropoff"),
            F.expr("max(array_max(slices.last_dropoff)) AS last_dropoff"),
            F.sum("records").alias("records"),
        )
        .filter("first_pickup < last_pickup OR first_dropoff < last_dropoff")
        .select(
            *_MATCH_COLUMNS,
            from_wall_seconds("first_pickup").alias("first_pickup_ts"),
            from_wall_seconds("last_dropoff").alias("last_dropoff_ts"),
            "records",
        )
    )


def near_duplicate_members(trips: DataFrame, tolerance: int = 60) -> DataFrame:
    """Return all near-duplicates, plus a few singletons, with their `group`. Expects materialized, distinct trips."""
    cells = materialize(
        _grouped_cells(trips, tolerance).select(*_MATCH_COLUMNS, "x", "y", "group")
    )
    members = _assign_grid_cells(trips, tolerance).join(
        broadcast_if_small(cells), [*_MATCH_COLUMNS, "x", "y"]
    )
    return members.select(*trips.columns, "group")


def _grouped_cells(trips: DataFrame, tolerance: int) -> DataFrame:
    """Return the cells that may contain matching records, with their `slices`, `records` count and `group` ID."""
    cells = materialize(
        _drop_isolated_slices(_slices(trips, tolerance), tolerance)
        .groupBy(*_MATCH_COLUMNS, "x", "y")
        .agg(
            F.expr(
                "collect_list(struct(pickup, first_dropoff, last_dropoff)) AS slices"
            ),
            F.sum("records").alias("records"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    with_components = cells.join(
        connected_components(_build_cell_edges(cells, tolerance)), "id", "left"
    )
    return with_components.withColumn("group", F.coalesce("component", "id"))


def _assign_grid_cells(trips: DataFrame, tolerance: int) -> DataFrame:
    """Keep trips that have a route, adding `pickup` and `dropoff` in seconds and the grid cell (x, y)."""
    pickup = wall_seconds("pickup_ts")
    dropoff = wall_seconds("dropoff_ts")
    cell_size = tolerance + 1
    return trips.filter(has_route()).withColumns(
        {
            "pickup": pickup,
            "dropoff": dropoff,
            "x": F.floor(pickup / cell_size),
            "y": F.floor(dropoff / cell_size),
        }
    )


def _slices(trips: DataFrame, tolerance: int) -> DataFrame:
    """Aggregate to one row per cell (x, y) and pickup second, so a cell has at most `tolerance + 1` rows."""
    return (
        _assign_grid_cells(trips, tolerance)
        .groupBy(*_MATCH_COLUMNS, "x", "y", "pickup")
        .agg(
            F.min("dropoff").alias("first_dropoff"),
            F.max("dropoff").alias("last_dropoff"),
            F.count("*").alias("records"),
        )
    )


def _drop_isolated_slices(slices: DataFrame, tolerance: int) -> DataFrame:
    """Prune slices that cannot have a match, using one sort per grid tile. This removes nearly all slices."""
    tiled = slices.withColumns(
        {f"tile_{axis}": F.floor(F.col(axis) / _CELLS_PER_TILE) for axis in "xy"}
    )
    tile_window = window_by(*_MATCH_COLUMNS, "tile_x", "tile_y").orderBy("pickup")
    pickup = F.col("pickup")
    min_gap = F.least(
        pickup - F.lag(pickup).over(tile_window),
        F.lead(pickup).over(tile_window) - pickup,
    )
    on_tile_boundary = " OR ".join(
        f"pmod({axis} + 1, {_CELLS_PER_TILE}) < 2" for axis in "xy"
    )
    return tiled.withColumn("nearest", min_gap).filter(
        f"nearest <= {tolerance:d} OR records > 1 OR {on_tile_boundary}"
    )


def _build_cell_edges(cells: DataFrame, tolerance: int) -> DataFrame:
    """Build edges (src, dst) between adjacent cells that contain a matching pair of records."""
    # Edges are undirected, so checking four of the eight neighbours covers every adjacent pair.
    neighbours_expr = (
        "stack(4, x, y + 1, x + 1, y - 1, x + 1, y, x + 1, y + 1) AS (x, y)"
    )
    shifted_cells = cells.selectExpr(
        *_MATCH_COLUMNS, neighbours_expr, "id AS src", "slices AS near"
    )
    match_condition = (
        f"abs(a.pickup - b.pickup) <= {tolerance:d} "
        f"AND greatest(a.first_dropoff - b.last_dropoff, b.first_dropoff - a.last_dropoff) <= {tolerance:d}"
    )
    return (
        shifted_cells.join(cells, [*_MATCH_COLUMNS, "x", "y"])
        .filter(f"exists(near, a -> exists(slices, b -> {match_condition}))")
        .selectExpr("src", "id AS dst")
    )
