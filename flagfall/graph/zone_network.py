"""Graph analytics on the zone network. Trips are read once and aggregated to one edge per route before iterating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.graph.communities import detect_communities
from flagfall.graph.components import strongly_connected_components
from flagfall.graph.iteration import distinct_nodes
from flagfall.graph.pagerank import pagerank
from flagfall.graph.paths import all_pairs_shortest_paths
from flagfall.graph.triangles import triangle_counts
from flagfall.operators.quantiles import WIDE_BUCKET_WIDTH, exact_quantiles
from flagfall.operators.routes import route_counts, trips_with_duration
from flagfall.sources.workspace import materialize

_IS_INTER_ZONE = "pu_location_id != do_location_id"


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return materialize(route_counts(trips).toDF("src", "dst", "weight"))


def _filter_main_flows(flows: DataFrame, share_denominator: int) -> DataFrame:
    """Keep flows with at least 1/`share_denominator` of their origin's trips, capping out-degree at `share_denominator`."""
    outflow = flows.groupBy("src").agg(F.sum("weight").alias("outflow"))
    return (
        flows.join(outflow, "src")
        .filter(f"weight * {share_denominator:d} >= outflow")
        .select("src", "dst")
    )


def zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each location, with edges weighted by trip count."""
    flows = _build_flow_edges(trips)
    pickups = flows.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("pickups")
    )
    scored = pagerank(flows, damping).join(pickups, "id", "left")
    return scored.selectExpr(
        "id AS location_id", "zeroifnull(pickups) AS pickups", "score"
    )


def zone_flow_components(trips: DataFrame, share_denominator: int = 20) -> DataFrame:
    """Group locations into the strongly connected components of the main-flow graph."""
    flows = _build_flow_edges(trips.filter(_IS_INTER_ZONE))
    main_flows = _filter_main_flows(flows, share_denominator)
    # Two-hop edges halve the search iterations and add at most `share_denominator` squared edges per location.
    two_hop_edges = (
        main_flows.toDF("src", "via")
        .join(main_flows.toDF("via", "dst"), "via")
        .filter("src != dst")
        .drop("via")
    )
    components = strongly_connected_components(
        main_flows.union(two_hop_edges).distinct()
    )
    all_nodes = distinct_nodes(flows).join(components, "id", "left")
    members = all_nodes.selectExpr(
        "id AS location_id", "coalesce(component, id) AS component_id"
    )
    sizes = members.groupBy("component_id").agg(
        F.count("location_id").alias("component_size")
    )
    return members.join(sizes, "component_id").select(
        "location_id", "component_id", "component_size"
    )


def zone_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times over routes with at least `min_trips`, weighted by median duration."""
    medians = exact_quantiles(
        trips_with_duration(trips.filter(_IS_INTER_ZONE)),
        "seconds",
        {"cost": 0.5},
        ROUTE_COLUMNS,
        WIDE_BUCKET_WIDTH,
    )
    edges = (
        medians.filter(F.col("count") >= min_trips)
        .select(*ROUTE_COLUMNS, "cost")
        .toDF("src", "dst", "cost")
    )
    return all_pairs_shortest_paths(edges).toDF(
        "from_location_id", "to_location_id", "total_seconds", "legs"
    )


def zone_triangles(trips: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Compute each location's degree, triangle count and local clustering coefficient in the main-flow graph."""
    flows = _build_flow_edges(trips.filter(_IS_INTER_ZONE))
    counts = distinct_nodes(flows).join(
        triangle_counts(_filter_main_flows(flows, share_denominator)), "id", "left"
    )
    return counts.fillna(0, ["degree", "triangles"]).selectExpr(
        "id AS location_id",
        "degree",
        "triangles",
        "try_divide(2 * triangles, degree * (degree - 1)) AS clustering",
    )


def zone_communities(trips: DataFrame) -> DataFrame:
    """Detect communities of locations whose trips mostly stay within the community."""
    return detect_communities(_build_flow_edges(trips.filter(_IS_INTER_ZONE))).toDF(
        "location_id", "trip_ends", "community_id"
    )
