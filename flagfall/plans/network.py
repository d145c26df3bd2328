"""Graph queries over the zone-to-zone trip network."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.graph import zone_network
from flagfall.plans.inputs import WITH_TRIPS, load_trips

_WITH_FLOWS = f"""{WITH_TRIPS}, flows AS (
    SELECT pu_location_id AS a, do_location_id AS b, count(*) AS n, sum(count(*)) OVER (PARTITION BY a) AS outflow
    FROM routed WHERE pu_location_id <> do_location_id GROUP BY 1, 2
), places AS (SELECT a AS location_id FROM flows UNION SELECT b FROM flows)"""


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank in the trip graph."""
    return zone_network.zone_pagerank(load_trips(spark, data_dir))


def zone_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components in the graph of major zone-to-zone flows."""
    return zone_network.zone_flow_components(load_trips(spark, data_dir))


ZONE_FLOW_COMPONENTS_SQL = f"""{_WITH_FLOWS}, reach (a, b) AS (
    SELECT location_id, location_id FROM places
    UNION SELECT r.a, f.b FROM reach r JOIN flows f ON f.a = r.b AND f.n * 20 >= f.outflow
)
SELECT there.a AS location_id, min(there.b) AS component_id, count(*) AS component_size
FROM reach there JOIN reach back ON back.a = there.b AND back.b = there.a GROUP BY 1
"""


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fastest travel times between zones as all-pairs shortest paths over observed routes."""
    return zone_network.zone_fastest_paths(load_trips(spark, data_dir))


def zone_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's triangle count and local clustering coefficient in the graph of frequent routes."""
    return zone_network.zone_triangles(load_trips(spark, data_dir))


ZONE_TRIANGLES_SQL = f"""{_WITH_FLOWS}, links AS (
    SELECT a, b FROM flows WHERE n * 100 >= outflow UNION SELECT b, a FROM flows WHERE n * 100 >= outflow
)
SELECT *, triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM (
    SELECT location_id, (SELECT count(*) FROM links WHERE a = location_id) AS degree,
        (
            SELECT count(*) FROM links x JOIN links y ON y.a = x.a JOIN links z ON z.a = x.b AND z.b = y.b
            WHERE x.a = location_id AND x.b < y.b
        ) AS triangles
    FROM places
)
"""


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected zones in the trip graph."""
    return zone_network.zone_communities(load_trips(spark, data_dir))
