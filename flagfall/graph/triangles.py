"""Triangle counting for local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.sources.workspace import materialize


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return (id, degree, triangles) for every node with a neighbour, treating edges as undirected.

    Each edge is oriented towards its higher-degree endpoint, so each triangle is found exactly once. Hubs then have
    almost no outgoing edges, which avoids enumerating all pairs of their neighbours.
    """
    undirected_edges = materialize(
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS low", "greatest(src, dst) AS high")
        .distinct()
    )
    degrees = (
        undirected_edges.selectExpr("explode(array(low, high)) AS id")
        .groupBy("id")
        .agg(F.count("*").alias("degree"))
    )
    oriented_edges = materialize(
        undirected_edges.join(degrees.toDF("low", "low_degree"), "low")
        .join(degrees.toDF("high", "high_degree"), "high")
        .selectExpr(
            "if(low_degree <= high_degree, low, high) AS a",
            "if(low_degree <= high_degree, high, low) AS b",
        )
    )
    triangles_per_node = (
        oriented_edges.join(oriented_edges.toDF("b", "c"), "b")
        .join(oriented_edges.toDF("a", "c"), ["a", "c"])
        .selectExpr("explode(array(a, b, c)) AS id")
        .groupBy("id")
        .agg(F.count("*").alias("triangles"))
    )
    return degrees.join(triangles_per_node, "id", "left").fillna(0, ["triangles"])
