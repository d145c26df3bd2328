"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.graph.iteration import distinct_nodes, iterate_until_converged
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.workspace import materialize


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (src, dst, cost, hops) for each reachable pair of distinct nodes. Edge `cost` must be a positive integer.

    Runs Bellman-Ford from all sources at once, extending only the paths that improved in the previous step. Ties on
    cost are broken by fewest hops.
    """
    edges = materialize(edges)
    edge_count, total_cost = edges.selectExpr(
        "count(*)", "zeroifnull(sum(cast(cost AS decimal(38))))"
    ).first()
    # Pack cost and hops into one number, because taking the min of a struct forces a sort-based aggregation.
    base = edge_count + 2
    length_type = "bigint" if 2 * (total_cost + 1) * base < 2**63 else "decimal(38)"
    one_hop_paths = edges.selectExpr(
        "src",
        "dst",
        f"cast(cost AS {length_type}) * {base} + 1 AS length",
        "true AS changed",
    )
    # Zero-length self-loops preserve every path between steps, whether or not it changed.
    self_loops = distinct_nodes(edges).selectExpr(
        "id AS src", "id AS dst", "0 AS length", "explode(array(true, false))"
    )
    arcs = broadcast_if_small(
        materialize(
            one_hop_paths.union(self_loops).toDF("dst", "next", "leg", "changed")
        )
    )

    def relax_edges(paths: DataFrame) -> DataFrame:
        return (
            paths.join(arcs, ["dst", "changed"])
            .filter("src != next")
            .groupBy("src", F.col("next").alias("dst"))
            .agg(
                F.expr("min(length + leg) AS length"),
                F.expr(
                    "NOT min(length + leg) <=> min(length) FILTER (WHERE leg = 0) AS changed"
                ),
            )
        )

    paths = iterate_until_converged(one_hop_paths, relax_edges)
    return paths.selectExpr(
        "src", "dst", f"length DIV {base} AS cost", f"int(length % {base}) AS hops"
    )
