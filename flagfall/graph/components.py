"""Connected and strongly connected components, each labelled with its smallest node id."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.graph.iteration import distinct_nodes, iterate_until_converged
from flagfall.operators.joins import broadcast_if_small, join_skew_safe
from flagfall.sources.workspace import (
    drop_materialized,
    materialize,
    replace_materialized,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node with an edge to another node, treating edges as undirected.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
    iteration shortens paths by a constant factor until every component is a star rooted at its smallest id. The root
    of a very large component is a hot key, so the joins are salted.
    """
    links = materialize(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS id", "least(src, dst) AS parent")
        .distinct()
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            min_parents = materialize(
                links.groupBy("id").agg(F.min("parent").alias("lowest"))
            )
            links = replace_materialized(links, step(links, min_parents))
            drop_materialized(min_parents)
    return links.selectExpr(
        "explode(array(id, parent)) AS id", "parent AS component"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    roles = links.selectExpr("stack(2, id, true, parent, false) AS (node, is_child)")
    return (
        roles.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood, including itself."""
    joined = join_skew_safe(
        links, lowest.withColumnRenamed("id", "parent"), ["parent"], ["id"], "left"
    )
    return joined.selectExpr("id", "coalesce(lowest, parent) AS parent")


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    joined = join_skew_safe(links, lowest, ["id"], ["parent"])
    return joined.selectExpr(
        "if(parent = lowest, id, parent) AS id", "lowest AS parent"
    ).distinct()


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node, grouping nodes that are mutually reachable along directed edges.

    Each node is labelled with its minimum upstream and downstream ids. If the two are equal, that id identifies its
    component. Other nodes can share a component only if both of their labels match, so edges between nodes with
    different labels are removed and the process repeats on the remaining subgraph.
    """
    remaining_edges = materialize(edges.select("src", "dst"))
    nodes = materialize(distinct_nodes(remaining_edges))
    resolved_batches = []
    while True:
        labels = _propagate_min_labels(remaining_edges)
        resolved_batches.append(
            labels.filter("upstream = downstream").selectExpr(
                "id", "upstream AS component"
            )
        )
        unresolved = labels.filter("upstream != downstream")
        out_edges = remaining_edges.join(
            unresolved.withColumnRenamed("id", "src"), "src"
        )
        same_label_edges = out_edges.join(
            unresolved.withColumnRenamed("id", "dst"), ["dst", "upstream", "downstream"]
        )
        remaining_edges = replace_materialized(
            remaining_edges, same_label_edges.select("src", "dst")
        )
        if remaining_edges.isEmpty():
            components = nodes.join(
                reduce(DataFrame.union, resolved_batches), "id", "left"
            )
            return components.selectExpr("id", "coalesce(component, id) AS component")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    # Self-loops preserve both of a node's labels between steps.
    arcs = materialize(
        edges.selectExpr(
            "stack(4, src, dst, true, false, dst, src, false, true, src, src, true, true, dst, dst, true, true)"
            " AS (id, target, forward, backward)"
        ).distinct()
    )
    hinted_arcs = broadcast_if_small(arcs)

    def propagate_labels(labels: DataFrame) -> DataFrame:
        upstream = "min(upstream) FILTER (WHERE forward)"
        downstream = "min(downstream) FILTER (WHERE backward)"
        self_loop_filter = "FILTER (WHERE forward AND backward)"
        return (
            labels.join(hinted_arcs, "id")
            .groupBy(F.col("target").alias("id"))
            .agg(
                F.expr(f"{upstream} AS upstream"),
                F.expr(f"{downstream} AS downstream"),
                F.expr(
                    f"{upstream} < min(upstream) {self_loop_filter} OR {downstream} < min(downstream) {self_loop_filter} AS changed"
                ),
            )
        )

    initial_labels = arcs.filter("forward AND backward").selectExpr(
        "id", "id AS upstream", "id AS downstream"
    )
    labels = iterate_until_converged(initial_labels, propagate_labels)
    drop_materialized(arcs)
    return labels
