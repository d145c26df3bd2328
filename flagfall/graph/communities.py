"""Modularity-based community detection."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numbers import hashed_fraction
from flagfall.sources.workspace import (
    drop_materialized,
    materialize,
    replace_materialized,
)

# Move only a sample of nodes per iteration; otherwise neighbours could swap communities indefinitely.
_MOVE_FRACTION = 0.8
_MIN_MOVE_RATE = 0.2


def detect_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign each node to a community, returning (id, strength, community).

    `edges` must be a materialized table of undirected (src, dst, weight) edges with integer weights and no self-loops.

    As in the Louvain method, the algorithm alternates between merging communities and moving individual nodes to
    their best community. Updates run in parallel, so an iteration can lower modularity; it is then rolled back, and
    the next uses a lower sample rate. The search stops when an iteration changes modularity by less than `min_gain`.
    Sampling is hash-based, so results are deterministic. Each community is labelled with its smallest node id.
    """
    graph = _Graph(edges)
    membership = materialize(graph.singletons())
    best_modularity = -1.0
    sample_rate = 1.0
    for iteration in count():
        merged = materialize(
            graph.merge_communities(
                membership, hashed_fraction(iteration, "community") <= sample_rate
            )
        )
        candidate = replace_materialized(
            merged,
            graph.move_nodes(
                merged, hashed_fraction(iteration, "id") <= sample_rate * _MOVE_FRACTION
            ),
        )
        gain = graph.modularity(candidate) - best_modularity
        drop_materialized(membership if gain > 0 else candidate)
        if gain > 0:
            membership = candidate
            best_modularity = best_modularity + gain
        if gain < -min_gain and sample_rate > _MIN_MOVE_RATE:
            sample_rate /= 2
        elif gain < min_gain:
            break
    labels = membership.groupBy("community").agg(F.min("id").alias("name"))
    return membership.join(labels, "community").selectExpr(
        "id", "strength", "name AS community"
    )


class _Graph:
    """Community detection steps that operate on a materialized `membership` table of (id, strength, community)."""

    def __init__(self, edges: DataFrame):
        self.arcs = edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (id, neighbour)", "weight"
        )
        (self.weight,) = self.arcs.selectExpr("coalesce(sum(weight), 1)").first()

    def singletons(self) -> DataFrame:
        return self.arcs.groupBy("id").agg(
            F.sum("weight").alias("strength"), F.col("id").alias("community")
        )

    def modularity(self, membership: DataFrame) -> float:
        internal_weight, sum_squared_strengths = (
            self._ties(membership)
            .groupBy("community")
            .agg(
                F.sum("weight").alias("total"),
                F.expr("sum(if(community = other, weight, 0)) AS inside"),
            )
            .selectExpr(
                "zeroifnull(sum(inside))",
                "zeroifnull(sum(cast(total AS decimal(19)) * total))",
            )
            .first()
        )
        return (
            internal_weight / self.weight - int(sum_squared_strengths) / self.weight**2
        )

    def merge_communities(self, membership: DataFrame, is_sampled: Column) -> DataFrame:
        """Merge each sampled community into its highest-affinity neighbour, if that is larger by total strength."""
        strengths = _community_strengths(membership)
        affinity = f"(weight - double(total) * other_total / {self.weight}) / sqrt(double(total) * other_total)"
        is_larger = "array(other_total, other) > array(total, community)"
        merges = (
            self._ties(membership)
            .filter(is_sampled & F.expr("community != other"))
            .groupBy("community", "other")
            .agg(F.sum("weight").alias("weight"))
            .join(strengths, "community")
            .join(strengths.toDF("other", "other_total"), "other")
            .selectExpr(
                "community", "other", f"{affinity} AS bond", f"{is_larger} AS is_larger"
            )
            .groupBy("community")
            .agg(F.expr("max(struct(bond, is_larger, other)) AS best"))
            .filter("best.bond > 0 AND best.is_larger")
        )
        joined = membership.join(merges, "community", "left")
        return joined.selectExpr(
            "id", "strength", "coalesce(best.other, community) AS community"
        )

    def move_nodes(self, membership: DataFrame, is_sampled: Column) -> DataFrame:
        """Assign each sampled node to the current or neighbouring community with the highest modularity gain."""
        no_move_candidates = membership.selectExpr(
            "*", "community AS other", "0L AS weight"
        )
        gain = f"weight - double(strength) * (total - if(other = community, strength, 0)) / {self.weight}"
        return (
            self._ties(membership)
            .filter(is_sampled)
            .unionByName(no_move_candidates)
            .groupBy("id", "strength", "community", "other")
            .agg(F.sum("weight").alias("weight"))
            .join(_community_strengths(membership).toDF("other", "total"), "other")
            .groupBy("id", "strength")
            .agg(
                F.expr(
                    f"max_by(other, struct({gain}, other = community, other)) AS community"
                )
            )
        )

    def _ties(self, membership: DataFrame) -> DataFrame:
        """Join each arc to its source node's membership and its neighbour's community (`other`)."""
        neighbour_communities = membership.selectExpr(
            "id AS neighbour", "community AS other"
        )
        return (
            self.arcs.join(membership, "id")
            .join(neighbour_communities, "neighbour")
            .drop("neighbour")
        )


def _community_strengths(membership: DataFrame) -> DataFrame:
    return membership.groupBy("community").agg(F.sum("strength").alias("total"))
