"""Weighted PageRank."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.graph.iteration import distinct_nodes
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.workspace import materialize, replace_materialized

_STEPS_PER_PASS = 8
_STEP_PAIRS = list(combinations_with_replacement(range(_STEPS_PER_PASS), 2))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return (id, score) for a materialized table of (src, dst, weight) edges. Scores sum to 1.

    Dangling nodes teleport uniformly, so the scores are proportional to the solution of
    `score = 1 + damping * inflow`, and no step needs a global sum. Iteration stops when a step's relative L1 change
    is within `tolerance`. After each pass, reduced rank extrapolation combines its iterates into a better starting
    point for the next, as long as this beats the guaranteed convergence rate of plain iteration.
    """
    arcs = _build_transitions(edges, damping)
    score_history = arcs.filter("is_own").selectExpr(
        "id", f"array({1 / (1 - damping)!r}D) AS trail"
    )
    hinted_arcs = broadcast_if_small(arcs)
    materialized = None
    previous_residual = math.inf
    use_extrapolation = True
    deltas = [f"(trail[{step + 1}] - trail[{step}])" for step in range(_STEPS_PER_PASS)]
    products_sql = ", ".join(f"sum({deltas[i]} * {deltas[j]})" for i, j in _STEP_PAIRS)
    while True:
        for step in range(_STEPS_PER_PASS):
            score_history = _step(score_history, hinted_arcs, step)
        score_history = materialized = replace_materialized(materialized, score_history)
        total, residual, inner_products = score_history.selectExpr(
            f"coalesce(sum(trail[{_STEPS_PER_PASS}]), 1)",
            f"zeroifnull(sum(abs({deltas[-1]})))",
            f"array({products_sql})",
        ).first()
        if residual <= tolerance * total:
            return score_history.selectExpr(
                "id", f"trail[{_STEPS_PER_PASS}] / {total!r}D AS score"
            )
        use_extrapolation = (
            use_extrapolation
            and residual <= previous_residual * damping**_STEPS_PER_PASS
        )
        weights = (
            _extrapolation_weights(inner_products)
            if use_extrapolation
            else [0.0] * (_STEPS_PER_PASS - 1) + [1.0]
        )
        start_sql = " + ".join(
            f"{weight!r}D * trail[{step + 1}]" for step, weight in enumerate(weights)
        )
        score_history = score_history.selectExpr("id", f"array({start_sql}) AS trail")
        previous_residual = residual


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities from `id` to `target`. Zero-weight self-loops retain every node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src AS id",
        "dst AS target",
        f"{damping!r}D * weight / outflow AS share",
        "false AS is_own",
    )
    return materialize(
        transitions.union(distinct_nodes(edges).selectExpr("id", "id", "0D", "true"))
    )


def _step(score_history: DataFrame, arcs: DataFrame, step: int) -> DataFrame:
    """Compute each node's next score and append it to `trail`, its score history for the current pass."""
    previous_scores_sql = "".join(
        f"max(trail[{index}]) FILTER (WHERE is_own), " for index in range(step + 1)
    )
    return (
        score_history.join(arcs, "id")
        .groupBy(F.col("target").alias("id"))
        .agg(
            F.expr(
                f"array({previous_scores_sql}1 + sum(share * trail[{step}])) AS trail"
            )
        )
    )


def _extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Solve for weights summing to 1 that minimise the norm of a pass's combined deltas, given their inner products."""
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    for (i, j), product in zip(_STEP_PAIRS, inner_products):
        gram[i, j] = gram[j, i] = product
    weights = np.linalg.solve(
        gram + 1e-12 * np.diag(np.diag(gram)), np.ones(_STEPS_PER_PASS)
    )
    return (weights / weights.sum()).tolist()
