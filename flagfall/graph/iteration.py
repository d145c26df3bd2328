"""Fixed-point iteration helpers for graph algorithms."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flagfall.sources.workspace import replace_materialized


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct source and destination nodes as an `id` column."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], steps_per_pass: int = 4
) -> DataFrame:
    """Apply `step` until no row is marked as `changed`.

    The state is materialized every `steps_per_pass` steps to truncate lineage and limit recomputation after an
    executor failure.
    """
    materialized = None
    while True:
        for _ in range(steps_per_pass):
            state = step(state)
        state = materialized = replace_materialized(materialized, state)
        if state.filter("changed").isEmpty():
            return state.drop("changed")
