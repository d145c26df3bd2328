import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from flagfall.graph.communities import detect_communities
from flagfall.graph.components import (
    connected_components,
    strongly_connected_components,
)
from flagfall.graph.pagerank import pagerank
from flagfall.graph.paths import all_pairs_shortest_paths
from flagfall.plans import network
from flagfall.plans.inputs import quantile_sql
from tests.builders import make_df, collect_rows
from tests.sql_oracle import run_sql

FLOWS_SQL = "SELECT pu_location_id, do_location_id, count(*) FROM routed GROUP BY 1, 2"


def to_adjacency_matrix(edges) -> tuple[list[int], np.ndarray]:
    ids = sorted({int(node) for src, dst, _ in edges for node in (src, dst)})
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        matrix[ids.index(src), ids.index(dst)] = weight
    return ids, matrix


def solve_pagerank(weights: np.ndarray) -> np.ndarray:
    n = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        weights, out_weights, out=np.full((n, n), 1 / n), where=out_weights > 0
    )
    return np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n))


def modularity(community_weights: np.ndarray) -> float:
    weight_fractions = community_weights / community_weights.sum()
    return np.trace(weight_fractions) - (weight_fractions.sum(axis=1) ** 2).sum()


def find_greedy_modularity_communities(weights: np.ndarray) -> np.ndarray:
    community_weights = weights.copy()
    while True:
        gains = (
            community_weights
            - np.outer(community_weights.sum(axis=0), community_weights.sum(axis=0))
            / community_weights.sum()
        )
        np.fill_diagonal(gains, 0)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            return community_weights
        community_weights[target] += community_weights[source]
        community_weights[:, target] += community_weights[:, source]
        community_weights[source] = community_weights[:, source] = 0


def test_zone_pagerank_matches_linear_system_solution(spark, awkward_dir):
    ids, weights = to_adjacency_matrix(run_sql(FLOWS_SQL, awkward_dir).values)
    actual_ids, pickups, scores = zip(
        *collect_rows(network.zone_pagerank(spark, awkward_dir))
    )
    assert (list(actual_ids), list(pickups)) == (ids, weights.sum(axis=1).tolist())
    np.testing.assert_allclose(scores, solve_pagerank(weights), rtol=1e-8)


def test_pagerank_handles_self_loop_cycle_and_dangling_node(spark):
    edges = [(1, 1, 5), (1, 2, 1), (2, 3, 1), (3, 2, 1), (1, 4, 2)]
    scores = dict(
        pagerank(
            make_df(spark, edges, "src bigint, dst bigint, weight bigint")
        ).collect()
    )
    ids, weights = to_adjacency_matrix(edges)
    assert scores == pytest.approx(dict(zip(ids, solve_pagerank(weights))), rel=1e-8)


def test_zone_fastest_paths_match_floyd_warshall(spark, small_dir):
    edges_pdf = run_sql(
        f"""SELECT pu_location_id, do_location_id, {quantile_sql("seconds", 50)} * 1000 + 1 FROM routed
        WHERE pu_location_id <> do_location_id AND seconds > 0 GROUP BY 1, 2 HAVING count(*) >= 3""",
        small_dir,
    )
    ids, distances = to_adjacency_matrix(edges_pdf.values)
    distances[distances == 0] = np.inf
    for via in range(len(ids)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    expected = [
        (ids[a], ids[b], *divmod(distances[a, b], 1000))
        for a, b in np.argwhere(distances < np.inf)
        if a != b
    ]
    assert collect_rows(network.zone_fastest_paths(spark, small_dir)) == expected


@pytest.mark.parametrize("unit", [1, 10**18])
def test_shortest_paths_break_cost_ties_by_fewest_hops(spark, unit):
    edges_df = make_df(
        spark,
        [(1, 2, unit), (2, 3, unit), (1, 3, 2 * unit), (2, 1, unit)],
        "src int, dst int, cost bigint",
    )
    assert collect_rows(all_pairs_shortest_paths(edges_df)) == [
        (1, 2, unit, 1),
        (1, 3, 2 * unit, 1),
        (2, 1, unit, 1),
        (2, 3, unit, 1),
    ]


def test_connected_components_of_a_long_shuffled_chain(spark):
    chain = random.Random(6).sample(range(10, 150), 140)
    edges_df = make_df(
        spark, [*pairwise(chain), (2, 1), (1, 2), (7, 7)], "src bigint, dst bigint"
    )
    assert collect_rows(connected_components(edges_df)) == [
        (1, 1),
        (2, 1),
        *((node, 10) for node in sorted(chain)),
    ]


def test_finds_strongly_connected_components_reachable_from_a_smaller_id(spark):
    edges_df = make_df(
        spark,
        [(1, 5), (5, 6), (6, 7), (7, 5), (7, 8), (8, 9), (9, 8), (9, 2)],
        "src bigint, dst bigint",
    )
    assert dict(strongly_connected_components(edges_df).collect()) == {
        1: 1,
        2: 2,
        5: 5,
        6: 5,
        7: 5,
        8: 8,
        9: 8,
    }


def test_zone_community_modularity_is_comparable_to_greedy_baseline(spark, small_dir):
    ids, flows = to_adjacency_matrix(
        run_sql(
            f"{FLOWS_SQL} HAVING pu_location_id <> do_location_id", small_dir
        ).values
    )
    weights = flows + flows.T
    actual_ids, trip_ends, labels = map(
        np.array, zip(*collect_rows(network.zone_communities(spark, small_dir)))
    )
    assert (actual_ids.tolist(), trip_ends.tolist()) == (
        ids,
        weights.sum(axis=1).tolist(),
    )
    assert all(label == actual_ids[labels == label].min() for label in labels)
    membership = labels[:, None] == np.unique(labels)
    assert (
        modularity(membership.T @ weights @ membership)
        >= modularity(find_greedy_modularity_communities(weights)) - 0.02
    )


def test_two_cliques_with_a_bridge_are_two_communities(spark):
    edges = [
        (a, b, 1)
        for clique in ((1, 2, 3, 4), (5, 6, 7, 8))
        for a, b in combinations(clique, 2)
    ] + [(4, 5, 1)]
    communities_df = detect_communities(
        make_df(spark, edges, "src bigint, dst bigint, weight bigint")
    )
    assert [
        community for _, community in collect_rows(communities_df, "id", "community")
    ] == [1, 1, 1, 1, 5, 5, 5, 5]
