"""Link 64-bit fingerprints within a small Hamming distance using a hierarchical index in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Neighbours in Gray order share most of their leading bits. Each node of a tree built over that order stores a `mask` of
the bits on which all its fingerprints agree, and the `pattern` of those bits. Masks only grow towards the leaves, so
the distance between two nodes never decreases. Once it exceeds the threshold, that pair of subtrees is pruned.

The upper levels are traversed with Spark joins, down to pages of bounded size. The levels within a pair of pages are
traversed in a single task. To compare each page only with its neighbours, one tree is built per block of bits, with
that block rotated to the front. Fingerprints within distance d match exactly on at least one of d + 1 blocks, so each
tree can prune on any difference in its leading block.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.ranking import with_row_index
from flagfall.sources.workspace import materialize

_UPPER_FANOUT = 16
_LOWER_FANOUT = 4
_PAIRS_PER_STEP = 2**15
_SIGN_BIT = -(2**63)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, page_size: int = 2**15
) -> DataFrame:
    """Return edges (src, dst) with the same connected components as the graph of all pairs within `max_distance` bits.

    `fingerprints` must be materialized and hold distinct `fingerprint` values. Each pair of pages emits a spanning
    forest instead of all matching pairs, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(
            f"The distance must lie between 0 and 63 bits, not {max_distance}"
        )
    n_fingerprints = fingerprints.count()
    pages = materialize(
        _build_pages(fingerprints, max(n_fingerprints, 1), max_distance + 1, page_size)
    )
    page_pairs = materialize(
        _candidate_page_pairs(pages, -(-n_fingerprints // page_size), max_distance)
    )
    members = pages.select("lead", "node", "members")
    left_pages = members.toDF("lead", "left", "left_members").join(
        broadcast_if_small(page_pairs), ["lead", "left"]
    )
    joined_pages = left_pages.join(
        members.toDF("lead", "right", "right_members").hint("merge"), ["lead", "right"]
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lead_mask, left, right in zip(*batch.columns):
                edges = _spanning_forest(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    lead_mask.as_py(),
                    max_distance,
                )
                yield pa.record_batch(edges, names=["src", "dst"])

    return joined_pages.select("lead", "left_members", "right_members").mapInArrow(
        find_edges, "src bigint, dst bigint"
    )


def _build_pages(
    fingerprints: DataFrame, n_fingerprints: int, n_trees: int, page_size: int
) -> DataFrame:
    """Sort the fingerprints in Gray order for each tree and split them into pages.

    Returns (lead, node, members, all_set, any_set), where `lead` identifies a tree by the mask of its leading block.
    """
    block_bounds = [64 * tree // n_trees for tree in range(n_trees + 1)]
    ranked = fingerprints.select(
        "fingerprint",
        F.inline(
            F.array(*(_rotate_fingerprint(*block) for block in pairwise(block_bounds)))
        ),
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_order = ranked.withColumn("rank", F.col("rank").bitwiseXOR(_SIGN_BIT))
    return (
        with_row_index(unsigned_order, ["lead", "rank"], "place")
        .groupBy(
            "lead", F.expr(f"place % {n_fingerprints:d} DIV {page_size:d} AS node")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, fingerprint))).fingerprint AS members"
            ),
            F.bit_and("fingerprint").alias("all_set"),
            F.bit_or("fingerprint").alias("any_set"),
        )
    )


def _rotate_fingerprint(start: int, stop: int) -> Column:
    """Rotate the fingerprint so that bits [`start`, `stop`), counted from the most significant bit, come first."""
    lead_mask = int(np.uint64((1 << 64 - start) - (1 << 64 - stop)).view(np.int64))
    rotated = F.shiftleft("fingerprint", start).bitwiseOR(
        F.shiftrightunsigned("fingerprint", (64 - start) % 64)
    )
    return F.struct(
        F.lit(lead_mask).cast("bigint").alias("lead"), rotated.alias("rank")
    )


def _candidate_page_pairs(
    pages: DataFrame, pages_per_tree: int, max_distance: int
) -> DataFrame:
    """Return the page pairs (lead, left, right) that remain after pruning at the upper tree levels."""
    pages_per_node = [1]
    while pages_per_node[0] * _UPPER_FANOUT < pages_per_tree:
        pages_per_node.insert(0, pages_per_node[0] * _UPPER_FANOUT)
    diff_bits = "(left_pattern ^ right_pattern) & left_mask & right_mask"
    pairs = pages.filter("node = 0").selectExpr("lead", "node AS left", "node AS right")
    for n_pages in pages_per_node:
        nodes = materialize(
            pages.groupBy("lead", F.expr(f"node DIV {n_pages} AS node"))
            .agg(
                F.expr("~(bit_and(all_set) ^ bit_or(any_set)) AS mask"),
                F.expr("bit_and(all_set) AS pattern"),
            )
            .withColumn("parent", F.expr(f"node DIV {_UPPER_FANOUT}"))
        )
        for side in ("left", "right"):
            children = nodes.toDF(
                "lead", side, f"{side}_mask", f"{side}_pattern", "parent"
            )
            pairs = pairs.withColumnRenamed(side, "parent").join(
                broadcast_if_small(children), ["lead", "parent"]
            )
            pairs = pairs.drop("parent")
        pairs = pairs.filter(
            f"left <= right AND {diff_bits} & lead = 0 AND bit_count({diff_bits}) <= {max_distance:d}"
        ).select("lead", "left", "right")
    return pairs


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, lead_mask: int, max_distance: int
) -> list[np.ndarray]:
    """Run union-find on two pages and return edges from each linked fingerprint to the smallest in its component."""
    members, member_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    roots = np.arange(len(members))
    for left_indices, right_indices in _find_close_pairs(
        left, right, lead_mask, max_distance
    ):
        endpoints = np.stack(
            [member_indices[left_indices], member_indices[len(left) + right_indices]]
        )
        while (
            endpoints := roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
        ).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_non_root = roots != np.arange(len(members))
    return [members[is_non_root], members[roots[is_non_root]]]


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, lead_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching pairs by traversing both page trees depth first, in bounded batches of nodes."""
    height = 1
    while _LOWER_FANOUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    same_page = left[0] == right[0]
    left_child, right_child = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    stack = [(height - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, left_parents, right_parents = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        left_nodes = (left_parents[:, None] * _LOWER_FANOUT + left_child).ravel()
        right_nodes = (right_parents[:, None] * _LOWER_FANOUT + right_child).ravel()
        is_valid = (
            (left_nodes < len(left_masks))
            & (right_nodes < len(right_masks))
            & ((left_nodes <= right_nodes) | ~same_page)
        )
        left_nodes, right_nodes = left_nodes[is_valid], right_nodes[is_valid]
        diff_bits = (
            (left_patterns[left_nodes] ^ right_patterns[right_nodes])
            & left_masks[left_nodes]
            & right_masks[right_nodes]
        )
        is_close = (diff_bits & lead_mask == 0) & (
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )
        left_nodes, right_nodes = left_nodes[is_close], right_nodes[is_close]
        if level == 0:
            yield left_nodes, right_nodes
        else:
            batches = (
                slice(start, start + _PAIRS_PER_STEP)
                for start in range(0, len(left_nodes), _PAIRS_PER_STEP)
            )
            stack += [
                (level - 1, left_nodes[batch], right_nodes[batch]) for batch in batches
            ]


def _build_tree_levels(
    members: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the node masks and patterns for each level of a page's tree, starting from the leaves."""
    levels, all_set, any_set = [], members, members
    for _ in range(height):
        levels.append((~(all_set ^ any_set), all_set))
        group_starts = np.arange(0, len(all_set), _LOWER_FANOUT)
        all_set = np.bitwise_and.reduceat(all_set, group_starts)
        any_set = np.bitwise_or.reduceat(any_set, group_starts)
    return levels
