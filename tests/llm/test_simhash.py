import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flagfall.llm import gray_index, simhash
from flagfall.llm.gray_index import link_fingerprints
from flagfall.llm.simhash import drop_near_duplicates, near_duplicate_groups
from flagfall.sources.workspace import materialize
from tests.builders import make_df, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - 2)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def brute_force_similar_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.int64)
    is_similar = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.triu(is_similar, 1))
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 5), (3, 700), (1, 64), (6, 64), (0, 64)]
)
def test_index_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(4)
    hashes = [0, 2**63, 2**64 - 1] + [rng.getrandbits(64) for _ in range(300)]
    for step in range(1200):
        base_hash = hashes[5] if step % 3 == 0 else rng.choice(hashes)
        hashes.append(
            base_hash
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    fingerprints = sorted(set(map(signed, hashes)))
    df = materialize(make_df(spark, zip(fingerprints), "fingerprint bigint"))
    edges = link_fingerprints(df, distance, page_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, distance)
    )


def test_internal_nodes_prune_candidate_page_pairs(spark):
    fingerprints = materialize(
        spark.range(6000).selectExpr("xxhash64(id) AS fingerprint")
    )
    pages = materialize(gray_index._build_pages(fingerprints, 6000, 4, 20))
    assert pages.count() == 4 * 300
    assert gray_index._candidate_page_pairs(pages, 300, 3).count() < 4 * pages.count()


def test_groups_match_brute_force_for_edge_case_and_edited_texts(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(simhash, "_SHINGLES_PER_STEP", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "a b c d",
        "a a a a a b",
        generate_prose(99, 20_000),
    ]
    texts += [
        generate_prose(seed % 6, 600) + f" edit {seed // 12}" for seed in range(48)
    ]
    rows = list(enumerate(texts, -3))
    fingerprints = [reference_simhash(text) for text in texts]
    roots = find_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 3)
    )
    component_ids = {
        roots[fp]: doc_id for (doc_id, _), fp in reversed(list(zip(rows, fingerprints)))
    }
    groups = near_duplicate_groups(make_documents_df(spark, rows))
    expected = [
        (doc_id, fp, component_ids[roots[fp]])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert collect_rows(groups, "doc_id", "fingerprint", "component_id") == expected
    assert len(component_ids) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_prose(seed) for seed in range(4))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (3, b),
        (3, b),
        (3, c),
        (None, d),
        (None, d),
        (8, None),
        (9, " "),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_rows(deduplicated, "doc_id", "text") == sort_rows(
        [(2, a.upper()), (3, b), (3, c), (None, d), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
