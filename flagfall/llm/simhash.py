"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.graph.components import connected_components
from flagfall.llm.gray_index import link_fingerprints
from flagfall.llm.rows import (
    ROW_KEY,
    join_results,
    row_key,
    unpack_rows,
    anti_join_by_row_key,
)
from flagfall.llm.words import TokenizedTexts, hash_values, map_texts
from flagfall.operators.joins import join_skew_safe
from flagfall.sources.workspace import materialize, scratch_scope

_SHINGLES_PER_STEP = 2**18
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`. A bit is set if more than half of its shingles' XXH64 hashes have it set.

    A shingle is `shingle_size` consecutive words, ASCII-lowercased and joined by spaces. Every occurrence counts.
    A shorter text forms a single shingle, and a text without words has fingerprint zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> tuple[np.ndarray]:
        tokens = TokenizedTexts([text.lower() for text in texts])
        starts = np.flatnonzero(
            (tokens.remaining >= shingle_size) | (tokens.position == 0)
        )
        bit_counts = np.zeros((len(texts), 64))
        for chunk in np.array_split(starts, len(starts) // _SHINGLES_PER_STEP + 1):
            hashes = hash_values(
                tokens.phrases(chunk, np.minimum(tokens.remaining[chunk], shingle_size))
            )
            bit_counts += _count_set_bits(hashes, tokens.owner[chunk], len(texts))
        return (
            np.packbits(
                bit_counts > tokens.total(owner=tokens.owner[starts])[:, None] / 2
            ).view(np.int64),
        )

    return map_texts(lambda: compute_fingerprints, "fingerprint bigint")["fingerprint"]


def _count_set_bits(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Count how many of each text's hashes have each bit set, processing one byte at a time in memory order."""
    by_byte = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(owner * 256 + byte, minlength=n_texts * 256).reshape(-1, 256)
        for byte in by_byte
    )
    return np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each input row's key, `fingerprint`, `component_id`, `group_size` and `is_first` flag.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`, each identified by its
    smallest `doc_id`. Null and empty texts share fingerprint zero, which is matched like any other. Duplicate rows
    each get a result. Null ids sort last, so `component_id` is null only if every id in the group is null.
    """
    with scratch_scope() as keep:
        fingerprints = materialize(
            docs.select(*row_key(), simhash(shingle_size).alias("fingerprint"))
        )
        edges = link_fingerprints(
            materialize(fingerprints.select("fingerprint").distinct()), max_distance
        )
        components = materialize(
            connected_components(edges).toDF("fingerprint", "root")
        )
        with_roots = join_skew_safe(
            fingerprints, components, ["fingerprint"], ROW_KEY, "left"
        )
        members = keep(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *ROW_KEY)
    groups = members.groupBy("root").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("first")
    )
    first_key = F.coalesce("first", sort_key)
    return join_skew_safe(
        members, materialize(groups.filter("group_size > 1")), ["root"], ROW_KEY, "left"
    ).select(
        *ROW_KEY,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged copy of the first row in each group from `near_duplicate_groups`."""
    duplicates = near_duplicate_groups(docs, shingle_size, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = materialize(
        duplicates.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    deduped = anti_join_by_row_key(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return deduped
    first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return deduped.union(
        unpack_rows(
            join_results(docs, materialize(tied_keys), "left_semi")
            .groupBy(*ROW_KEY)
            .agg(first_row)
        )
    )
