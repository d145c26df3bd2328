"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window into a set of short shingles. A document
that contains a window contains all of its shingles, so a single shingle is a sufficient prefix to use as the join key.
The rarest one in the corpus is chosen. Candidate pairs are filtered by position, to check that the window fits within
the document, and then verified word by word. The result is exact.

A word is a run of ASCII letters, digits and any non-ASCII characters. Matching is case-insensitive for A-Z only.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.expressions import ascii_lower, text_or_empty
from flagfall.llm.rows import ROW_KEY, row_key, anti_join_by_row_key
from flagfall.llm.sieve import (
    PLACE_FIELDS,
    build_bloom_filter,
    might_contain,
    bloom_positions,
)
from flagfall.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    to_list_array,
    map_texts,
)
from flagfall.operators.joins import broadcast_if_small, join_null_safe, join_skew_safe
from flagfall.sources.workspace import materialize, scratch_scope

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle_size: int = 3
) -> DataFrame:
    """Return the row key, `n_words`, sorted `hit_words` and sorted matching `item_ids` for each input row.

    `benchmark` must have `item_id` and `text` columns. Every run of `window` consecutive words in an item is searched
    for, and shorter items must match in full. `hit_words` holds the zero-based positions of the words in any match.
    Null and empty texts have no words, in either input. Duplicate rows each get a result. Duplicate items count once,
    and an item with a null id contributes to `hit_words` but not to `item_ids`. `shingle_size` only affects
    performance, not the result.
    """
    shingle_size = min(shingle_size, window)
    with scratch_scope() as materialize_output:
        item_windows = materialize(_benchmark_windows(benchmark, window))
        window_shingles = materialize(_passage_shingles(item_windows, shingle_size))
        widths = [
            width for (width,) in window_shingles.select("width").distinct().collect()
        ]
        prefixes = materialize(_rarest_shingles(window_shingles, docs, widths))

        margin = window - shingle_size
        scanned = materialize_output(
            docs.select(
                *row_key(), _prefilter_shingles(prefixes, widths, margin).alias("scan")
            )
        )
        candidates = join_skew_safe(
            scanned.select(*ROW_KEY, F.inline("scan.found")),
            prefixes,
            ["shingle"],
            ROW_KEY,
        )
        matches = materialize_output(
            _summarise_occurrences(
                materialize(_verify_candidates(candidates, margin)), item_windows
            )
        )
    return join_null_safe(scanned, broadcast_if_small(matches), ROW_KEY, "left").select(
        *ROW_KEY,
        "scan.n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, and return the rest unchanged."""
    contamination = find_contamination(docs, benchmark, window)
    return anti_join_by_row_key(
        docs,
        materialize(contamination.filter(F.size("hit_words") > 0).select(*ROW_KEY)),
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (item_id, passage) rows, where a passage is a window's words joined by spaces."""
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(
            ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
        ).alias("words"),
    )
    passages = _word_ngrams(F.least(F.size("words"), F.lit(window)))
    return (
        items.filter("size(words) > 0")
        .select("item_id", F.explode(passages).alias("passage"))
        .distinct()
    )


def _passage_shingles(item_windows: DataFrame, shingle_size: int) -> DataFrame:
    """Explode each distinct passage into one row per `shingle`, with its `width` and its `offset` in the passage."""
    return (
        item_windows.select("passage")
        .distinct()
        .withColumn("words", F.split("passage", " "))
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_size)))
        .select(
            "passage",
            "width",
            F.posexplode(_word_ngrams(F.col("width"))).alias("offset", "shingle"),
        )
        .withColumn("shingle", F.col("shingle").cast("binary"))
    )


def _word_ngrams(length: Column) -> Column:
    """Build the n-grams of the `words` column. Uses indexing because `slice` would copy the whole array per n-gram."""

    def ngram_at(start: Column) -> Column:
        return F.array_join(
            F.transform(
                F.sequence(start, start + length - 1), lambda i: F.col("words")[i]
            ),
            " ",
        )

    return F.transform(F.sequence(F.lit(0), F.size("words") - length), ngram_at)


def _rarest_shingles(
    window_shingles: DataFrame, docs: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select the (shingle, offset) with the lowest corpus frequency for each passage."""
    doc_shingles = docs.select(
        F.explode_outer(
            _prefilter_shingles(window_shingles, widths, margin=0)["found"]["shingle"]
        ).alias("shingle")
    )
    sort_key = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    return (
        window_shingles.join(doc_shingles.groupBy("shingle").count(), "shingle", "left")
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
        .select(
            "passage",
            "rarest.shingle",
            "rarest.offset",
            F.size(F.split("passage", " ")).alias("length"),
        )
    )


def _verify_candidates(candidates: DataFrame, margin: int) -> DataFrame:
    """Filter candidate (document shingle, passage) pairs to those where the whole passage matches."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    in_bounds = (start >= 0) & (length - F.col("offset") <= F.col("remaining"))
    start_in_context = F.least("position", F.lit(margin)) - F.col("offset")
    words = F.slice(
        F.split(F.col("context").cast("string"), " "), start_in_context + 1, length
    )
    return candidates.filter(
        F.when(in_bounds, F.array_join(words, " ") == F.col("passage"))
    ).select(*ROW_KEY, "passage", start.alias("start"), length)


def _summarise_occurrences(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    hit_positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    hit_words = occurrences.groupBy(*ROW_KEY).agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words")
    )
    item_matches = join_skew_safe(occurrences, item_windows, ["passage"], ROW_KEY)
    item_ids = item_matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return join_null_safe(hit_words, item_ids, ROW_KEY)


def _prefilter_shingles(
    target_shingles: DataFrame, widths: Sequence[int], margin: int
) -> Column:
    """Return a struct of each text's `n_words` and its candidate shingles (`found`).

    Each candidate includes up to `margin` words of context on either side. A Bloom filter on `target_shingles` keeps
    nearly all other shingles out of the join, with no false negatives.
    """
    bloom_filter = target_shingles.sparkSession.sparkContext.broadcast(
        _build_shingle_bloom_filter(target_shingles, widths)
    )

    def filter_shingles(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        words = TokenizedTexts([text.translate(LETTERS_AND_DIGITS) for text in texts])
        is_candidate = np.zeros((len(words.ids), max(widths, default=0) + 1), bool)
        for width in widths:
            starts, hashes = words.shingles(width)
            is_candidate[starts[might_contain(bloom_filter.value, hashes)], width] = (
                True
            )
        starts, lengths = np.nonzero(is_candidate)
        position = words.position[starts]
        remaining = words.remaining[starts]
        left_margin = np.minimum(position, margin)
        context = words.phrases(
            starts - left_margin, left_margin + np.minimum(remaining, lengths + margin)
        )
        candidates = pa.StructArray.from_arrays(
            [words.phrases(starts, lengths), position, remaining, context],
            ["shingle", "position", "remaining", "context"],
        )
        return words.counts, to_list_array(
            candidates, words.total(owner=words.owner[starts])
        )

    candidate_type = (
        "struct<shingle: binary, position: int, remaining: int, context: binary>"
    )
    return map_texts(
        lambda: filter_shingles, f"n_words bigint, found array<{candidate_type}>"
    )


def _build_shingle_bloom_filter(
    target_shingles: DataFrame, widths: Sequence[int]
) -> np.ndarray:
    def compute_positions(shingles: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(shingles)
        hashes = np.zeros(len(shingles), np.uint64)
        for width in sorted(widths):
            starts, width_hashes = words.shingles(width)
            hashes[words.owner[starts]] = width_hashes
        return bloom_positions(hashes)

    positions = target_shingles.select(
        map_texts(lambda: compute_positions, PLACE_FIELDS, "shingle").alias("place")
    )
    return build_bloom_filter(positions.select("place.*"))
