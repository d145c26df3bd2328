"""Kneser-Ney bigram language models, one per text class, backed by a counts table of any size.

Each model discounts its own counts and backs off in this order: bigram counts, continuation counts (the number of
distinct words that precede a word), stem counts (the number of distinct words with the same prefix), and counts shared
by all classes. The shared counts are the mass removed by discounting, so a rare phrase has a similar probability in
every model, regardless of the class it was observed in.

Counts for the most frequent keys are broadcast, so most words are scored map-side. For the remaining words, each block
of texts fetches the rare counts it needs from the table. Neither path omits any counts.

Hashed bigrams are several times larger than the source text, so counting and fetching run in multiple passes, each of
which frees its disk space before the next. The number of passes is bounded, so the cost is linear in the input size.
Hashes do not compress, so frequent words are dictionary-encoded for the bigram shuffle.
"""

import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.rows import ROW_KEY, join_results, pack_rows, row_key
from flagfall.llm.sieve import (
    PLACE_FIELDS,
    build_bloom_filter,
    might_contain,
    bloom_positions,
)
from flagfall.llm.words import (
    LETTERS_AND_DIGITS,
    TextFunction,
    TokenizedTexts,
    to_list_array,
    combine_hashes,
    hash_values,
    map_texts,
    use_small_batches,
)
from flagfall.operators import joins
from flagfall.session import held_setting
from flagfall.sources.workspace import (
    drop_materialized,
    shuffle_cleanup_scope,
    materialize,
    scratch_scope,
)

# A bigram seen in at most this many texts of a class contributes only through backoff. With a discount below 1, benign
# bigrams that happen to occur in one toxic text score as toxic, and fewer toxic texts are detected.
_PAIR_DISCOUNT = 2
_BACKOFF_DISCOUNT = 1
_STEM_CHARS = 4
# Pseudocount added to each context and assigned to backoff, so bigrams with a rare context carry little weight.
_CONTEXT_PRIOR = 1000
_TIERS_PER_DOUBLING = 8
# Every bigram partition contains much of the vocabulary, so each task pre-aggregates up to this many partitions before
# shuffling the word counts.
_PARTITIONS_PER_TASK = 32

# Dictionary codes fit in two bytes. The dictionary is built from a text sample of about this size, and the sample does
# not affect the counts.
_MAX_CODES = 2**16 - 1
_CODE_SAMPLE_BYTES = 2**22

_COUNTING_PASSES = 3
# Documents are hashed into buckets. Each pass takes enough buckets that the words needing a table lookup come to about
# `_SHARE_PER_PASS` of all words, or `_WORDS_PER_PASS` if that is larger.
_DOCUMENT_PARTS = 32
_SHARE_PER_PASS = 0.03
_WORDS_PER_PASS = 1_000_000

# A bigram is a pair of 64-bit hashes: the previous word (the context) and the word, whose low half is its stem's hash.
_PAIR = ("context", "word")
_PAIR_TYPE = "struct<context: bigint, word: bigint>"
_STEM_BITS = 32
_STEM_MASK = 2**_STEM_BITS - 1
_LEVELS = _PAIRS, _CONTEXTS, _WORDS, _STEMS = [0, 1, 2, 3]

# Maps word probabilities, with one row per class, to one score per word.
WordMeasure = Callable[[np.ndarray], np.ndarray]


def count_ngrams(examples: DataFrame, classes: Mapping[str, Column]) -> DataFrame:
    """Return materialized n-gram counts by (level, key). Each class is defined by a predicate, and classes may overlap.

    Depending on the level, `seen_<class>` is a bigram's document frequency, the sum of those frequencies for a context,
    the number of distinct bigrams ending in a word, or the number of distinct words with a stem. `kept_<class>` is the
    discounted count. A bigram discounted to zero still contributes to its context and word, but gets no row of its own.
    """
    class_flags = (
        predicate.cast("int").alias(f"in_{name}") for name, predicate in classes.items()
    )
    with scratch_scope() as materialize_output, shuffle_cleanup_scope(
        examples.sparkSession
    ), use_small_batches(examples.sparkSession):
        texts = materialize(examples.select("text", *class_flags))
        n_passes = 1 if joins.is_small(texts) else _COUNTING_PASSES
        key_dictionary = (
            _frequent_keys(texts) if n_passes > 1 else np.empty(0, np.int64)
        )
        with _use_smaller_partitions(examples.sparkSession):
            partial_counts = [
                materialize_output(
                    _count_partition(
                        texts, classes, partition, n_passes, key_dictionary
                    )
                )
                for partition in range(n_passes)
            ]
        counts = reduce(DataFrame.union, partial_counts)
        words = counts.where(F.col("level") == _WORDS)
        is_context = F.col("level") == _CONTEXTS
        stems = words.withColumns(
            {"level": F.lit(_STEMS), "key": F.col("key").bitwiseAND(_STEM_MASK)}
        )
        return counts.where(~is_context).union(
            materialize_output(
                _sum_by_level(counts.where(is_context).union(stems), classes)
            )
        )


class KneserNey:
    """Kneser-Ney models for the given `classes`, built from the output of `count_ngrams`.

    Up to `max_broadcast_bytes` of counts are broadcast. The limit only affects performance, not the result.
    """

    def __init__(
        self, counts: DataFrame, classes: Sequence[str], max_broadcast_bytes: int
    ):
        raw_cols, discounted_cols = (
            [f"{prefix}_{name}" for name in classes] for prefix in ("seen", "kept")
        )
        self.columns = {
            _PAIRS: discounted_cols,
            _CONTEXTS: raw_cols + discounted_cols,
            _WORDS: discounted_cols,
            _STEMS: raw_cols + discounted_cols,
        }
        # A context or word discounted to zero has the same probabilities as an unseen one.
        is_needed = (F.col("level") == _STEMS) | (sum(map(F.col, discounted_cols)) > 0)
        tier = F.when(
            is_needed,
            F.floor(_TIERS_PER_DOUBLING * F.log2(1 + sum(map(F.col, raw_cols)))),
        ).alias("tier")
        float_cols = (F.col(name).cast("float") for name in raw_cols + discounted_cols)
        self.entries = counts.where(is_needed).select("level", "key", tier, *float_cols)

        sum_exprs = (F.sum(name).alias(name) for name in raw_cols + discounted_cols)
        summary = (
            counts.groupBy("level", tier)
            .agg(F.count("*").alias("entries"), *sum_exprs)
            .toArrow()
            .to_pandas()
        )
        self.totals = (
            summary.groupby("level")
            .sum()
            .reindex(_LEVELS, fill_value=0)[["entries", *raw_cols, *discounted_cols]]
        )
        size_bytes = summary["entries"] * [
            8 + 4 * len(self.columns[level]) for level in summary["level"]
        ]
        cumulative_bytes = (
            size_bytes.groupby(summary["tier"])
            .sum()
            .sort_index(ascending=False)
            .cumsum()
        )
        max_rare_tier = int(
            max(
                cumulative_bytes.index[cumulative_bytes > max_broadcast_bytes],
                default=-1,
            )
        )

        self.has_rare_entries = max_rare_tier >= 0
        is_rare = F.col("tier") <= max_rare_tier
        frequent_entries = [
            self._collect(self.entries.where(~is_rare), level) for level in _LEVELS
        ]
        self.rare_entries = self.entries.where(is_rare).drop("tier")
        bloom_filter = (
            _build_entry_bloom_filter(self.rare_entries)
            if self.has_rare_entries
            else None
        )
        self.broadcast = counts.sparkSession.sparkContext.broadcast(
            (frequent_entries, bloom_filter)
        )

    def sum_words(self, docs: DataFrame, **measures: WordMeasure) -> DataFrame:
        """Return the packed documents with `n_words` and each of the `measures` summed over the text's words."""
        scan_expr = F.inline(F.array(self._scan(measures)))
        if not self.has_rare_entries:
            return pack_rows(docs, scan_expr)
        bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_DOCUMENT_PARTS))
        with scratch_scope() as materialize_output, shuffle_cleanup_scope(
            docs.sparkSession
        ), use_small_batches(docs.sparkSession):
            pass_results, first_bucket, n_buckets = [], 0, 1
            while first_bucket < _DOCUMENT_PARTS:
                scanned = materialize(
                    docs.where(
                        bucket.between(first_bucket, first_bucket + n_buckets - 1)
                    ).select(*row_key(), scan_expr)
                )
                pass_results.append(materialize(self._settle(scanned, measures)))
                first_bucket, n_buckets = first_bucket + n_buckets, _parts_per_pass(
                    scanned, n_buckets
                )
                drop_materialized(scanned)
            # Duplicate rows share a row key and have identical sums.
            sums_by_key = materialize_output(
                reduce(DataFrame.union, pass_results).dropDuplicates(list(ROW_KEY))
            )
        return join_results(docs, sums_by_key)

    def _collect(self, entries: DataFrame, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect a level's sorted keys and their counts, with a trailing row of zeros for missing keys."""
        keys, *count_cols = (
            entries.where(F.col("level") == level)
            .select("key", *self.columns[level])
            .toArrow()
            .columns
        )
        order = np.argsort(keys.to_numpy())
        counts = np.zeros((len(keys) + 1, len(count_cols)), np.float32)
        for i, column in enumerate(count_cols):
            counts[:-1, i] = column.to_numpy()[order]
        return keys.to_numpy()[order], counts

    def _scan(self, measures: Mapping[str, WordMeasure]) -> Column:
        """Score each text using only the broadcast counts.

        Returns `n_words`, the partial sums, and the bigrams that still need a table lookup (`unsettled`). Texts scanned
        together share a `block` id, and their lookup keys (`wanted`) are deduplicated across the block. Blocks are
        nondeterministic, so materialize the result before using them.
        """
        broadcast, totals = self.broadcast, self.totals

        def make_scanner() -> TextFunction:
            frequent_entries, bloom_filter = broadcast.value

            def scan(texts: list[bytes]) -> list:
                words, keys_by_level = _word_keys(texts)
                level_counts = []
                lookups = []
                needs_lookup = np.zeros(len(words.ids), bool)
                for level, (sorted_keys, counts) in enumerate(frequent_entries):
                    keys = keys_by_level[level]
                    indices = _find_sorted_indices(sorted_keys, keys)
                    level_counts.append(counts.take(indices, axis=0))
                    misses = np.flatnonzero(indices < 0)
                    rare_indices = (
                        misses[:0]
                        if bloom_filter is None
                        else misses[
                            might_contain(
                                bloom_filter, _entry_hashes(level, keys[misses])
                            )
                        ]
                    )
                    needs_lookup[rare_indices] = True
                    lookups.append((words.owner[rare_indices], keys[rare_indices]))
                probs = _chances(level_counts, totals)
                partial_sums = (
                    words.total(np.where(needs_lookup, 0, measure(probs)))
                    for measure in measures.values()
                )
                lookup_arrays = _pairs_per_text(
                    words, keys_by_level, needs_lookup
                ), _assign_keys_to_texts(words, *map(np.concatenate, zip(*lookups)))
                return [
                    words.counts,
                    *partial_sums,
                    *lookup_arrays,
                    np.full(len(texts), secrets.randbits(31)),
                ]

            return scan

        lookup_fields = f"unsettled array<{_PAIR_TYPE}>, wanted array<bigint>"
        return map_texts(
            make_scanner,
            f"n_words bigint, {_measure_schema(measures)}, {lookup_fields}, block int",
        )

    def _settle(
        self, scanned: DataFrame, measures: Mapping[str, WordMeasure]
    ) -> DataFrame:
        """Complete the partial sums in the materialized `_scan` output by fetching the rare counts for each block."""
        broadcast = self.broadcast
        totals = self.totals
        columns = self.columns

        def score_block(texts: pa.Table, fetched: pa.Table) -> pa.Table:
            frequent_entries, _ = broadcast.value
            unscored_pairs = texts["unsettled"].combine_chunks()
            level_counts = []
            entries = {name: fetched[name].to_numpy() for name in fetched.column_names}
            for level, keys in enumerate(
                _level_keys(
                    *(field.to_numpy() for field in unscored_pairs.flatten().flatten())
                )
            ):
                sorted_keys, frequent_counts = frequent_entries[level]
                counts = frequent_counts.take(
                    _find_sorted_indices(sorted_keys, keys), axis=0
                )
                rows = np.flatnonzero(entries["level"] == level)
                indices = (
                    pc.index_in(keys, pa.array(entries["key"][rows]))
                    .fill_null(-1)
                    .to_numpy()
                )
                rows = rows[indices[indices >= 0]]
                counts[indices >= 0] = np.column_stack(
                    [entries[name][rows] for name in columns[level]]
                )
                level_counts.append(counts)
            probs = _chances(level_counts, totals)
            text_indices = unscored_pairs.value_parent_indices().to_numpy()
            sums = {
                name: texts[name].to_numpy()
                + np.bincount(text_indices, measure(probs), len(texts))
                for name, measure in measures.items()
            }
            return pa.table(
                {name: texts[name] for name in (*ROW_KEY, "n_words")} | sums
            )

        lookup_keys = scanned.select("block", F.explode("wanted").alias("key"))
        fetched = lookup_keys.join(self.rare_entries, "key").withColumnRenamed(
            "block", "for_block"
        )
        blocks = (
            scanned.drop("wanted")
            .groupBy("block")
            .cogroup(fetched.groupBy("for_block"))
        )
        return blocks.applyInArrow(
            score_block, scanned.select(*ROW_KEY, "n_words", *measures).schema
        )


def _count_partition(
    texts: DataFrame,
    classes: Mapping[str, Column],
    partition: int,
    n_partitions: int,
    coded: np.ndarray,
) -> DataFrame:
    """Compute word counts, bigram counts and partial context counts for one hash partition of the stems."""

    def extract_pairs(texts: list[bytes]) -> tuple[pa.Array]:
        words, keys = _word_keys(texts)
        mask = keys[_STEMS] % n_partitions == partition
        dedup_keys = combine_hashes(
            words.owner[mask].view(np.uint64), keys[_PAIRS][mask].view(np.uint64)
        )
        mask[np.flatnonzero(mask)] = ~pd.Index(dedup_keys).duplicated()
        for level in (_CONTEXTS, _WORDS):
            keys[level][mask] = _encode_keys(
                keys[level][mask], coded, from_end=level == _WORDS
            )
        return (_pairs_per_text(words, keys, mask),)

    text_pairs = map_texts(lambda: extract_pairs, f"pairs array<{_PAIR_TYPE}>")["pairs"]
    discounted_cols = {
        f"kept_{name}": F.greatest(F.col(f"seen_{name}") - _PAIR_DISCOUNT, F.lit(0))
        for name in classes
    }
    spark = texts.sparkSession
    min_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_TASK + 1
    )
    pairs = (
        texts.select(F.inline(text_pairs), *(f"in_{name}" for name in classes))
        .groupBy(*_PAIR)
        .agg(*(F.sum(f"in_{name}").alias(f"seen_{name}") for name in classes))
        .coalesce(max(min_tasks, spark.sparkContext.defaultParallelism))
        .transform(_decode_pairs, coded)
        .withColumns(discounted_cols)
        .withColumn("level", F.explode(F.lit([_PAIRS, _CONTEXTS, _WORDS])))
        .where((F.col("level") != _PAIRS) | (sum(map(F.col, discounted_cols)) > 0))
        .withColumn("key", _key_at_level())
    )
    return _sum_by_level(pairs, classes)


def _frequent_keys(texts: DataFrame) -> np.ndarray:
    """Sample the materialized `texts` and return up to `_MAX_CODES` frequent context and word keys, sorted by key."""

    def extract_keys(texts: list[bytes]) -> list[pa.Array]:
        words, keys = _word_keys(texts)
        return [
            to_list_array(keys[level], words.counts) for level in (_CONTEXTS, _WORDS)
        ]

    (total_bytes,) = texts.select(F.sum(F.octet_length("text"))).first()
    sample = texts.sample(
        fraction=min(1.0, _CODE_SAMPLE_BYTES / (total_bytes or 1)), seed=0
    )
    keys = map_texts(
        lambda: extract_keys, "contexts array<bigint>, words array<bigint>"
    )
    key_counts = (
        sample.select(F.explode(F.concat(keys["contexts"], keys["words"])).alias("key"))
        .groupBy("key")
        .count()
    )
    return np.sort(
        key_counts.orderBy(F.desc("count"), "key")
        .limit(_MAX_CODES)
        .toArrow()["key"]
        .to_numpy()
    )


def _encode_keys(keys: np.ndarray, coded: np.ndarray, from_end: bool) -> np.ndarray:
    """Dictionary-encode `keys`, replacing each one found in `coded` with its `element_at` index.

    Rows compress best when one field of each pair uses negative indices (`from_end`). Other keys are left unchanged:
    a hash is no more likely to collide with a code than with the hash that the code replaces.
    """
    indices = _find_sorted_indices(coded, keys)
    return np.where(
        indices < 0, keys, indices - len(coded) if from_end else indices + 1
    )


def _decode_pairs(pairs: DataFrame, coded: np.ndarray) -> DataFrame:
    """Reverse `_encode_keys` for pairs whose `word` field was encoded with `from_end`."""
    if not len(coded):
        return pairs
    key_dictionary = pairs.sparkSession.createDataFrame(
        pa.table({"keys": [coded]})
    ).scalar()

    def decode_key(encoded: Column, min_code: int, max_code: int) -> Column:
        return F.when(
            encoded.between(min_code, max_code),
            F.element_at(key_dictionary, encoded.cast("int")),
        ).otherwise(encoded)

    context, word = map(F.col, _PAIR)
    return pairs.withColumns(
        {
            "context": decode_key(context, 1, len(coded)),
            "word": decode_key(word, -len(coded), -1),
        }
    )


def _use_smaller_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the AQE advisory partition size by a third.

    Spark coalesces partitions by compressed size, so dictionary encoding would otherwise put more bigrams in each one.
    """
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(config_key)
        )
    )
    return held_setting(spark, config_key, str(current_bytes - current_bytes // 3))


def _parts_per_pass(scanned: DataFrame, n_buckets: int) -> int:
    """Estimate how many document buckets the next pass can process, based on the `n_buckets` just scanned."""
    n_words, n_lookups = scanned.select(
        F.zeroifnull(F.sum("n_words")), F.sum(F.size("unsettled"))
    ).first()
    lookup_budget = max(
        _WORDS_PER_PASS, _SHARE_PER_PASS * n_words * _DOCUMENT_PARTS / n_buckets
    )
    return max(1, round(lookup_budget * n_buckets / (n_lookups or 1)))


def _word_keys(texts: list[bytes]) -> tuple[TokenizedTexts, list[np.ndarray]]:
    """Tokenise `texts` and compute each bigram's key at every level. The first word of a text has context zero."""
    words = TokenizedTexts(
        [
            text.translate(LETTERS_AND_DIGITS).decode(errors="replace").encode()
            for text in texts
        ]
    )
    stems = pc.utf8_slice_codeunits(
        words.vocabulary.view(pa.large_string()), 0, _STEM_CHARS
    )
    hashes = words.vocabulary_hashes
    word = (
        hashes << _STEM_BITS
        | hash_values(stems.view(pa.large_binary())) >> (64 - _STEM_BITS)
    )[words.ids]
    # Rehash the context so that it does not cancel out the word hash when the two are XORed into the bigram key.
    context = np.where(
        words.position == 0,
        0,
        np.roll(combine_hashes(hashes, np.uint64(1))[words.ids], 1),
    )
    return words, _level_keys(context.view(np.int64), word.view(np.int64))


def _level_keys(context: np.ndarray, word: np.ndarray) -> list[np.ndarray]:
    return [context ^ word, context, word, word & _STEM_MASK]


def _find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing.

    A hash table would take about twice the memory of the counts on every worker. A binary search for each distinct
    key, in ascending order, needs no such table and has good CPU cache locality.
    """
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    key_ids, distinct_keys = pd.factorize(keys, sort=True)
    indices = sorted_keys.searchsorted(distinct_keys)
    return np.where(
        sorted_keys.take(indices, mode="clip") == distinct_keys, indices, -1
    )[key_ids]


def _pairs_per_text(
    words: TokenizedTexts, keys: Sequence[np.ndarray], mask: np.ndarray
) -> pa.Array:
    pairs = pa.StructArray.from_arrays(
        [keys[_CONTEXTS][mask], keys[_WORDS][mask]], _PAIR
    )
    return to_list_array(pairs, words.total(owner=words.owner[mask]))


def _assign_keys_to_texts(
    words: TokenizedTexts, owner: np.ndarray, keys: np.ndarray
) -> pa.Array:
    """Deduplicate `keys` and return one list per text, assigning each key to exactly one text that contains it."""
    first_indices = np.flatnonzero(~pd.Index(keys).duplicated())
    first_indices = first_indices[np.argsort(owner[first_indices], kind="stable")]
    return to_list_array(keys[first_indices], words.total(owner=owner[first_indices]))


def _key_at_level() -> Column:
    context, word = map(F.col, _PAIR)
    return F.array(
        context.bitwiseXOR(word), context, word, word.bitwiseAND(_STEM_MASK)
    )[F.col("level")]


def _sum_by_level(rows: DataFrame, classes: Mapping[str, Column]) -> DataFrame:
    """Aggregate counts by (level, key).

    Bigram and context levels sum the input counts. Word and stem levels count the rows seen in each class, then apply
    the backoff discount.
    """
    is_backoff = F.col("level").isin(_WORDS, _STEMS)
    agg_exprs = []
    for name in classes:
        raw_count = F.sum(
            F.when(is_backoff, F.least(f"seen_{name}", F.lit(1))).otherwise(
                F.col(f"seen_{name}")
            )
        )
        discounted_count = F.when(
            is_backoff, F.greatest(raw_count - _BACKOFF_DISCOUNT, F.lit(0))
        ).otherwise(F.sum(f"kept_{name}"))
        agg_exprs += [
            raw_count.alias(f"seen_{name}"),
            discounted_count.alias(f"kept_{name}"),
        ]
    return rows.groupBy("level", "key").agg(*agg_exprs)


def _chances(counts: Sequence[np.ndarray], totals: pd.DataFrame) -> np.ndarray:
    """Compute P(word | context) for each bigram from its counts at every level, with one row per class."""

    def interpolate(
        discounted: np.ndarray,
        raw_total: np.ndarray,
        discounted_total: np.ndarray,
        backoff: np.ndarray,
    ) -> np.ndarray:
        return (discounted + (raw_total - discounted_total) * backoff) / raw_total

    pair_discounted, context_counts, word_discounted, stem_counts = (
        np.ascontiguousarray(rows.T, float) for rows in counts
    )
    (context_raw, context_discounted), (stem_raw, stem_discounted) = np.split(
        context_counts, 2
    ), np.split(stem_counts, 2)
    n_entries, sums = np.hsplit(totals.to_numpy(float), [1])
    (word_raw_total, word_discounted_total), (stem_raw_total, stem_discounted_total) = (
        sums[[_WORDS, _STEMS]].reshape(2, 2, -1, 1)
    )
    shared_probs = ((stem_raw - stem_discounted).sum(axis=0) + 1) / (
        (stem_raw_total - stem_discounted_total).sum() + n_entries[_STEMS] + 1
    )
    # Divide each stem's probability evenly by its number of words, summed over all classes, plus one.
    stem_probs = interpolate(
        stem_discounted, stem_raw_total + 1, stem_discounted_total, shared_probs
    ) / (stem_raw.sum(axis=0) + 1)
    word_probs = interpolate(
        word_discounted, word_raw_total + 1, word_discounted_total, stem_probs
    )
    return interpolate(
        pair_discounted, context_raw + _CONTEXT_PRIOR, context_discounted, word_probs
    )


def _entry_hashes(levels: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    hashes = combine_hashes(keys.view(np.uint64), np.asarray(levels, np.uint64))
    return hashes ^ hashes >> 32


def _build_entry_bloom_filter(entries: DataFrame) -> np.ndarray:
    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _entry_hashes(batch["level"].to_numpy(), batch["key"].to_numpy())
            yield pa.record_batch(
                list(bloom_positions(hashes)), names=["block", "bits"]
            )

    return build_bloom_filter(
        entries.select("level", "key").mapInArrow(compute_positions, PLACE_FIELDS)
    )


def _measure_schema(measures: Mapping[str, WordMeasure]) -> str:
    return ", ".join(f"{name} double" for name in measures)
