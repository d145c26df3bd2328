"""Predefined queries over the `documents`, `labels` and `benchmark` tables in a data directory.

Each query applies one operator and returns a result for every document, with digests in place of long texts and lists.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decontamination import find_contamination
from flagfall.llm.expressions import text_or_empty, word_count
from flagfall.llm.fertility import MEASURES
from flagfall.llm.line_dedup import deduplicate_lines
from flagfall.llm.mixing import allocate_copies, cycled_weights
from flagfall.llm.pii import fit_detector
from flagfall.llm.pii_examples import generate_synthetic_examples
from flagfall.llm.quality_ranker import classify_quality
from flagfall.llm.quality_rules import QualityRules
from flagfall.llm.sharding import assign_shards, rendezvous_shard
from flagfall.llm.simhash import near_duplicate_groups
from flagfall.llm.toxicity import fit_toxicity
from flagfall.llm.words import use_small_batches
from flagfall.sources.tables import read_table_as_stored
from flagfall.sources.workspace import materialize

SHARDS = 24
BENCHMARK_WINDOW = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SIMHASH_SHINGLE = 3
SIMHASH_DISTANCE = 3
TOXIC_SCORE = 0.7
GOOD_SCORE = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_as_stored(spark, data_dir, "documents")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    return (
        read_table_as_stored(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(name).alias("label"))
    )


def _predictions(scored_df: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in at least three documents, and count dropped lines per document."""
    deduped_df = deduplicate_lines(
        _read_documents(spark, data_dir), min_length=20, min_docs=3
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_ASCII_LOWER_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

LINE_DEDUP_SQL = rf"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
               string_split({_ASCII_LOWER_SQL}, chr(10)) AS lowered
        FROM documents
    ), lines AS (
        SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
               regexp_replace(unnest(lowered), '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
        FROM split
    ), judged AS (
        SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS goes
        FROM lines WINDOW same AS (PARTITION BY key)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by id alone, and also report its assignment with 25 shards."""
    records_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records_df, SHARDS).withColumn(
        "grown_shard", rendezvous_shard("doc_id", SHARDS + 1)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    benchmark_df = read_table_as_stored(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark_df, BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
        FROM items WHERE size > 0
    ), places AS (
        SELECT doc_id, generate_subscripts(words, 1) AS start,
               unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS following
        FROM docs
    ), hits AS (
        SELECT doc_id, item, unnest(range(start, start + size)) AS place
        FROM places JOIN windows ON following[1] = passage[1] AND following[1:size] = passage
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources with cycled weights 5, 2, 1 at the original corpus size, and report words sampled per document."""
    sizes_df = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count(text_or_empty()).alias("size")
        )
    )
    mixed_df = allocate_copies(
        sizes_df,
        cycled_weights(sizes_df, SOURCE_WEIGHTS),
        max_copies=MAX_COPIES,
        size=F.col("size"),
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), SIMHASH_SHINGLE, SIMHASH_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third of the labels are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    with use_small_batches(spark):
        return materialize(_predictions(model.score(docs), held_out, TOXIC_SCORE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One fifth of the labels are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    scored_df = classify_quality(
        docs,
        _read_training_labels(spark, data_dir, "quality", held_out),
        pass_mark=GOOD_SCORE,
    )
    return _predictions(scored_df, held_out, GOOD_SCORE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and tokenizer metrics, and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = QualityRules().judge(_read_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "script", *MEASURES
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, and count the base (well-formed) email, IP, card and phone spans."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    spans_df = fit_detector(generate_synthetic_examples(spark)).find(
        _read_documents(spark, data_dir)
    )
    return spans_df.withColumn("base", F.expr("filter(spans, s -> s.is_base)")).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
