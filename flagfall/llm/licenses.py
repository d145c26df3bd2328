"""Detect each file's license from its own text or from the nearest license file in its directory hierarchy.

Legal passages are matched to templates by cosine similarity of sparse TF-IDF vectors, computed with a join on term.
IDF is based on the number of template licenses that use a term, so a file's own license is independent of other files.
"""

import json
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.llm.expressions import let, prefix_scan, text_or_empty
from flagfall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from flagfall.llm.rows import literal_table, pack_rows, unpack_rows
from flagfall.operators.joins import broadcast_if_small, join_skew_safe
from flagfall.sources.workspace import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_TERM_PATTERN = r"[\p{L}0-9]++(?:\.[0-9]++)*+"
_SENTENCE_END_PATTERN = r"[.!?]\s|\n"
_SHORT_WORD_LENGTH = 4
# A single rare term can dominate the cosine similarity and cause a false match, e.g. "mit" is also a German word.
_MIN_SHARED_TERMS = 2


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect the licenses of each file and replace `text` with the result columns. `path` must be slash-separated.

    `own_license` and `similarity` describe the best match in the text, ranked by weighted term overlap. Ties are broken
    by license name, then by preferring whole sentences over windows. "All rights reserved" is used only if nothing else
    matches. `license` is the file's own license, falling back to those of the license files in the nearest directory
    that has any, joined with AND. `license_path` is the file or directory it came from. An unmatched license file
    yields NOASSERTION and blocks inheritance from higher directories. Null or empty text matches nothing, a null path
    inherits nothing, and duplicate rows and paths are preserved.

    `own_licenses` is the sorted array of licenses that are the best match for at least one passage, including notices
    that are only quoted. `licenses` is that array or, if it is empty, all licenses of the nearest license files.
    """
    weights = _build_template_weights(files.sparkSession, templates, min_similarity)
    n_licenses = len({spdx for spdx, _ in templates})
    max_idf = _idf(n_licenses, F.lit(0))
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    passages = _extract_legal_passages(
        text_or_empty(), is_license_file, weights, n_licenses, min_similarity
    )
    scanned = materialize(
        pack_rows(
            files,
            "path",
            is_license_file.alias("is_license_file"),
            passages.alias("passages"),
        ).withColumns(
            {
                "row": F.col("row").dropFields("text"),
                "directory": F.regexp_extract("path", "(?s)^(.*/)?", 1),
                "wording": F.sha2(F.to_json("passages"), 256),
            }
        )
    )
    distinct_passages = (
        scanned.filter(F.size("passages") > 0).select("wording", "passages").distinct()
    )
    matches = materialize(
        _resolve_license_matches(
            _match_templates(distinct_passages, weights, max_idf, min_similarity)
        )
    )
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    matched = join_skew_safe(
        scanned.drop("passages"), matches, ["wording"], ["path"], "left"
    ).withColumns(
        {
            "own_license": F.coalesce("own_license", fallback_license),
            "own_licenses": F.coalesce(
                "own_licenses", F.array_compact(F.array(fallback_license))
            ),
        }
    )
    inherited = materialize(
        _nearest_license_files(scanned, matched.filter("is_license_file"))
    )
    return unpack_rows(
        join_skew_safe(matched, inherited, ["directory"], ["path"], "left"),
        own_license=F.col("own_license"),
        similarity=F.col("similarity"),
        license=F.coalesce("own_license", "inherited_license"),
        license_path=F.when(F.isnull("own_license"), F.col("ancestor")).otherwise(
            F.col("path")
        ),
        own_licenses=F.col("own_licenses"),
        licenses=F.coalesce(
            F.when(F.isnull("own_license"), F.col("inherited_licenses")), "own_licenses"
        ),
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _slice_terms(terms: Column, span: Column) -> Column:
    return F.slice(terms, span["start"] + 1, span["end"] - span["start"])


def _idf(n_licenses: int, doc_freq: Column) -> Column:
    return 1 + math.log1p(n_licenses) - F.log1p(doc_freq)


def _build_template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Build a materialized TF-IDF table of (term, template, spdx, rarity, template_value, weight, tells, extents).

    `rarity` is the IDF, `template_value` the raw TF-IDF value and `weight` that value L2-normalized per template.
    `tells` flags the key terms used for prefix filtering: a passage that shares only a template's short and most
    frequent terms cannot reach `min_similarity`, so it must contain at least one of the remaining (key) terms.
    `extents` holds the template's start and end offsets relative to each occurrence of the term.
    """
    rows = [
        {"template": template_id, "spdx": spdx, "text": text}
        for template_id, (spdx, text) in enumerate(templates)
    ]
    term_counts = (
        literal_table(spark, rows, "struct<template: int, spdx: string, text: string>")
        .withColumn("terms", _extract_terms(F.lower("text")))
        .select(
            "template",
            "spdx",
            F.size("terms").alias("size"),
            F.posexplode("terms").alias("place", "term"),
        )
        .withColumn("extent", _span(-F.col("place"), F.col("size") - F.col("place")))
        .groupBy("term", "template", "spdx")
        .agg(F.count("*").alias("count"), F.collect_list("extent").alias("extents"))
    )
    doc_freq = F.size(F.collect_set("spdx").over(Window.partitionBy("term")))
    tfidf = term_counts.withColumn(
        "rarity", _idf(len({row["spdx"] for row in rows}), doc_freq)
    )
    tfidf = tfidf.withColumn("weight", (1 + F.log("count")) * F.col("rarity")).drop(
        "count"
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    prefix_window = Window.partitionBy("template").orderBy(
        F.length("term") > _SHORT_WORD_LENGTH, "rarity", "term"
    )
    is_key_term = (
        F.sum(F.col("weight") ** 2).over(prefix_window) >= min_similarity**2 - 1e-6
    )
    normalized = tfidf.withColumn("template_value", F.col("weight")).withColumn(
        "weight", F.col("weight") / l2_norm
    )
    return materialize(normalized.withColumn("tells", is_key_term))


def _extract_legal_passages(
    text: Column,
    is_license_file: Column,
    weights: DataFrame,
    n_licenses: int,
    min_similarity: float,
) -> Column:
    """Extract passages that contain a key term as (start, end, is_window, terms), with `terms` space-separated.

    A sentence counts as legal text if at least half its terms are in the template vocabulary. Candidate passages are
    single legal sentences, runs of consecutive ones (such as a header) and the full text of a license file. Each key
    term, in any sentence, also yields a window aligned to each template that uses it, so that surrounding text cannot
    mask a notice.
    """
    vocabulary = [row.term for row in weights.select("term").distinct().collect()]
    occurrences = weights.filter("tells").select(
        "term", F.explode("extents").alias("extent")
    )
    key_term_extents = {
        term: [extent.asDict() for extent in extents]
        for term, extents in occurrences.groupBy("term")
        .agg(F.sort_array(F.collect_set("extent")))
        .collect()
    }
    extents_map = F.from_json(
        F.lit(json.dumps(key_term_extents)),
        "map<string, array<struct<start: int, end: int>>>",
    )

    def is_key_term(term: Column) -> Column:
        return term.isin(list(key_term_extents))

    def is_legal_text(terms: Column) -> Column:
        return 2 * F.size(
            F.filter(terms, lambda term: term.isin(vocabulary))
        ) >= F.size(terms)

    def can_reach_threshold(oov_terms: Column, n_terms: Column) -> Column:
        """Check whether an upper bound on the cosine similarity reaches `min_similarity`.

        The similarity is at most the in-vocabulary norm divided by the full norm, and (1 + log n) ** 2 <= 4 n / e.
        """
        max_vocab_sq_norm = (
            4 / math.e * (n_terms - F.size(oov_terms)) * _idf(n_licenses, F.lit(1)) ** 2
        )
        min_oov_sq_norm = (
            F.size(F.array_distinct(oov_terms)) * _idf(n_licenses, F.lit(0)) ** 2
        )
        return max_vocab_sq_norm >= min_similarity**2 * (
            max_vocab_sq_norm + min_oov_sq_norm
        )

    def find_windows(terms: Column) -> Column:
        def build_term_windows(term: Column, pos: Column) -> Column:
            def to_window(extent: Column) -> Column:
                return _span(
                    F.greatest(pos + extent["start"], F.lit(0)),
                    F.least(pos + extent["end"], F.size(terms)),
                )

            return F.when(is_key_term(term), F.transform(extents_map[term], to_window))

        def is_candidate(masked: Column, span: Column) -> Column:
            oov_terms = F.array_remove(_slice_terms(masked, span), "")
            return let(
                oov_terms,
                lambda oov: can_reach_threshold(oov, span["end"] - span["start"]),
            )

        spans = _deduplicate_spans(
            F.flatten(F.array_compact(F.transform(terms, build_term_windows)))
        )
        masked_terms = F.transform(
            terms, lambda term: F.when(term.isin(vocabulary), "").otherwise(term)
        )
        return let(
            masked_terms,
            lambda masked: F.filter(spans, lambda span: is_candidate(masked, span)),
        )

    def build_passages(sentences: Column, terms: Column) -> Column:
        def tag_spans(spans: Column, is_window: bool) -> Column:
            return F.transform(
                spans, lambda span: span.withField("is_window", F.lit(is_window))
            )

        def attach_terms(span: Column) -> Column:
            return span.withField("terms", F.array_join(_slice_terms(terms, span), " "))

        full_span = _span(F.lit(0), F.when(is_license_file, F.size(terms)).otherwise(0))
        legal_spans = F.array_append(
            _legal_sentence_spans(sentences, is_legal_text), full_span
        )
        legal_spans = F.filter(
            legal_spans, lambda span: F.exists(_slice_terms(terms, span), is_key_term)
        )
        spans = _deduplicate_spans(
            F.concat(
                tag_spans(legal_spans, False), tag_spans(find_windows(terms), True)
            )
        )
        return F.when(
            F.exists(terms, is_key_term), F.transform(spans, attach_terms)
        ).otherwise(F.array())

    tokenized = F.filter(
        F.transform(F.split(F.lower(text), _SENTENCE_END_PATTERN), _extract_terms),
        lambda terms: F.size(terms) > 0,
    )
    return let(
        tokenized,
        lambda sentences: let(
            F.flatten(sentences), lambda terms: build_passages(sentences, terms)
        ),
    )


def _legal_sentence_spans(
    sentences: Column, is_legal_text: Callable[[Column], Column]
) -> Column:
    """Return the spans of legal sentences and of consecutive runs of them. Each sentence is an array of terms."""

    def to_legal_span(terms: Column, end: Column) -> Column:
        return F.when(is_legal_text(terms), _span(end - F.size(terms), end))

    def with_runs(spans: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                spans,
                lambda span, i: span.isNotNull() & F.get(spans, i + offset).isNull(),
            )

        return F.concat(
            F.array_compact(spans),
            F.zip_with(find_boundaries(-1)["start"], find_boundaries(1)["end"], _span),
        )

    return let(
        F.zip_with(
            sentences,
            prefix_scan(F.transform(sentences, F.size), operator.add),
            to_legal_span,
        ),
        with_runs,
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Keep the first span in sort order per (start, end). Sorting avoids `array_distinct`'s pairwise comparisons."""

    def drop_adjacent_duplicates(sorted_spans: Column) -> Column:
        def get_bounds(span: Column) -> Column:
            return _span(span["start"], span["end"])

        return F.filter(
            sorted_spans,
            lambda span, i: get_bounds(span) != get_bounds(F.get(sorted_spans, i - 1)),
        )

    return let(F.sort_array(spans), drop_adjacent_duplicates)


def _match_templates(
    passages: DataFrame, weights: DataFrame, max_idf: Column, min_similarity: float
) -> DataFrame:
    """Return (wording, passage, spdx, common, similarity) for every matching passage-template pair."""
    term_idf = materialize(weights.select("term", "rarity").distinct())
    passage = F.struct("start", "end", "is_window").alias("passage")
    vectors = (
        passages.select("wording", F.inline("passages"))
        .select("wording", passage, F.explode(F.split("terms", " ")).alias("term"))
        .repartition("wording", "passage")
        .groupBy("wording", "passage", "term")
        .count()
        .join(broadcast_if_small(term_idf), "term", "left")
        .withColumn("value", (1 + F.log("count")) * F.coalesce("rarity", max_idf))
        .withColumn(
            "length",
            F.sqrt(
                F.sum(F.col("value") ** 2).over(
                    Window.partitionBy("wording", "passage")
                )
            ),
        )
        .filter("rarity IS NOT NULL")
    )
    key_terms = broadcast_if_small(weights.filter("tells").select("term", "template"))
    candidates = (
        vectors.join(key_terms, "term")
        .select("wording", "passage", "template")
        .distinct()
    )
    # Clip each term's value to the template's, so that a longer passage cannot inflate its overlap by repeating terms.
    overlap = F.round(
        F.sum(F.least("value", "template_value") * F.col("weight")), 6
    ).alias("common")
    return (
        vectors.join(candidates, ["wording", "passage"])
        .join(broadcast_if_small(weights.drop("rarity")), ["term", "template"])
        .groupBy("wording", "passage", "length", "template", "spdx")
        .agg(
            F.sum(F.col("value") * F.col("weight")).alias("product"),
            overlap,
            F.count("*").alias("shared_terms"),
        )
        .withColumn("similarity", F.round(F.col("product") / F.col("length"), 6))
        .filter(
            (F.col("similarity") >= min_similarity)
            & (F.col("shared_terms") >= _MIN_SHARED_TERMS)
        )
        .select("wording", "passage", "spdx", "common", "similarity")
    )


def _resolve_license_matches(matches: DataFrame) -> DataFrame:
    """Return `own_licenses` and the best match's `own_license` and `similarity` for each `wording` hash.

    A notice and its fragments can also match the templates of related licenses. To avoid these false positives,
    passages are selected greedily by descending similarity, skipping any that overlap an already selected passage.
    """

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        intersects = F.exists(
            acc,
            lambda other: (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )
        return F.when(intersects, acc).otherwise(F.array_append(acc, match))

    def select_licenses(ranked: Column) -> Column:
        selected = F.aggregate(ranked, F.slice(ranked, 1, 0), append_if_disjoint)[
            "spdx"
        ]
        return F.sort_array(
            F.array_distinct(
                F.filter(
                    selected, lambda spdx, i: (spdx != ALL_RIGHTS_RESERVED) | (i == 0)
                )
            )
        )

    is_reserved = F.col("spdx") == ALL_RIGHTS_RESERVED
    overlap = F.col("common")
    similarity = F.col("similarity")
    similarity_key = F.struct(
        is_reserved, -similarity, -overlap, "spdx", "passage.start", "passage.end"
    )
    overlap_key = F.struct(
        -overlap, "spdx", "passage.is_window", -similarity, "similarity"
    )
    best_match = F.array_min(
        F.filter(
            "preferences", lambda match: F.array_contains("own_licenses", match["spdx"])
        )
    )
    return (
        matches.groupBy("wording")
        .agg(
            F.collect_list(similarity_key).alias("ranked"),
            F.collect_set(overlap_key).alias("preferences"),
        )
        .withColumn("own_licenses", let(F.sort_array("ranked"), select_licenses))
        .withColumn("best", best_match)
        .selectExpr(
            "wording", "best.spdx AS own_license", "best.similarity", "own_licenses"
        )
    )


def _nearest_license_files(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Map each `directory` to its nearest `ancestor` (or itself) with license files, and the licenses it inherits."""
    directory_licenses = license_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(
        F.array_join(F.sort_array(F.collect_set("own_license")), " AND ").alias(
            "inherited_license"
        ),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("own_licenses")))).alias(
            "inherited_licenses"
        ),
    )
    depths = "sequence(0, regexp_count(directory, '/'))"
    ancestors = f"transform({depths}, depth -> if(depth = 0, '', substring_index(directory, '/', depth) || '/'))"
    hierarchy = (
        files.select("directory")
        .distinct()
        .selectExpr("directory", f"explode({ancestors}) AS ancestor")
    )
    return (
        join_skew_safe(
            hierarchy, materialize(directory_licenses), ["ancestor"], ["directory"]
        )
        .groupBy("directory")
        .agg(
            F.max(
                F.struct("ancestor", "inherited_license", "inherited_licenses")
            ).alias("nearest")
        )
        .select("directory", "nearest.*")
    )
