"""Document quality ranking with a Bradley-Terry model.

A document's `strength` is a weighted sum of its text features, and the log-odds that one document is preferred to
another are the difference of their strengths. The weights are fit to pairwise preferences using logistic loss on
feature differences. Strengths are only relative, so the rejection threshold is a quantile of all strengths.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.rows import expand_struct
from flagfall.llm.training import calibrate, fit_logistic, sample_labels
from flagfall.llm.words import (
    TokenizedTexts,
    to_list_array,
    byte_counts,
    map_texts,
    count_term_frequencies,
)
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.quantiles import exact_quantiles
from flagfall.sources.workspace import materialize

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "symbols": b"!#$%&*+<=>@[\\]^_`{|}~",
    **{char: char.encode() for char in string.punctuation},
}
_IN_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
FEATURES = (
    "length",
    "word_length",
    "same_word",
    "stutter",
    "repeated_phrases",
    *_BYTE_CLASSES,
)
# Smoothing terms added to the denominators, so that a few characters do not skew the ratios of a very short text.
_EXTRA_WORDS, _EXTRA_BYTES = 5, 30


@dataclass(frozen=True)
class QualityRanker:
    weights: tuple[float, ...]

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add a `strength` column computed from the full text alone. Null or empty text has strength zero."""
        weights = np.array(self.weights)

        def compute_strengths(texts: list[bytes]) -> tuple[np.ndarray]:
            return ((text_features(texts) * weights).sum(axis=1),)

        return expand_struct(
            docs, map_texts(lambda: compute_strengths, "strength double")
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
    max_per_label: int = 20_000,
) -> DataFrame:
    """Train on `labels` (doc_id, label), where 1 is good, and return (doc_id, strength, score, kept) per input row.

    Up to `max_per_label` documents of each label are paired, and null labels are ignored. Documents below the
    `reject_share` quantile of all strengths are rejected; those equal to it are kept. `reject_share` defaults to the
    expected low-quality fraction of the corpus, calibrated on the labelled documents. `score` increases with strength
    from 0 to 1, and equals `pass_mark` at the quantile. If either class is missing, all documents tie.
    """
    sample_df = sample_labels(labels, max_per_label)
    ranker = fit_ranker(docs, preferences_from_labels(sample_df))
    ranked_df = materialize(ranker.rank(docs).select("doc_id", "strength"))
    labelled_groups = ranked_df.join(broadcast_if_small(sample_df), "doc_id").groupBy(
        *sample_df.columns
    )
    intercept, slope = calibrate(
        labelled_groups.agg(F.min("strength").alias("strength")), "strength"
    )
    if reject_share is None:
        low_quality_prob = 1 / (1 + F.exp(intercept + slope * F.col("strength")))
        (reject_share,) = ranked_df.select(
            F.zeroifnull(F.round(F.avg(low_quality_prob), 5))
        ).first()
    cutoff = (
        exact_quantiles(ranked_df, "strength", {"cut": reject_share}).first()["cut"]
        or 0.0
    )
    odds_against = F.exp((cutoff - F.col("strength")) * max(slope, 0.1))
    score = pass_mark / (pass_mark + (1 - pass_mark) * odds_against)
    return ranked_df.withColumns({"score": score, "kept": F.col("strength") >= cutoff})


def preferences_from_labels(sample_df: DataFrame, n_rounds: int = 4) -> DataFrame:
    """Build (better, worse) id pairs from a bounded sample of labels. Each round re-pairs every document."""
    label_counts = dict(sample_df.groupBy("label").count().collect())
    replicated_df = sample_df.select(
        "doc_id",
        "label",
        F.explode(F.sequence(F.lit(1), F.lit(n_rounds))).alias("deal"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("deal", "label").orderBy(F.xxhash64("deal", "doc_id"))
    )
    keyed_df = replicated_df.withColumn(
        "seat", row_number % min(label_counts.values(), default=1)
    )
    better_df = keyed_df.filter("label = 1").selectExpr(
        "deal", "seat", "doc_id AS better"
    )
    worse_df = keyed_df.filter("label = 0").selectExpr(
        "deal", "seat", "doc_id AS worse"
    )
    return better_df.join(worse_df, ["deal", "seat"]).select("better", "worse")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    ridge: float = 1e-4,
) -> QualityRanker:
    """Fit a ranker to a deterministic sample of up to `max_pairs` preferences (better, worse).

    Duplicate and contradictory pairs are allowed. Pairs with an id that is null or not in `docs` are ignored. `ridge`
    is the L2 penalty per pair.
    """
    pairs_df = materialize(
        preferences.select("better", "worse")
        .orderBy(F.xxhash64("better", "worse"))
        .limit(max_pairs)
    )
    doc_ids_df = materialize(
        pairs_df.selectExpr("explode(array(better, worse)) AS doc_id").distinct()
    )

    def extract_features(texts: list[bytes]) -> list:
        return [
            to_list_array(
                text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
            )
        ]

    featurized_df = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(doc_ids_df), "doc_id", "left_semi")
        .select(
            "doc_id",
            map_texts(lambda: extract_features, "features array<double>")[
                "features"
            ].alias("features"),
        )
    )
    doc_features_df = materialize(
        featurized_df.groupBy("doc_id").agg(F.min("features"))
    )
    differences_table = (
        pairs_df.join(doc_features_df.toDF("better", "of_better"), "better")
        .join(doc_features_df.toDF("worse", "of_worse"), "worse")
        .selectExpr(
            "better",
            "worse",
            "zip_with(of_better, of_worse, (a, b) -> float(a - b)) AS gap",
        )
        .toArrow()
        .sort_by([("better", "ascending"), ("worse", "ascending")])
    )
    differences = (
        differences_table["gap"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURES))
    )
    ones = np.ones(len(differences))
    return QualityRanker(
        tuple(fit_logistic(differences, ones, ones, ridge * max(len(ones), 1)).tolist())
    )


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of `FEATURES` per text. They capture structure, not vocabulary, and range from 0 to about 1."""
    words = TokenizedTexts(texts)
    counts = byte_counts(texts)
    n_words = words.counts + _EXTRA_WORDS
    n_bytes = counts.sum(axis=1)
    term_doc_indices, term_freqs = count_term_frequencies(words.owner, words.ids)
    starts, hashes = words.shingles(3)
    trigram_doc_indices, trigram_freqs = count_term_frequencies(
        words.owner[starts], (hashes >> 32).view(np.int64)
    )
    ratios = [
        words.total(term_freqs * (term_freqs - 1), term_doc_indices) / n_words**2,
        words.total((words.ids == np.roll(words.ids, 1)) & (words.position > 0))
        / n_words,
        words.total(trigram_freqs - 1, trigram_doc_indices) / n_words,
        *((counts @ _IN_CLASS).T / (n_bytes + _EXTRA_BYTES)),
    ]
    return np.column_stack(
        [np.log1p(words.counts) / 10, np.log1p(n_bytes / n_words) / 5, *np.sqrt(ratios)]
    )
