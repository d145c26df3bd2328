"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Most words in a toxic text are ordinary, so the toxic likelihood takes the higher of two probabilities for each word:
the ordinary model's, or the toxic model's with a fixed penalty. Without the penalty, a language or topic that is
slightly overrepresented in the toxic examples would outweigh a few insults.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.kneser_ney import KneserNey, count_ngrams
from flagfall.llm.rows import ROW_KEY, row_key, unpack_rows
from flagfall.llm.training import calibrate, sample_labels, filter_valid_labels
from flagfall.llm.words import use_small_batches
from flagfall.operators.joins import broadcast_if_small, possible_matches
from flagfall.sources.workspace import materialize, scratch_scope

# Penalty in nats: a word counts as toxic only if it is over seven times as likely under the toxic model.
_SWITCH_COST = 2.0
# Added to each text's word count so that one ambiguous word does not dominate the score of a very short text.
_LENGTH_PRIOR = 10
_CALIBRATION_PARTS = 4

# Indexed by label.
_CLASSES = ("ordinary", "toxic")
# The same classes, counted without the calibration holdout set.
_TRIAL_CLASSES = ("trial_ordinary", "trial_toxic")


@dataclass(frozen=True)
class ToxicityModel:
    models: KneserNey
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and the per-word log-likelihood of each class.

        Scores depend only on the text, so duplicate rows score the same. A text without words gets the lowest score.
        If executor memory is limited, write the result inside `use_small_batches`.
        """
        score = 1 / (
            1 + F.exp(-self.intercept - self.slope * _scaled_likelihood_ratio())
        )
        likelihood_cols = {f"{name}_log_likelihood": F.col(name) for name in _CLASSES}
        return unpack_rows(
            _log_likelihoods(self.models, docs), score=score, **likelihood_cols
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 30_000,
    max_broadcast_bytes: int = 40_000_000,
) -> ToxicityModel:
    """Fit a model on the full text of every document in `labels` (doc_id, label), where label 1 is toxic.

    Null labels are ignored. Texts are deduplicated, and each bigram counts once per text. Bigrams found in fewer than
    three texts of a class contribute only through backoff. The count table grows without bound with the labelled
    text: up to `max_broadcast_bytes` is broadcast, and the rest is joined. Only the calibration intercept and slope
    are fitted on a sample, of up to `max_per_label` documents per label. Without labels, every score is 0.5.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_PARTS)) == 0
    class_filters = {
        name: F.col("label") == label for label, name in enumerate(_CLASSES)
    }
    class_filters |= {
        name: (F.col("label") == label) & ~is_holdout
        for label, name in enumerate(_TRIAL_CLASSES)
    }
    counts = count_ngrams(
        _training_examples(docs, filter_valid_labels(labels)), class_filters
    )
    with scratch_scope(), use_small_batches(docs.sparkSession):
        trial_models = KneserNey(counts, _TRIAL_CLASSES, max_broadcast_bytes)
        holdout = _training_examples(
            docs.filter(is_holdout), sample_labels(labels, max_per_label)
        )
        scored = unpack_rows(
            _log_likelihoods(trial_models, holdout), evidence=_scaled_likelihood_ratio()
        )
        intercept, slope = calibrate(scored, "evidence")
        trial_models.broadcast.destroy()
    return ToxicityModel(
        KneserNey(counts, _CLASSES, max_broadcast_bytes), intercept, max(slope, 1.0)
    )


def _training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one example per distinct text and label.

    Duplicates are identified by key to avoid shuffling texts unless the join is too large to broadcast.
    """
    ids = labels.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType))
    texts = possible_matches(docs.select("doc_id", "text"), ids, ["doc_id"]).select(
        *row_key(), "text"
    )
    labelled_keys = texts.groupBy(*ROW_KEY).count().join(labels, "doc_id")
    grouped = labelled_keys.groupBy("text_hash", *labels.drop("doc_id").columns)
    deduped_keys = (
        grouped.agg(F.min(F.struct("count", "doc_id")).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )
    examples = texts.join(broadcast_if_small(materialize(deduped_keys)), list(ROW_KEY))
    return examples.filter("count = 1").union(examples.filter("count > 1").distinct())


def _log_likelihoods(models: KneserNey, docs: DataFrame) -> DataFrame:
    """Return the packed documents with their per-word `ordinary` and `toxic` log-likelihoods."""
    totals = models.sum_words(
        docs,
        ordinary=lambda probs: np.log(probs[0]),
        toxic=lambda probs: np.log(
            np.maximum(probs[0], probs[1] * np.exp(-_SWITCH_COST))
        ),
    )
    return totals.withColumns(
        {name: F.col(name) / (F.col("n_words") + _LENGTH_PRIOR) for name in _CLASSES}
    )


def _scaled_likelihood_ratio() -> Column:
    """Return the toxic-to-ordinary log-likelihood ratio, rescaled so that a few insults score about 1."""
    return 5 * F.sqrt(F.greatest(F.col("toxic") - F.col("ordinary"), F.lit(0.0)))
