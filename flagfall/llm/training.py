"""Shared classifier training utilities: bounded label sampling and in-memory logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.expressions import uniform_draw
from flagfall.sources.workspace import materialize

_NEWTON_STEPS = 100


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the (doc_id, label) rows with a non-null id and a label of 0 or 1."""
    return labels.select("doc_id", F.col("label").try_cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )


def sample_labels(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Materialize a deterministic stratified sample of (doc_id, label) with at most `max_per_label` rows per label.

    `weight` restores the original class proportions and is 1 for the minority class. Rows with a null id or a label
    other than 0 or 1 are ignored, and duplicate rows are sampled at most once.
    """
    valid_labels = filter_valid_labels(labels)
    counts = dict(valid_labels.groupBy("label").count().collect())
    sampling_weights = [
        max(1.0, counts.get(label, 0) / max_per_label) for label in (0, 1)
    ]
    sample_key = uniform_draw(F.col("doc_id").cast("string"))
    negatives, positives = (
        valid_labels.filter(
            (F.col("label") == label) & (sample_key <= 2 / sampling_weights[label])
        )
        .distinct()
        .orderBy(sample_key)
        .limit(max_per_label)
        .withColumn("weight", F.lit(sampling_weights[label] / min(sampling_weights)))
        for label in (0, 1)
    )
    return materialize(negatives.union(positives))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted logistic regression with Newton's method and return its coefficients, or zeros for empty input.

    The L2 penalty is `ridge` times half the sum of the squared coefficients.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) + 1e-9:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def calibrate(
    examples: DataFrame, score_col: str, ridge: float = 0.01
) -> tuple[float, float]:
    """Fit the intercept and slope that map `score_col` to the log-odds of label 1 (Platt scaling).

    `examples` must also have `label` and `weight` columns, and be small enough to collect to the driver.
    """
    rows = np.array(
        sorted(examples.select(score_col, "label", "weight").collect()), float
    ).reshape(-1, 3)
    scores, labels, weights = rows.T
    intercept, slope = fit_logistic(
        np.column_stack([np.ones(len(scores)), scores]), labels, weights, ridge
    )
    return float(intercept), float(slope)
