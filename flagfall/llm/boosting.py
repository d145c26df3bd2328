"""Gradient-boosted trees fitted on a bounded sample and compiled to a SQL expression.

Spark can then score with plain arithmetic, even inside higher-order array functions, where a model object cannot run.
"""

from collections.abc import Sequence

import numpy as np

from flagfall.llm.training import sigmoid

_RIDGE = 1.0
_MIN_GAIN = 0.05


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> str:
    """Fit boosted trees and return a SQL expression for the log-odds of label 1, which is zero for empty input.

    `feature_names` gives the SQL name of each column of `features`. Each tree takes a Newton step on the logistic
    loss of the preceding trees (Friedman, 2001; Chen and Guestrin, 2016).
    """
    margins = np.zeros(len(labels))

    def build_tree(
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> str:
        split = (
            _find_best_split(
                features[row_indices], gradients[row_indices], hessians[row_indices]
            )
            if remaining_depth
            else None
        )
        if split is None:
            leaf_value = round(
                float(
                    -learning_rate
                    * gradients[row_indices].sum()
                    / (hessians[row_indices].sum() + _RIDGE)
                ),
                6,
            )
            margins[row_indices] += leaf_value
            return f"{leaf_value!r}D"
        feature_index, threshold = split
        left_mask = features[row_indices, feature_index] <= threshold
        left, right = (
            build_tree(child_indices, gradients, hessians, remaining_depth - 1)
            for child_indices in (row_indices[left_mask], row_indices[~left_mask])
        )
        return f"if({feature_names[feature_index]} <= {threshold!r}D, {left}, {right})"

    tree_exprs = []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        tree_exprs.append(
            build_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), max_depth
            )
        )
    return " + ".join(tree_exprs)


def _find_best_split(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature index and threshold with the highest gain, or None if no gain exceeds `_MIN_GAIN`."""

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _RIDGE)

    best_split = None
    best_score = score_leaf(gradients.sum(), hessians.sum()) + _MIN_GAIN
    for feature_index, values in enumerate(features.T):
        unique_values, bin_indices = np.unique(values, return_inverse=True)
        left_grad, left_hess = (
            np.bincount(bin_indices, weights).cumsum()[:-1]
            for weights in (gradients, hessians)
        )
        scores = score_leaf(left_grad, left_hess) + score_leaf(
            gradients.sum() - left_grad, hessians.sum() - left_hess
        )
        if len(scores) and scores.max() > best_score:
            best_split = (
                feature_index,
                float(unique_values[scores.argmax() : scores.argmax() + 2].mean()),
            )
            best_score = scores.max()
    return best_split
