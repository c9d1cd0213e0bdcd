"""Gradient-boosted trees with logistic loss, trained on a bounded sample and compiled to SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.4
LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class Split:
    """A tree node that routes feature values at most ``limit`` to ``low``. Each child is a split or a leaf value."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 30, max_depth: int = 4
) -> list[Tree]:
    """Fit a boosted ensemble in which each tree takes a Newton step on the loss of the preceding trees."""
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                feature_bins,
                labels - probs,
                probs * (1 - probs),
                np.arange(len(labels)),
                max_depth,
            )
        )
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return each row's log odds, summed over all trees."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, Split):
            return np.where(
                features[:, tree.feature] <= tree.limit,
                predict_tree(tree.low),
                predict_tree(tree.high),
            )
        return tree

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def build_margin_sql(trees: Sequence[Tree], feature_cols: Sequence[str]) -> str:
    """Build the SQL expression equivalent to ``predict_margins`` over ``feature_cols``."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, Split):
            return f"IF({feature_cols[tree.feature]} <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
        return f"{tree!r}D"

    return " + ".join(map(tree_to_sql, trees))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, (targets - probs) @ design_matrix)
    return float(coefficients[0]), float(coefficients[1])


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 to 1 that achieves ``min_precision``, or 1 if none does."""
    thresholds = np.linspace(0.5, 1, 101)
    predictions = probs >= thresholds[:, None]
    meets_precision = (predictions & labels).sum(
        axis=1
    ) >= min_precision * predictions.sum(axis=1)
    return float(thresholds[meets_precision].min(initial=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _grow_tree(
    feature_bins: list,
    residuals: np.ndarray,
    hessians: np.ndarray,
    row_indices: np.ndarray,
    max_depth: int,
) -> Tree:
    node_residuals = residuals[row_indices]
    node_hessians = hessians[row_indices]
    total_residual = node_residuals.sum()
    total_hessian = node_hessians.sum()
    best_split = None
    best_score = total_residual**2 / (total_hessian + LEAF_L2_PENALTY) + MIN_SPLIT_GAIN
    for feature, (_, bin_indices) in enumerate(
        feature_bins if max_depth and len(row_indices) else ()
    ):
        low_residual, low_hessian = (
            np.bincount(bin_indices[row_indices], weights).cumsum()
            for weights in (node_residuals, node_hessians)
        )
        scores = low_residual**2 / (low_hessian + LEAF_L2_PENALTY)
        scores += (total_residual - low_residual) ** 2 / (
            total_hessian - low_hessian + LEAF_L2_PENALTY
        )
        if scores.max() > best_score:
            best_split = (feature, scores.argmax())
            best_score = scores.max()
    if best_split is None:
        return float(LEARNING_RATE * total_residual / (total_hessian + LEAF_L2_PENALTY))
    feature, split_bin = best_split
    bin_values, bin_indices = feature_bins[feature]
    is_low = bin_indices[row_indices] <= split_bin
    low, high = (
        _grow_tree(feature_bins, residuals, hessians, row_indices[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(feature, int(bin_values[split_bin]), low, high)
