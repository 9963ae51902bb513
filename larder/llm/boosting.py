"""Gradient-boosted trees over small integer features, scored with native Spark expressions.

Training takes distinct feature vectors and their counts, pre-aggregated in Spark, so the input
stays small regardless of the number of source rows.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.values import nested_literal


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count, tree depth, learning rate and L2 penalty on leaf values."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.3
    l2: float = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in level order. Feature values above the split threshold go right."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    config: BoostingConfig,
) -> list[Tree]:
    """Fit trees by Newton boosting on logistic loss. Each row represents ``totals`` examples."""
    trees, margins = [], np.zeros(len(totals))
    for _ in range(config.trees):
        probs = _sigmoid(margins)
        gradient, hessian = totals * probs - positives, totals * probs * (1 - probs)
        nodes, split_features, thresholds = np.zeros(len(totals), int), [], []
        for level in range(config.depth):
            feature, threshold = _find_best_splits(
                features, nodes, 1 << level, gradient, hessian, config.l2
            )
            split_features += feature.tolist()
            thresholds += threshold.tolist()
            nodes = 2 * nodes + (
                features[np.arange(len(nodes)), feature[nodes]] > threshold[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 1 << config.depth)
            for weights in (gradient, hessian)
        )
        leaf_values = -config.rate * grad_sum / (hess_sum + config.l2)
        margins += leaf_values[nodes]
        trees.append(Tree(split_features, thresholds, leaf_values.tolist()))
    return trees


def predict_margin(trees: list[Tree], features: Column) -> Column:
    """Return the log-odds for a feature array by summing its leaf value from each tree."""
    internal_node_count = len(trees[0].cuts)
    levels = F.sequence(F.lit(1), F.lit(internal_node_count.bit_length()))
    ensemble = nested_literal(
        [asdict(tree) for tree in trees],
        "array<struct<features array<int>, cuts array<int>, leaves array<double>>>",
    )

    def predict_tree(tree: Column) -> Column:
        def descend(node: Column, _level: Column) -> Column:
            goes_right = features[tree["features"][node]] > tree["cuts"][node]
            return 2 * node + 1 + goes_right.cast("int")

        return tree["leaves"][
            F.aggregate(levels, F.lit(0), descend) - internal_node_count
        ]

    return F.aggregate(ensemble, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree))


def fit_calibration(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to calibrated log-odds.

    An L2 penalty towards slope 1 and intercept 0 keeps both finite on small or separable samples.
    """
    design = np.column_stack([margins, np.ones_like(margins)])
    prior = np.array([1.0, 0.0])

    def loss(coef: np.ndarray) -> float:
        logits = design @ coef
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + ((coef - prior) ** 2).sum() / 2
        )

    coef = prior
    for _ in range(25):
        probs = _sigmoid(design @ coef)
        gradient = design.T @ (totals * probs - positives) + coef - prior
        hessian = (design.T * totals * probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef = min((coef - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coef[0]), float(coef[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Use histograms to find the feature and threshold with the highest gain for each node."""
    feature_count = features.shape[1]
    bin_count = features.max(initial=0) + 1
    bin_indices = (
        (nodes[:, None] * feature_count + np.arange(feature_count)) * bin_count
        + features
    ).ravel()
    left_grad, left_hess = (
        np.bincount(
            bin_indices,
            weights.repeat(feature_count),
            node_count * feature_count * bin_count,
        )
        .reshape(node_count, feature_count, bin_count)
        .cumsum(axis=2)
        for weights in (gradient, hessian)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gain = left_grad**2 / (left_hess + l2) + right_grad**2 / (right_hess + l2)
    return np.divmod(gain.reshape(node_count, -1).round(9).argmax(axis=1), bin_count)
