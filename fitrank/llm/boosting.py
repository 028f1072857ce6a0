"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense features.

Every feature is assumed to be positively associated with the label, so splits have a monotonic
constraint: higher values never get the lower score. This prevents a few examples from teaching the
model that the absence of all features indicates a positive label.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64

# Pseudo-count given to the uncalibrated prediction in each step of the calibration curve.
PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class BoostingParams:
    """`damping` is the L2 penalty on leaf values, and `least_gain` is the minimum split gain."""

    trees: int = 50
    depth: int = 3
    rate: float = 0.2
    damping: float = 1.0
    least_gain: float = 0.5


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored by level. Feature values above the threshold go right."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(samples))
        node = np.zeros(len(samples), int)
        for features, thresholds in zip(self.features, self.thresholds):
            node = 2 * node + (samples[row_indices, features[node]] > thresholds[node])
        return self.leaves[node]


@dataclass(frozen=True)
class Classifier:
    """A tree ensemble with a monotonic calibration curve from summed margin to probability."""

    trees: list[Tree]
    margins: np.ndarray
    probabilities: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        return np.interp(
            _predict_margins(self.trees, samples), self.margins, self.probabilities
        )


def fit_classifier(
    samples: np.ndarray, labels: np.ndarray, folds: np.ndarray, params: BoostingParams
) -> Classifier:
    """Fit boosted trees and calibrate them on out-of-fold margins.

    If only one class is present, always predict that label. With no samples, always predict 0.
    """
    if labels.all() or not labels.any():
        return Classifier([], np.zeros(1), np.array([float(labels.any())]))
    oof_margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        oof_margins[held_out] = _predict_margins(
            fit_boosted_trees(samples[~held_out], labels[~held_out], params),
            samples[held_out],
        )
    return Classifier(
        fit_boosted_trees(samples, labels, params),
        *fit_isotonic(oof_margins, labels, PRIOR_EXAMPLES)
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    trees, margins = [], np.zeros(len(samples))
    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-margins))
        trees.append(_grow(bins, edges, labels - probs, probs * (1 - probs), params))
        margins += trees[-1].predict(samples)
    return trees


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, prior_examples: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its breakpoints.

    Each pool is smoothed with `prior_examples` pseudo-observations at the probability implied by
    its margins, so that a few labels can't determine a step.
    """
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    lows, highs, positives, counts = np.array(pools).T
    prior_positives = prior_examples / (1 + np.exp(-(lows + highs) / 2))
    probs = np.maximum.accumulate(
        (positives + prior_positives) / (counts + prior_examples)
    )
    return np.column_stack([lows, highs]).ravel(), np.repeat(probs, 2)


def _predict_margins(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `NUM_BINS` upper edges, chosen evenly from value midpoints. The last is infinite."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> Tree:
    num_rows, num_features = bins.shape
    row_indices, node, features, thresholds = (
        np.arange(num_rows),
        np.zeros(num_rows, int),
        [],
        [],
    )
    for level in range(params.depth):
        hist_indices = (
            (node[:, None] * num_features + np.arange(num_features)) * NUM_BINS + bins
        ).ravel()
        residual_sum, hessian_sum = (
            np.bincount(
                hist_indices,
                np.repeat(values, num_features),
                num_features * NUM_BINS << level,
            )
            .reshape(-1, num_features, NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_residual_sum = residual_sum[..., -1:] - residual_sum
        left_value = residual_sum / (hessian_sum + params.damping)
        right_value = right_residual_sum / (
            hessian_sum[..., -1:] - hessian_sum + params.damping
        )
        scores = np.where(
            left_value <= right_value,
            residual_sum * left_value + right_residual_sum * right_value,
            0,
        )
        # Splitting after the last bin is equivalent to not splitting the node.
        scores[..., -1] = (residual_sum * left_value)[..., -1] + params.least_gain
        feature, split_bin = np.divmod(
            scores.reshape(len(scores), -1).argmax(axis=1), NUM_BINS
        )
        features.append(feature)
        thresholds.append(edges[feature, split_bin])
        node = 2 * node + (bins[row_indices, feature[node]] > split_bin[node])
    residual_sum, hessian_sum = (
        np.bincount(node, values, 1 << params.depth) for values in (residuals, hessians)
    )
    return Tree(
        features,
        thresholds,
        params.rate * residual_sum / (hessian_sum + params.damping),
    )
