"""Small gradient-boosted trees for yes/no labels, with monotonic constraints.

The trees are complete binary trees of one depth, kept as flat numpy arrays, so a
whole batch of rows is scored with a few array lookups per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Node ``i`` of a tree has children ``2i + 1`` (value <= threshold) and ``2i + 2``."""

    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes
    leaves: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        score, at = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(
    rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, smoothing: float = 5.0
) -> BoostedTrees:
    """Fit to labels 0 and 1; ``directions`` holds 1, -1 or 0 for each feature.

    With -1 the probability never rises as the feature grows, with 1 it never
    falls. Without rows, or with one label only, the model has no trees and gives
    the (smoothed) share of label 1.
    """
    inner, n_leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, n_leaves)))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T)], 1)
    score = np.full(len(rows), base)
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, n_leaves)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            own = np.flatnonzero(node == i)
            feature, cut, middle = _best_cut(binned[own], gradient[own], weight[own], cuts, directions, bounds[i], smoothing, bins)
            low, high = bounds[i]
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if feature is not None:
                model.features[t, i], model.thresholds[t, i] = feature, cuts[feature][cut]
                if directions[feature] > 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (low, middle), (middle, high)
                elif directions[feature] < 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (middle, high), (low, middle)
            right = binned[own, feature] > cut if feature is not None else np.zeros(len(own), bool)
            node[own] = 2 * i + 1 + right
        leaf = node - inner
        g, w = np.bincount(leaf, gradient, n_leaves), np.bincount(leaf, weight, n_leaves)
        limits = np.array([bounds[inner + k] for k in range(n_leaves)])
        model.leaves[t] = rate * np.clip(g / (w + smoothing), limits[:, 0], limits[:, 1])
        score += model.leaves[t][leaf]
    return model


def _best_cut(binned, gradient, weight, cuts, directions, bounds, smoothing, bins):
    """(feature, cut, middle value) with the largest gain among allowed cuts, or Nones."""
    best, found = 1e-6, (None, None, 0.0)
    total_g, total_w = gradient.sum(), weight.sum()
    for f, direction in enumerate(directions):
        if not len(cuts[f]) or not len(binned):
            continue
        g = np.cumsum(np.bincount(binned[:, f], gradient, bins + 1))[: len(cuts[f])]
        w = np.cumsum(np.bincount(binned[:, f], weight, bins + 1))[: len(cuts[f])]
        left = np.clip(g / (w + smoothing), *bounds)
        right = np.clip((total_g - g) / (total_w - w + smoothing), *bounds)
        gain = g**2 / (w + smoothing) + (total_g - g) ** 2 / (total_w - w + smoothing) - total_g**2 / (total_w + smoothing)
        gain = np.where((right - left) * direction >= 0, gain, -1.0)
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, found = gain[k], (f, k, (left[k] + right[k]) / 2)
    return found
