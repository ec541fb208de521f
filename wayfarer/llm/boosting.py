"""Gradient-boosted regression trees for a binary label, small enough to fit in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
DEPTH = 3


@dataclass
class BoostedTrees:
    """Full trees of fixed depth: node i of a tree leads to 2i + 1, or to 2i + 2 if its feature exceeds the cut."""

    feature: np.ndarray  #: trees x inner nodes
    cut: np.ndarray
    leaf: np.ndarray  #: trees x leaves
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        row = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.25, ridge: float = 2.0) -> BoostedTrees:
    """Fit by second-order boosting of the logistic loss over binned features."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    inner = (1 << DEPTH) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), 0.0)
    mean = np.clip(y.mean(), 0.01, 0.99)
    model.start = float(np.log(mean / (1 - mean)))
    margin = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, count = (1 << level) - 1, 1 << level
            gain = np.zeros(count)
            for f in range(width):
                slot = (node - first) * BINS + binned[:, f]
                g = np.bincount(slot, slope, count * BINS).reshape(count, BINS).cumsum(axis=1)
                h = np.bincount(slot, curve, count * BINS).reshape(count, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                value = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                best = value[:, : len(cuts[f])].argmax(axis=1)
                better = np.flatnonzero(value[np.arange(count), best] > gain + 1e-9)
                gain[better] = value[better, best[better]]
                model.feature[t, first + better] = f
                model.cut[t, first + better] = cuts[f][best[better]]
            own = model.feature[t, node]
            node = 2 * node + 1 + (x[np.arange(n), own] > model.cut[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.leaf[t] = -rate * g / (h + ridge)
        margin += model.leaf[t, leaf]
    return model
