"""Small gradient-boosted trees for classifying candidates inside tasks.

The models here have a few dozen features, learn from a bounded sample and are
broadcast, so that every task can score its own candidates while it reads a
text or a page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_SMOOTHING = 1.0


@dataclass
class BoostedTrees:
    """Complete binary trees: per tree the split of every inner node and the value of every leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for every row."""
        out = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            out += values[node - len(features)]
        return out

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, *, trees: int = 40, depth: int = 4,
                      rate: float = 0.2) -> BoostedTrees:
    """Fit log-loss boosted trees on histograms of the features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(rows), base)
    inner = 2 ** depth - 1
    all_features, all_thresholds, all_values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = labels - p, p * (1 - p)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f, edge in enumerate(edges):
                cell = (node - first) * _BINS + binned[:, f]
                g = np.bincount(cell, slope, width * _BINS).reshape(width, _BINS)
                h = np.bincount(cell, curve, width * _BINS).reshape(width, _BINS)
                left_g, left_h = g.cumsum(axis=1)[:, :len(edge)], h.cumsum(axis=1)[:, :len(edge)]
                if not left_g.size:
                    continue
                total_g, total_h = g.sum(axis=1, keepdims=True), h.sum(axis=1, keepdims=True)
                gain = (left_g ** 2 / (left_h + _SMOOTHING)
                        + (total_g - left_g) ** 2 / (total_h - left_h + _SMOOTHING)
                        - total_g ** 2 / (total_h + _SMOOTHING))
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best = np.where(better, gain[np.arange(width), cut], best)
                features[first:first + width][better] = f
                thresholds[first:first + width][better] = edge[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + _SMOOTHING)
        margin += values[leaf]
        all_features.append(features)
        all_thresholds.append(thresholds)
        all_values.append(values)
    return BoostedTrees(base, np.array(all_features), np.array(all_thresholds), np.array(all_values))
