"""Gradient-boosted trees for yes-or-no questions, trained on feature matrices that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: a feature and a threshold per inner node, a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        total = np.full(len(x), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, count: int = 40, depth: int = 4, rate: float = 0.25, bins: int = 32, ridge: float = 1.0) -> Trees:
    """Each tree is fitted to what the ones before it leave; splits are searched on quantiles of each feature."""
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)])
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    total = np.full(len(y), start)
    inner = 2**depth - 1
    cells = binned + np.arange(x.shape[1]) * bins
    features, thresholds, values = [], [], []
    for _ in range(count):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            for at in range(2**level - 1, 2 ** (level + 1) - 1):
                rows = np.flatnonzero(node == at)
                if len(rows) < 20:
                    continue
                flat = cells[rows].ravel()
                sums = [np.bincount(flat, np.repeat(v[rows], x.shape[1]), x.shape[1] * bins).reshape(-1, bins) for v in (slope, weight)]
                g, h = (np.cumsum(v, axis=1) for v in sums)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                j, b = np.unravel_index(np.argmax(gain), gain.shape)
                if b < len(cuts[j]) and gain[j, b] > g[j, -1] ** 2 / (h[j, -1] + ridge) + 1e-6:
                    feature[at], threshold[at] = j, cuts[j][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), start)
