"""Histogram gradient-boosted trees for a yes/no label, stored as flat arrays.

Every tree is a complete binary tree of one depth, so a table of trees is
three arrays and a batch of rows walks all of them with array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` have a column for every inner node,
    ``leaf`` one for every leaf; row values above the threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, smoothing: float = 5.0) -> Trees:
    """Trees for P(y = 1). Values are compared by their bin; bin edges are
    quantiles. Without rows, or with one label only, the result is constant."""
    inner, width = 2 ** depth - 1, x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(feature[:0], threshold[:0], leaf[:0], base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)], axis=1)
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + codes).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                    for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g ** 2 / (all_h + smoothing)
            gain = gain[:, :, :-1].reshape(count, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(count), best] > 1e-6
            f, b = best // (bins - 1), best % (bins - 1)
            feature[t, first:first + count] = f
            threshold[t, first:first + count] = np.where(split, edges[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        end = node - inner
        leaf[t] = rate * np.bincount(end, slope, inner + 1) / (np.bincount(end, curve, inner + 1) + smoothing)
        score += leaf[t, end]
    return Trees(feature, threshold, leaf, base)
