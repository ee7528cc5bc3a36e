"""Boosted decision trees for one table of training rows, in NumPy.

Made for many fits of moderate size, each of which runs in one Spark task.  Trees
are grown level by level on feature histograms, with second-order gradients of the
weighted logistic loss and an L2 penalty on leaf values.  Missing values are a bin of
their own, below all others.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# workers get these functions with the job and need not have the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64
# Least sum of second derivatives on either side of a split.
MIN_HESSIAN = 1.0


@dataclass
class BoostedTrees:
    """Complete trees of one depth; tree t, node i splits at features[t, i] > thresholds[t, i]."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def margins(self, rows: np.ndarray, stages: list[int] | None = None) -> np.ndarray:
        """Log-odds of each row; with `stages`, one column for each number of first trees."""
        total, kept = np.full(len(rows), self.base), {0: np.full(len(rows), self.base)}
        every, depth = np.arange(len(rows)), int(np.log2(self.leaves.shape[1]))
        for t in range(len(self.leaves)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, self.features[t, node]] > self.thresholds[t, node])
            total = total + self.leaves[t, node - (2 ** depth - 1)]
            if stages and t + 1 in stages:
                kept[t + 1] = total
        return np.column_stack([kept[s] for s in stages]) if stages else total


def _binned(rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Bin 0 holds missing values, bin k + 1 those above edge k - 1 and up to edge k."""
    bins, edges = np.zeros(rows.shape, np.int64), []
    for j, column in enumerate(rows.T):
        known = column[~np.isnan(column)]
        cuts = np.unique(np.quantile(known, np.linspace(0, 1, BINS)[1:-1], method="lower")) if len(known) else known
        bins[:, j] = np.where(np.isnan(column), 0, 1 + np.searchsorted(cuts, column))
        edges.append(np.concatenate([[-np.inf], cuts]))
    return bins, edges


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int, rate: float,
              trees: int, penalty: float) -> BoostedTrees:
    """Fit labels 0 and 1.  Equal gains go to the first feature and the lowest threshold."""
    bins, edges = _binned(rows)
    width, count = BINS + 1, rows.shape[1]
    inner, flat = 2 ** depth - 1, bins + np.arange(count) * width
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    positive = float(np.clip((weights * labels).sum() / weights.sum(), 1e-6, 1 - 1e-6))
    base = float(np.log(positive / (1 - positive)))
    margin = np.full(len(rows), base)
    every = np.arange(len(rows))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = weights * (p - labels), weights * p * (1 - p)
        slopes, curves = np.repeat(slope, count), np.repeat(curve, count)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cells = (flat + ((node - first) * count * width)[:, None]).ravel()
            g, h = (np.bincount(cells, v, nodes * count * width).reshape(nodes, count, width).cumsum(axis=2)
                    for v in (slopes, curves))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
            gain[(h < MIN_HESSIAN) | (all_h - h < MIN_HESSIAN)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-9):
                feature, cut = divmod(int(best[i]), width)
                features[t, first + i], thresholds[t, first + i] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[every, features[t, node]] > thresholds[t, node])
        leaf = node - inner
        total_g, total_h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        leaves[t] = -rate * total_g / (total_h + penalty)
        margin = margin + leaves[t, leaf]
    return BoostedTrees(features, thresholds, leaves, base)


def ranking_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Share of (1, 0) pairs in the right order; ties count half."""
    _, place, counts = np.unique(scores, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[place]
    ones = int((labels == 1).sum())
    return float((ranks[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones)))
