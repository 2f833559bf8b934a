"""Binary classification by gradient-boosted trees over histograms.

Features are cut into at most 255 bins once; trees then grow level by level from
sums of gradients per bin.  A fitted model is a handful of arrays, and a batch
of rows walks all trees together, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: node i of a tree has children 2i+1 and 2i+2.
    ``feature`` and ``cut`` hold inner nodes (trees x 2**depth - 1), a row
    going right above the cut; ``value`` holds the leaves."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        total = np.full(len(rows), self.start)
        for first in range(0, len(rows), 4096):
            part = rows[first:first + 4096]
            at = np.zeros((len(part), trees), np.int64)
            tree, row = np.arange(trees), np.arange(len(part))[:, None]
            for _ in range((inner + 1).bit_length() - 1):
                at = 2 * at + 1 + (part[row, self.feature[tree, at]] > self.cut[tree, at])
            total[first:first + 4096] += self.value[tree, at - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        smooth: float = 5.0, bins: int = 255) -> Trees:
    """Fit ``trees`` trees of ``depth`` levels to 0/1 labels by logistic loss.
    ``smooth`` pulls leaves with few rows towards 0."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1)
            for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], 1)
    share = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    score = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            best = np.zeros(nodes)
            choice = np.full((nodes, 2), [0, bins])
            for f in range(width):
                cell = (at - first) * (bins + 1) + binned[:, f]
                g, h = (np.bincount(cell, w, nodes * (bins + 1)).reshape(nodes, -1).cumsum(1) for w in (slope, curve))
                gain = g**2 / (h + smooth) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + smooth) \
                    - g[:, -1:]**2 / (h[:, -1:] + smooth)
                at_best = gain.argmax(1)
                found = gain[np.arange(nodes), at_best]
                better = found > best + 1e-9
                best[better] = found[better]
                choice[better] = np.c_[np.full(nodes, f), at_best][better]
            for node, (f, b) in enumerate(choice):
                model.feature[t, first + node] = f
                if b < len(cuts[f]):
                    model.cut[t, first + node] = cuts[f][b]
            f, b = choice[at - first].T
            at = 2 * at + 1 + (binned[np.arange(n), f] > b)
        leaf = at - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.value[t] = rate * g / (h + smooth)
        score += model.value[t][leaf]
    return model
