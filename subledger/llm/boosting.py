"""Gradient-boosted regression trees for two classes, for small bounded samples of numeric features."""

from __future__ import annotations

import numpy as np


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested (feature, cut, below, above), its leaves Newton steps."""
    if depth:
        best = (1e-3, 0, 0.0)
        whole = slope.sum() ** 2 / (curve.sum() + 1)
        for f in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 19), method="lower")):
                low = x[:, f] <= cut
                if 0 < low.sum() < len(x):
                    s, c = slope[low].sum(), curve[low].sum()
                    gain = s ** 2 / (c + 1) + (slope.sum() - s) ** 2 / (curve.sum() - c + 1) - whole
                    best = max(best, (gain, f, cut))
        if best[0] > 1e-3:
            low = x[:, best[1]] <= best[2]
            return best[1], best[2], _grow(x[low], slope[low], curve[low], depth - 1), _grow(x[~low], slope[~low], curve[~low], depth - 1)
    return float(slope.sum() / (curve.sum() + 1))


def _value(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, below, above = tree
    return np.where(x[:, feature] <= cut, _value(below, x), _value(above, x))


def boosted_chance(trees: list, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-0.3 * sum((_value(t, x) for t in trees), np.zeros(len(x)))))


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3) -> list:
    """Fit trees to labels of 0 and 1; without examples there are none, and every chance is one half."""
    trees: list = []
    for _ in range(rounds if len(y) else 0):
        p = boosted_chance(trees, x)
        trees.append(_grow(x, y - p, p * (1 - p), depth))
    return trees
