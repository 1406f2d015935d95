"""Gradient-boosted trees of two levels for small feature tables, with calibrated scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    limit: float


class Tree(NamedTuple):
    """A root split and one split on each side of it; ``leaves`` has the four values."""

    root: Split
    sides: tuple[Split, Split]
    leaves: np.ndarray

    def values(self, x: np.ndarray) -> np.ndarray:
        right = x[:, self.root.feature] > self.root.limit
        upper = np.where(right, x[:, self.sides[1].feature] > self.sides[1].limit, x[:, self.sides[0].feature] > self.sides[0].limit)
        return self.leaves[2 * right + upper]


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> Split:
    """The split with the largest gain in loss, over up to 16 limits a feature."""
    best, found = -1.0, Split(0, np.inf)
    for f in range(x.shape[1]):
        for limit in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 16), method="lower"))[:-1] if len(x) else ():
            low = x[:, f] <= limit
            g, h, all_g, all_h = slope[low].sum(), curve[low].sum(), slope.sum(), curve.sum()
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            if gain > best:
                best, found = gain, Split(f, float(limit))
    return found


class Model(NamedTuple):
    """Trees, the line that turns their sum into a log-odds score, and the least score to accept."""

    trees: list[Tree]
    line: tuple[float, float]
    threshold: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = sum((t.values(x) for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-np.clip(self.line[0] * total + self.line[1], -30, 30)))


def boosted(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, precision: float = 0.98) -> Model:
    """Fit on three quarters of the rows; calibrate on the rest and pick the threshold there.

    The threshold is the lowest at which accepted rows are right with at least ``precision``.
    """
    held = np.arange(len(y)) % 4 == 3
    fit_x, fit_y, total, made = x[~held], y[~held], np.zeros((~held).sum()), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = fit_y - p, p * (1 - p)
        root = _best_split(fit_x, slope, curve)
        right = fit_x[:, root.feature] > root.limit
        sides = tuple(_best_split(fit_x[s], slope[s], curve[s]) for s in (~right, right))
        upper = np.where(right, fit_x[:, sides[1].feature] > sides[1].limit, fit_x[:, sides[0].feature] > sides[0].limit)
        leaf = 2 * right + upper
        tree = Tree(root, sides, rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1))
        total = total + tree.values(fit_x)
        made.append(tree)
    raw, want = sum(t.values(x[held]) for t in made), y[held]
    a, b = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30))) - want
        a, b = a - 0.05 * float((error * raw).mean()), b - 0.05 * float(error.mean())
    model = Model(made, (a, b), 1.0)
    scores = model.scores(x[held])
    order = np.argsort(-scores)
    right = np.cumsum(want[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return model._replace(threshold=max(0.5, float(scores[order][good[-1]])) if len(good) else 1.0)
