"""Linear support vector machines, trained in memory on a bounded sample."""

from __future__ import annotations

import numpy as np


def train(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300, positive: float = 0.5) -> np.ndarray:
    """Weights (the last one is the offset) that separate rows labelled ``y`` = 1 from those labelled -1.

    Minimises the squared hinge loss by accelerated gradient steps;
    ``positive`` is the weight of all rows labelled 1 together.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, positive / max((y > 0).sum(), 1), (1 - positive) / max((y < 0).sum(), 1)).astype(x.dtype)
    top = np.ones(x.shape[1], x.dtype)
    for _ in range(12):
        top = x.T @ (share * (x @ top))
        steepest = float(np.linalg.norm(top))
        top /= steepest
    rate = 1 / (2.2 * steepest + penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (share * y * miss)))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def calibrate(margin: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities of label 1."""
    a, b = 1.0, 0.0
    target = np.where(label > 0, (label.sum() + 1) / (label.sum() + 2), 1 / ((label == 0).sum() + 2))
    for _ in range(steps):
        p = probability(margin, a, b)
        slope = p * (1 - p) + 1e-9
        gradient = np.array([((p - target) * margin).sum() + 1e-3 * a, (p - target).sum()])
        cross = (slope * margin).sum()
        bend = np.array([[(slope * margin**2).sum() + 1e-3, cross], [cross, slope.sum() + 1e-3]])
        step = np.linalg.solve(bend, gradient)
        step *= min(1, 2 / (np.abs(step).max() + 1e-12))
        a, b = a - step[0], b - step[1]
    return max(float(a), 1e-3), float(b)


def probability(margin: np.ndarray, a: float, b: float) -> np.ndarray:
    """The logistic curve of ``calibrate``."""
    return 1 / (1 + np.exp(-np.clip(a * margin + b, -40, 40)))
