"""Linear classifiers by Newton steps: logistic regression and a kernel machine on random features.

Both minimize a sum of row losses and a penalty on the weights. A step solves the
quadratic that the loss looks like at the current weights, directly for the squared
penalty and weight by weight for the absolute one, and is shortened until the true
objective falls. Steps go on until it stays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Row losses: value, slope and curvature at the margins for 0/1 labels.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def logistic_loss(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    likely = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
    return np.logaddexp(0, margin) - y * margin, likely - y, likely * (1 - likely)


def squared_hinge_loss(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    side = 2 * y - 1
    short = np.maximum(1 - side * margin, 0)
    return short**2, -2 * side * short, 2.0 * (short > 0)


def _absolute_step(curve: np.ndarray, slope: np.ndarray, at: np.ndarray, lasso: np.ndarray) -> np.ndarray:
    """The weights near ``at`` that minimize the quadratic plus absolute penalties, one after the other."""
    new, bend = at.copy(), np.diag(curve)
    pull = slope.copy()  # the quadratic's slope at ``new``
    for _ in range(1000):
        moved = 0.0
        for j in np.flatnonzero(bend > 1e-12):
            goal = new[j] - pull[j] / bend[j]
            goal = np.sign(goal) * max(abs(goal) - lasso[j] / bend[j], 0.0)
            if goal != new[j]:
                pull += curve[:, j] * (goal - new[j])
                moved = max(moved, abs(goal - new[j]) * np.sqrt(bend[j]))
                new[j] = goal
        if moved < 1e-7:
            break
    return new


def minimize(x: np.ndarray, y: np.ndarray, weight: np.ndarray, loss: Loss, penalty: float, absolute: bool = False) -> np.ndarray:
    """Weights of the columns of ``x`` and, last, of a constant that is not penalized.

    Minimizes the weighted loss plus ``penalty`` times half the squared weights or, if
    ``absolute``, their absolute values.
    """
    x = np.column_stack([x, np.ones(len(x))])
    each = np.full(x.shape[1], penalty)
    each[-1] = 0.0

    def cost(values: np.ndarray, at: np.ndarray) -> float:
        return float(weight @ values + each @ (np.abs(at) if absolute else at * at / 2))

    at = np.zeros(x.shape[1])
    values, slope, bend = loss(x @ at, y)
    now = cost(values, at)
    while True:
        pull, curve = x.T @ (weight * slope), (x * (weight * bend)[:, None]).T @ x
        curve[np.diag_indices_from(curve)] += 1e-9 * max(1.0, float(weight.sum()))
        goal = _absolute_step(curve, pull, at, each) if absolute else at - np.linalg.solve(curve + np.diag(each), pull + each * at)
        share = 1.0
        while True:
            new = at + share * (goal - at)
            values, slope, bend = loss(x @ new, y)
            after = cost(values, new)
            if after <= now or share < 1e-6:
                break
            share /= 2
        if now - after <= 1e-7 * (1 + abs(now)):
            return new if after <= now else at
        at, now = new, after


def waves(width: int, gamma: float, count: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies and phases whose cosines make the inner products of an RBF kernel.

    One draw serves all values of ``gamma``, which only scales it.
    """
    rng = np.random.default_rng(seed)
    return rng.normal(size=(width, count)) * np.sqrt(2 * gamma), rng.uniform(0, 2 * np.pi, count)


def lift(z: np.ndarray, frequencies: np.ndarray, phases: np.ndarray) -> np.ndarray:
    return np.sqrt(2 / len(phases)) * np.cos(z @ frequencies + phases)
