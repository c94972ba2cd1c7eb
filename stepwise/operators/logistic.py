"""Logistic regression by Newton steps.

Each step needs one pass over the rows, which adds up loss, gradient and second
derivatives; only these sums reach the driver.  The loss is convex, so a step that
is halved until it lowers the loss always leads to the one minimum.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.functions.vectors import vec_dot

SETTLED = 1e-12
MOST_STEPS = 100


def probability(features: Column, weights: np.ndarray) -> Column:
    """``1 / (1 + exp(-w.x))``."""
    return 1 / (1 + F.exp(-vec_dot(features, weights.tolist())))


def _look(examples: DataFrame, w: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised mean loss at ``w``, its gradient and its second derivatives."""
    d = len(w)
    at = examples.select("features", "label", vec_dot(F.col("features"), w.tolist()).alias("z"))
    at = at.withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
    x = [F.col("features")[i] for i in range(d)]
    z, p, y = F.col("z"), F.col("p"), F.col("label")
    cells = [(i, j) for i in range(d) for j in range(i, d)]
    # ln(1 + exp(z)) - y z, written so that no exponential overflows
    loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
    mean = at.agg(F.avg(loss), *[F.avg((p - y) * v) for v in x], *[F.avg(p * (1 - p) * x[i] * x[j]) for i, j in cells]).first()
    loss, *sums = (v or 0.0 for v in mean)
    curve = np.zeros((d, d))
    for (i, j), value in zip(cells, sums[d:]):
        curve[i, j] = curve[j, i] = value
    return loss + penalty * w @ w, np.array(sums[:d]) + 2 * penalty * w, curve + 2 * penalty * np.eye(d)


def fit_logistic(examples: DataFrame, d: int, penalty: float) -> np.ndarray:
    """The ``d`` weights that minimise the mean of ``-ln(probability of label)``
    plus ``penalty * w.w``, for labels 0 and 1.  Without rows they are 0.

    ``penalty`` must be above 0, which makes the minimum unique."""
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    w = np.zeros(d)
    loss, gradient, curve = _look(examples, w, penalty)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curve, gradient)
        while np.abs(step).max() > SETTLED * (1 + np.abs(w).max()):
            found = _look(examples, w - step, penalty)
            # close to the minimum the loss no longer tells steps apart, the gradient does
            if found[0] < loss or np.abs(found[1]).max() < np.abs(gradient).max():
                break
            step /= 2
        else:
            return w
        w = w - step
        loss, gradient, curve = found
    return w
