"""Models with few non-zero weights, from sums over the rows.

The penalised squared error is convex, and each weight's best value given the
others is known.  Weights are improved in turn, those that are not zero more often,
until a solution of the equations of these alone proves best among all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SETTLED = 1e-10
MOST_TURNS = 100_000


def _improve(w: np.ndarray, gram: np.ndarray, pull: np.ndarray, half: float, chosen: np.ndarray) -> float:
    """Give each chosen weight its best value in turn; returns the largest change."""
    change = 0.0
    for i in chosen.tolist():
        if gram[i, i] > 0:
            alone = pull[i] - gram[i] @ w + gram[i, i] * w[i]
            new = np.sign(alone) * max(abs(alone) - half, 0.0) / gram[i, i]
            change, w[i] = max(change, abs(new - w[i])), new
    return change


def _exact(w: np.ndarray, gram: np.ndarray, pull: np.ndarray, half: float) -> np.ndarray | None:
    """The best weights, if just those of ``w`` with their signs are not zero."""
    active, signs = np.flatnonzero(w), np.sign(w[w != 0])
    found = np.zeros(len(w))
    found[active] = np.linalg.lstsq(gram[np.ix_(active, active)], pull[active] - half * signs, rcond=None)[0]
    slack = np.abs(pull - gram @ found) - half
    if (found[active] * signs > 0).all() and slack.max() <= SETTLED * half:
        return found
    return None


def sparse_weights(gram: np.ndarray, pull: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """The ``w`` that minimises ``w.gram.w - 2 pull.w + penalty * sum |w|``."""
    w, every = start.copy(), np.arange(len(pull))
    for _ in range(MOST_TURNS):
        change = _improve(w, gram, pull, penalty / 2, every)
        for _ in range(100):
            if _improve(w, gram, pull, penalty / 2, np.flatnonzero(w)) <= SETTLED * change:
                break
        found = _exact(w, gram, pull, penalty / 2)
        if found is not None:
            return found
    return w


def sparse_path(n: float, xtx: np.ndarray, xty: np.ndarray, yy: float, steps: int) -> Iterator[tuple[int, int, float, float, float | None]]:
    """``step, dim, penalty, weight, mse`` for ``steps`` penalties, each half the one
    before, from the least penalty at which all weights are 0.  Without rows or
    anything to learn the weights stay 0."""
    rows = max(n, 1)
    gram, pull = np.asarray(xtx) / rows, np.asarray(xty) / rows
    first, w = 2 * np.abs(pull).max(), np.zeros(len(pull))
    for step in range(1, steps + 1):
        penalty = first / 2 ** step
        if penalty > 0:
            w = sparse_weights(gram, pull, penalty, w)
        error = float(w @ gram @ w - 2 * pull @ w + yy / rows) if n else None
        yield from ((step, i, float(penalty), float(v), error) for i, v in enumerate(w))
