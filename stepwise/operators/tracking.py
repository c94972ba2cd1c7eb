"""Following weights that drift, from noisy labels.

The weights of ``w.x = label`` take a random walk; what is known of them after
each row is a mean and a covariance (a Kalman filter).  Row by row that is a chain,
but the effect of several rows on whatever was known before can be summed up, and
such summaries combine in any grouping.  So the rows of a group can be summed up in
parts, by different tasks, and only the parts need to be gone through in order.

All arrays have a leading dimension: one entry for each summary.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np


def _times(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nij,nj->ni", matrices, vectors)


@dataclass
class Summary:
    """What rows do to a known state: with nothing known of the state before, it is
    ``carry`` times that state plus ``mean``, with covariance ``spread``; and the rows
    themselves tell of it by information ``told`` with precision ``precision``."""

    carry: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    told: np.ndarray
    precision: np.ndarray

    @classmethod
    def of_rows(cls, x: np.ndarray, y: np.ndarray, drifted: np.ndarray, noise: float) -> "Summary":
        """One summary for each row; ``drifted`` is the variance that each weight
        gained since the row before."""
        outer = np.einsum("ni,nj->nij", x, x)
        size = (drifted * (x * x).sum(axis=1) + noise)[:, None]
        carry = np.eye(x.shape[1]) - (drifted[:, None] / size)[..., None] * outer
        return cls(carry, drifted[:, None] / size * x * y[:, None], drifted[:, None, None] * carry,
                   x * y[:, None] / size, outer / size[..., None])

    @classmethod
    def of_drift(cls, variance: float, d: int) -> "Summary":
        """No row, but weights that gained ``variance``."""
        none = np.zeros((1, d))
        return cls(np.eye(d)[None], none, variance * np.eye(d)[None], none, np.zeros((1, d, d)))

    @classmethod
    def of_state(cls, mean: np.ndarray, covariance: np.ndarray) -> "Summary":
        """A known state, whatever was before."""
        d = len(mean)
        return cls(np.zeros((1, d, d)), mean[None], covariance[None], np.zeros((1, d)), np.zeros((1, d, d)))

    def then(self, later: "Summary") -> "Summary":
        """Each summary followed by the one at its place in ``later``."""
        between = np.linalg.inv(np.eye(self.mean.shape[1]) + self.spread @ later.precision)
        forward, back = later.carry @ between, np.swapaxes(between @ self.carry, 1, 2)
        return Summary(
            forward @ self.carry, _times(forward, self.mean + _times(self.spread, later.told)) + later.mean,
            forward @ self.spread @ np.swapaxes(later.carry, 1, 2) + later.spread,
            _times(back, later.told - _times(later.precision, self.mean)) + self.told,
            back @ later.precision @ self.carry + self.precision)

    def __getitem__(self, chosen: slice) -> "Summary":
        return Summary(*(part[chosen] for part in astuple(self)))

    def total(self) -> "Summary":
        """All summaries one after the other, as one."""
        found = self
        while len(found.mean) > 1:
            even = len(found.mean) // 2 * 2
            pairs, rest = found[0:even:2].then(found[1:even:2]), found[even:]
            found = Summary(*(np.concatenate(both) for both in zip(astuple(pairs), astuple(rest))))
        return found

    def values(self) -> np.ndarray:
        """A single summary as a flat array."""
        return np.concatenate([part.ravel() for part in astuple(self)])

    @staticmethod
    def size(d: int) -> int:
        """How many values a single summary has."""
        return 3 * d * d + 2 * d

    @classmethod
    def from_values(cls, values: np.ndarray, d: int) -> "Summary":
        shapes = [(1, d, d), (1, d), (1, d, d), (1, d), (1, d, d)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        return cls(*(part.reshape(shape) for part, shape in zip(np.split(values, ends), shapes)))
