"""NumPy kernels run inside Spark tasks on Arrow batches.

Two families:

* **Affine maps** (SGD, momentum).  With squared error a row update is affine
  in the optimiser state, so any contiguous run of rows is one affine map.
  SGD acts on ``s = (w, 1)``: ``w <- w - 2a x (x.w - y)``.  Momentum acts on
  ``s = (w, v, 1)``: ``v <- b v + 2a x (x.w - y)``, ``w <- w - v``.  Maps of
  runs can be built in parallel and composed in order afterwards, which gives
  exactly the serial result (Maleki et al., "Parallel SGD with sound
  combiners", 2017).
* **Serial folds** (normalised step, AdaGrad).  These updates are not affine,
  so rows are folded one after another from a known start.

A map is stored flat (row-major) as ``array<double>`` of size ``D*D``.
"""

from __future__ import annotations

import math

import numpy as np

TREE_MAX_DIM = 16
# Rows whose residuals are solved for together in wide models.
SOLVED_ROWS = 64


class AffineKernel:
    """Base class of affine update rules."""

    kind = "affine"

    def dim(self, d: int) -> int:
        raise NotImplementedError

    def row_matrices(self, X: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Per-row update matrices, shape (m, D, D)."""
        raise NotImplementedError

    def fold_sequential(self, M: np.ndarray, X: np.ndarray, y: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def fold(self, M: np.ndarray, X: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Map of the run ``M`` followed by the rows ``X, y`` in order."""
        if X.shape[0] == 0:
            return M
        D = M.shape[0]
        if D <= TREE_MAX_DIM:
            return tree_product(self.row_matrices(X, y)) @ M
        return self.fold_sequential(M, X, y)

    def initial_state(self, d: int, weights=None, velocity=None) -> np.ndarray:
        raise NotImplementedError

    def split_state(self, s: np.ndarray, d: int) -> dict:
        raise NotImplementedError


def successive_residuals(X: np.ndarray, start: np.ndarray, step: float, reach: np.ndarray) -> np.ndarray:
    """Residual of each row under the weights that the rows before it leave.

    ``start`` holds the residuals without those updates.  Row ``k`` takes
    ``step * reach[i - k - 1] * (x_i . x_k)`` times its own residual off that of a
    later row ``i``, which is a triangular system."""
    m = len(X)
    lag = np.arange(m)[:, None] - np.arange(m)
    taken = np.where(lag > 0, reach[np.maximum(lag - 1, 0)] * (X @ X.T), 0.0)
    return np.linalg.solve(np.eye(m) + step * taken, start)


class SGDKernel(AffineKernel):
    name = "sgd"

    def __init__(self, alpha: float):
        self.alpha = float(alpha)

    def dim(self, d: int) -> int:
        return d + 1

    def row_matrices(self, X, y):
        m, d = X.shape
        D = d + 1
        A = np.broadcast_to(np.eye(D), (m, D, D)).copy()
        u = (-2.0 * self.alpha) * X                      # (m, d)
        A[:, :d, :d] += u[:, :, None] * X[:, None, :]
        A[:, :d, d] += u * (-y)[:, None]
        return A

    def fold_sequential(self, M, X, y):
        M = M.copy()
        d, a2 = X.shape[1], 2.0 * self.alpha
        for first in range(0, len(X), SOLVED_ROWS):
            x, t = X[first:first + SOLVED_ROWS], y[first:first + SOLVED_ROWS]
            r = successive_residuals(x, x @ M[:d] - np.outer(t, M[d]), a2, np.ones(len(x)))
            M[:d] -= a2 * (x.T @ r)
        return M

    def initial_state(self, d, weights=None, velocity=None):
        s = np.zeros(d + 1)
        if weights is not None:
            s[:d] = weights
        s[d] = 1.0
        return s

    def split_state(self, s, d):
        return {"weight": s[:d]}


class MomentumKernel(AffineKernel):
    name = "momentum"

    def __init__(self, alpha: float, beta: float):
        self.alpha = float(alpha)
        self.beta = float(beta)

    def dim(self, d: int) -> int:
        return 2 * d + 1

    def row_matrices(self, X, y):
        m, d = X.shape
        D = 2 * d + 1
        base = np.eye(D)
        base[:d, d:2 * d] = -self.beta * np.eye(d)
        base[d:2 * d, d:2 * d] = self.beta * np.eye(d)
        A = np.broadcast_to(base, (m, D, D)).copy()
        a2 = 2.0 * self.alpha
        # residual functional r = x.w - y acting on (w, v, 1)
        outer = a2 * X[:, :, None] * X[:, None, :]       # (m, d, d)
        off = a2 * X * (-y)[:, None]                     # (m, d)
        A[:, d:2 * d, :d] += outer
        A[:, d:2 * d, 2 * d] += off
        A[:, :d, :d] -= outer
        A[:, :d, 2 * d] -= off
        return A

    def fold_sequential(self, M, X, y):
        M = M.copy()
        d, a2 = X.shape[1], 2.0 * self.alpha
        for first in range(0, len(X), SOLVED_ROWS):
            x, t = X[first:first + SOLVED_ROWS], y[first:first + SOLVED_ROWS]
            w, v = M[:d], M[d:2 * d]
            power = self.beta ** np.arange(len(x) + 1)
            reach = np.cumsum(power)             # what a velocity moves in 1, 2, ... rows
            coasted = self.beta * np.r_[0.0, reach[:-1]]
            start = x @ w - coasted[:-1, None] * (x @ v) - np.outer(t, M[2 * d])
            r = successive_residuals(x, start, a2, reach[:-1])
            M[:d] = w - coasted[-1] * v - a2 * (x.T @ (reach[:-1][::-1, None] * r))
            M[d:2 * d] = power[-1] * v + a2 * (x.T @ (power[:-1][::-1, None] * r))
        return M

    def initial_state(self, d, weights=None, velocity=None):
        s = np.zeros(2 * d + 1)
        if weights is not None:
            s[:d] = weights
        if velocity is not None:
            s[d:2 * d] = velocity
        s[2 * d] = 1.0
        return s

    def split_state(self, s, d):
        return {"weight": s[:d], "velocity": s[d:2 * d]}


def tree_product(A: np.ndarray) -> np.ndarray:
    """A[m-1] @ ... @ A[1] @ A[0] by pairwise products (row 0 applied first)."""
    while A.shape[0] > 1:
        m = A.shape[0]
        half = m // 2
        paired = A[1:2 * half:2] @ A[0:2 * half:2]
        if m % 2:
            A = np.concatenate([paired, A[-1:]], axis=0)
        else:
            A = paired
    return A[0]


def compose(maps: list[np.ndarray]) -> np.ndarray:
    """Maps of consecutive runs, first run first, as one map."""
    if not maps:
        raise ValueError("nothing to compose")
    if len(maps) == 1:
        return maps[0]
    return tree_product(np.stack(maps))


class NormalizedKernel:
    """``w <- w - a g / sqrt(g.g + eps)`` per row, ``g = 2 (w.x - y) x``:
    a step of length just under ``a`` along the row gradient."""

    kind = "serial"
    name = "normalized"

    def __init__(self, alpha: float, eps: float = 1e-8):
        self.alpha = float(alpha)
        self.eps = float(eps)

    def state_size(self, d: int) -> int:
        return d

    def initial_state(self, d, weights=None, velocity=None):
        s = np.zeros(d)
        if weights is not None:
            s[:] = weights
        return s

    def fold(self, s, X, y):
        """Sums run from left to right at every width, as in SQL: the rule jumps
        where the residual changes sign, so the last bit of a product matters."""
        w = [float(v) for v in s]
        for x, target in zip(X.tolist(), y.tolist()):
            r = 0.0
            for wj, xj in zip(w, x):
                r += wj * xj
            slope = 2.0 * (r - target)
            g = [slope * xj for xj in x]
            gg = 0.0
            for gj in g:
                gg += gj * gj
            root = math.sqrt(gg + self.eps)
            w = [wj - self.alpha * gj / root for wj, gj in zip(w, g)]
        return np.array(w)

    def split_state(self, s, d):
        return {"weight": s[:d]}


class AdagradKernel:
    """Per-coordinate AdaGrad (Duchi, Hazan and Singer, 2011):
    ``G_i <- G_i + g_i^2``, ``w_i <- w_i - a g_i / sqrt(G_i + eps)``."""

    kind = "serial"
    name = "adagrad"

    def __init__(self, alpha: float, eps: float = 1e-8):
        self.alpha = float(alpha)
        self.eps = float(eps)

    def state_size(self, d: int) -> int:
        return 2 * d

    def initial_state(self, d, weights=None, velocity=None):
        s = np.zeros(2 * d)
        if weights is not None:
            s[:d] = weights
        return s

    def fold(self, s, X, y):
        a, eps = self.alpha, self.eps
        m, d = X.shape
        w = [float(v) for v in s[:d]]
        G = [float(v) for v in s[d:]]
        rows = X.tolist()
        ys = y.tolist()
        for i in range(m):
            x = rows[i]
            r = w[0] * x[0]
            for j in range(1, d):
                r += w[j] * x[j]
            r -= ys[i]
            for j in range(d):
                g = 2.0 * r * x[j]
                G[j] += g * g
                w[j] -= a * g / math.sqrt(G[j] + eps)
        return np.array(w + G)

    def split_state(self, s, d):
        return {"weight": s[:d], "accumulator": s[d:2 * d]}


class BlockMapKernel(AffineKernel):
    """Composes precomputed per-row affine maps: each input row's ``features``
    is a flat ``D x D`` map (e.g. one whole mini-batch update), applied in
    order.  The model state is ``(w, 1)`` with ``len(w) = D - 1``."""

    name = "block_map"

    @staticmethod
    def _side(n: int) -> int:
        return int(round(math.sqrt(n)))

    def dim(self, d: int) -> int:
        return self._side(d)

    def row_matrices(self, X, y):
        m = X.shape[0]
        D = self._side(X.shape[1])
        return X.reshape(m, D, D)

    def fold(self, M, X, y):
        if X.shape[0] == 0:
            return M
        return tree_product(self.row_matrices(X, y)) @ M

    def initial_state(self, d, weights=None, velocity=None):
        D = self._side(d)
        s = np.zeros(D)
        if weights is not None:
            s[:D - 1] = weights
        s[D - 1] = 1.0
        return s

    def split_state(self, s, d):
        return {"weight": s[:-1]}


class PrequentialSGDKernel:
    """Online SGD that scores each row before learning from it.

    State ``(w, sum_e, n)``: for each row ``e = (w.x - y)^2`` is added to
    ``sum_e`` and ``n`` counts the row, then ``w <- w - a g``.  The error
    counters restart at every reporting segment (e.g. each day) while ``w``
    carries on."""

    kind = "serial"
    name = "prequential_sgd"

    def __init__(self, alpha: float):
        self.alpha = float(alpha)

    def initial_state(self, d, weights=None, velocity=None):
        s = np.zeros(d + 2)
        if weights is not None:
            s[:d] = weights
        return s

    def start_segment(self, s):
        s = np.array(s, dtype=float)
        s[-2:] = 0.0
        return s

    def fold(self, s, X, y):
        m, d = X.shape
        if s.shape[0] == d:
            s = np.concatenate([s, [0.0, 0.0]])
        w = [float(v) for v in s[:d]]
        sum_e, n = float(s[d]), float(s[d + 1])
        a2 = 2.0 * self.alpha
        rows = X.tolist()
        ys = y.tolist()
        for i in range(m):
            x = rows[i]
            r = w[0] * x[0]
            for j in range(1, d):
                r += w[j] * x[j]
            r -= ys[i]
            sum_e += r * r
            n += 1.0
            for j in range(d):
                w[j] -= a2 * r * x[j]
        return np.array(w + [sum_e, n])

    def split_state(self, s, d):
        return {"weight": s[:d], "sum_e": s[d], "n": s[d + 1]}


class KernelByGroup:
    """Different kernels for different groups of one fold: the kernel for a
    group is looked up by the value of its first group column (for example
    one optimiser configuration per run id).  All kernels share one kind."""

    def __init__(self, kernels: dict):
        self.kernels = dict(kernels)
        kinds = {k.kind for k in self.kernels.values()}
        if len(kinds) != 1:
            raise ValueError("kernels of one fold must share a kind")
        self.kind = kinds.pop()
        self.name = "by_group"

    def for_group(self, group: tuple):
        return self.kernels[group[0]]


class JointKernel:
    """Several rules fed with the same rows, so that one pass serves them all.

    Their states stand behind each other; that of an affine rule is its flat map."""

    kind = "serial"
    name = "joint"

    def __init__(self, kernels: list):
        self.kernels = list(kernels)

    def initial_state(self, d: int) -> np.ndarray:
        return np.concatenate([np.eye(k.dim(d)).ravel() if k.kind == "affine" else k.initial_state(d)
                               for k in self.kernels])

    def slices(self, d: int) -> list[slice]:
        sizes = [k.dim(d) ** 2 if k.kind == "affine" else k.state_size(d) for k in self.kernels]
        ends = np.cumsum(sizes).tolist()
        return [slice(end - size, end) for size, end in zip(sizes, ends)]

    def fold(self, state, X, y):
        d, state = X.shape[1], state.copy()
        for kernel, own in zip(self.kernels, self.slices(d)):
            shape = (kernel.dim(d), -1) if kernel.kind == "affine" else -1
            state[own] = kernel.fold(state[own].reshape(shape), X, y).ravel()
        return state
