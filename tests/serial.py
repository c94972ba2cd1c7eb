"""Plain serial reference loops, independent of Spark, used by the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np


def h(s: str) -> int:
    return int(hashlib.md5(s.encode()).hexdigest()[:8], 16)


def poisson_multiplicity(u: float, rate: float) -> int:
    p = math.exp(-rate)
    cdf = p
    k = 0
    while cdf <= u:
        k += 1
        p *= rate / k
        cdf += p
        if k > 10 * rate + 1000:
            break
    return k


def sgd(rows, w, alpha):
    w = np.array(w, dtype=float)
    for x, y in rows:
        x = np.asarray(x, dtype=float)
        w = w - alpha * (2.0 * (w @ x - y) * x)
    return w


def momentum(rows, w, v, alpha, beta):
    w = np.array(w, dtype=float)
    v = np.array(v, dtype=float)
    for x, y in rows:
        x = np.asarray(x, dtype=float)
        g = 2.0 * (w @ x - y) * x
        v = beta * v + alpha * g
        w = w - v
    return w, v


def _dot(a, b):
    """Left-to-right sum of products in plain floats (no fused multiply-add),
    as SQL engines evaluate it."""
    total = a[0] * b[0]
    for i in range(1, len(a)):
        total += a[i] * b[i]
    return total


def normalized(rows, w, alpha, eps=1e-8):
    """The normalised step is discontinuous where the residual changes sign,
    so the reference evaluates it with the same plain float arithmetic."""
    w = [float(v) for v in w]
    for x, y in rows:
        r = _dot(w, x) - y
        g = [2.0 * r * xi for xi in x]
        root = math.sqrt(_dot(g, g) + eps)
        w = [wi - alpha * gi / root for wi, gi in zip(w, g)]
    return np.array(w)


def adagrad(rows, w, alpha, eps=1e-8):
    w = np.array(w, dtype=float)
    G = np.zeros_like(w)
    for x, y in rows:
        x = np.asarray(x, dtype=float)
        g = 2.0 * (w @ x - y) * x
        G = G + g * g
        w = w - alpha * g / np.sqrt(G + eps)
    return w


def mean_gradient_step(rows, w, alpha, weights=None):
    w = np.array(w, dtype=float)
    if not rows:
        return w
    total = np.zeros_like(w)
    n = 0.0
    for i, (x, y) in enumerate(rows):
        m = 1.0 if weights is None else weights[i]
        x = np.asarray(x, dtype=float)
        total += m * 2.0 * (w @ x - y) * x
        n += m
    if n == 0:
        return w
    return w - alpha * total / n


def blocked_order(ids, seed=42, n_blocks=10):
    """ids sorted in (block, h, id) visit order, grouped by block."""
    keyed = [(h(f"{seed}:{i}") % n_blocks, h(f"{seed}:{i}"), i) for i in ids]
    keyed.sort()
    blocks = {}
    for b, _, i in keyed:
        blocks.setdefault(b, []).append(i)
    return blocks


def prequential(rows, w, alpha):
    w = np.array(w, dtype=float)
    errs = []
    for x, y in rows:
        x = np.asarray(x, dtype=float)
        r = w @ x - y
        errs.append(r * r)
        w = w - alpha * (2.0 * r * x)
    return w, errs
