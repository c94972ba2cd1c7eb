"""Whole-table trainers: one model for one table.

Every trainer makes a fixed number of passes over the data that does not grow
with the number of iterations or blocks:

* batch and block mini-batch descent: one moments aggregation, then a
  model-sized recurrence on the driver;
* resampled mini-batch: one weighted moments aggregation per (epoch, block);
* SGD and momentum: one affine map per block (built in parallel by
  tasks of even size), applied in block order once per epoch;
* normalised step, blocks averaged: one ordered pass per epoch;
* normalised step, one serial chain: one ordered pass through a single task
  (the rule is sequential by definition).

Each returns a :class:`Fit` with the final state, the per-update trace and
where (if anywhere) the run diverged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import vec_dot
from stepwise.functions.hashing import poisson_multiplicity
from stepwise.operators.blocks import resample_uniform
from stepwise.operators.folds import (affine_fold, arrange_for_fold,
                                      ordered_fold)
from stepwise.operators.kernels import MomentumKernel, NormalizedKernel, SGDKernel
from stepwise.operators.moments import moments

DIVERGENCE_BOUND = 1e6
# widest model whose dot product is unrolled into scalar arithmetic; wider
# ones use an array lambda, which keeps generated code small
UNROLL_MAX_DIM = 8


@dataclass
class Fit:
    method: str
    weights: np.ndarray
    velocity: np.ndarray | None = None
    trace: list = field(default_factory=list)      # (epoch, block_id or None, weights)
    diverged: bool = False
    diverged_at: tuple | None = None               # (epoch, block_id or None)

    def record(self, epoch, block_id, w):
        self.trace.append((epoch, block_id, np.array(w, dtype=float)))
        if not self.diverged and not bounded(w):
            self.diverged = True
            self.diverged_at = (epoch, block_id)

    def final_weights(self):
        """Final weights, or None when the run diverged."""
        return None if self.diverged else self.weights


def bounded(w) -> bool:
    with np.errstate(all="ignore"):
        arr = np.asarray(w, dtype=float)
        return bool(np.all(np.isfinite(arr)) and np.all(np.abs(arr) <= DIVERGENCE_BOUND))


def _scale(n: float, float32_scale: bool) -> float:
    """1/n, optionally rounded to a 32-bit float."""
    return float(np.float32(1.0 / n)) if float32_scale else 1.0 / n


def _mean(total, n, float32_scale):
    if float32_scale:
        return total * _scale(n, True)
    return total / n


def collect_moments(examples: DataFrame, d: int, group_cols=(), weight_col=None) -> dict:
    """Moments per group as NumPy arrays on the driver (model-sized)."""
    out = {}
    for row in moments(examples, list(group_cols), d, weight_col).collect():
        key = tuple(row[c] for c in group_cols)
        out[key] = (float(row["n"]), np.asarray(row["xtx"], dtype=float).reshape(d, d),
                    np.asarray(row["xty"], dtype=float), float(row["yy"]))
    return out


def batch_from_moments(mom: dict, d: int, alpha: float, iterations: int = 10, *,
                       carry_gradient: bool = False, float32_scale: bool = False,
                       init=None) -> Fit:
    """Full-batch recurrence on collected whole-table moments."""
    w = np.zeros(d) if init is None else np.array(init, dtype=float)
    fit = Fit("batch", w.copy())
    if not mom or mom[()][0] == 0:
        return fit
    n, xtx, xty, _ = mom[()]
    a = np.zeros(d)
    with np.errstate(all="ignore"):
        for it in range(1, iterations + 1):
            gsum = 2.0 * (xtx @ w - xty)
            if carry_gradient:
                a = _mean(a + gsum, n, float32_scale)
            else:
                a = _mean(gsum, n, float32_scale)
            w = w - alpha * a
            fit.record(it, None, w)
    fit.weights = w
    return fit


def fit_batch(examples: DataFrame, d: int, alpha: float, iterations: int = 10, *,
              carry_gradient: bool = False, float32_scale: bool = False, init=None) -> Fit:
    """Full-batch gradient descent: ``w <- w - alpha * a`` with ``a`` the mean
    row gradient (or, with ``carry_gradient``, ``a <- (a + sum g) / n``)."""
    return batch_from_moments(collect_moments(examples, d), d, alpha, iterations,
                              carry_gradient=carry_gradient, float32_scale=float32_scale,
                              init=init)


def blocks_from_moments(mom: dict, d: int, alpha: float, epochs: int, n_blocks: int, *,
                        keyed_by_epoch: bool = False, float32_scale: bool = False,
                        init=None, method: str = "minibatch") -> Fit:
    """One mean-gradient step per block visit from collected block moments
    (keyed by block, or by (epoch, block) for resampled visits)."""
    w = np.zeros(d) if init is None else np.array(init, dtype=float)
    fit = Fit(method, w.copy())
    with np.errstate(all="ignore"):
        for e in range(1, epochs + 1):
            for b in range(n_blocks):
                m = mom.get((e, b) if keyed_by_epoch else (b,))
                if m is not None and m[0] > 0:
                    n, xtx, xty, _ = m
                    w = w - alpha * _mean(2.0 * (xtx @ w - xty), n, float32_scale)
                fit.record(e, b, w)
    fit.weights = w
    return fit


def fit_minibatch(examples: DataFrame, d: int, alpha: float, epochs: int = 3,
                  n_blocks: int = 10, *, float32_scale: bool = False, init=None) -> Fit:
    """One update per whole block from the block's mean gradient at the
    block's starting weights; blocks 0..n_blocks-1 in order every epoch."""
    mom = collect_moments(examples, d, ["block_id"])
    return blocks_from_moments(mom, d, alpha, epochs, n_blocks, float32_scale=float32_scale,
                               init=init)


def resampled_moments(examples: DataFrame, d: int, epochs: int, rate: float, seed=42,
                      id_col: str = "row_id") -> dict:
    """Multiplicity-weighted moments per (epoch, block): in epoch ``e`` a row
    counts ``m`` times, ``m`` Poisson(rate) from ``h(seed:e:id)``."""
    per_epoch = (examples
                 .select("block_id", "features", "label", id_col,
                         F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch"))
                 .withColumn("_u", resample_uniform(F.col(id_col), seed, F.col("epoch")))
                 .withColumn("multiplicity", poisson_multiplicity(F.col("_u"), rate))
                 .where(F.col("multiplicity") > 0))
    return collect_moments(per_epoch, d, ["epoch", "block_id"], weight_col="multiplicity")


def fit_minibatch_resampled(examples: DataFrame, d: int, alpha: float, epochs: int = 3,
                            n_blocks: int = 10, *, rate: float = 30.0, seed=42,
                            id_col: str = "row_id", float32_scale: bool = False,
                            init=None) -> Fit:
    """One update per block visit on a fresh Poisson(rate) resample.  One
    weighted moments aggregation grouped by (epoch, block) serves all visits."""
    mom = resampled_moments(examples, d, epochs, rate, seed, id_col)
    return blocks_from_moments(mom, d, alpha, epochs, n_blocks, keyed_by_epoch=True,
                               float32_scale=float32_scale, init=init,
                               method="minibatch_resampled")


def block_maps(examples: DataFrame, kernel, id_col: str = "row_id", parts: int | None = None) -> dict:
    """Affine map of every block's rows in ``(ord, id)`` order, on the driver
    as ``{block_id: (n_rows, D x D array)}`` (model-sized)."""
    return collected_maps(affine_fold(examples, ["block_id"], ["ord", id_col], kernel, parts=parts), ["block_id"])


def collected_maps(maps: DataFrame, group: list[str]) -> dict:
    """``{group: (n_rows, D x D array)}`` on the driver; the key of a single
    column is its value."""
    out = {}
    for row in maps.collect():
        arr = np.asarray(row["state"], dtype=float)
        D = int(round(math.sqrt(arr.size)))
        key = tuple(row[c] for c in group) if len(group) > 1 else int(row[group[0]])
        out[key] = (int(row["n_rows"]), arr.reshape(D, D))
    return out


def run_affine_epochs(maps: dict, kernel, d: int, epochs, n_blocks: int, init_w=None,
                      init_v=None, method: str | None = None) -> Fit:
    """Apply block maps in block order for the given epoch numbers."""
    s = kernel.initial_state(d, init_w, init_v)
    fit = Fit(method or kernel.name, s[:d].copy())
    with np.errstate(all="ignore"):
        for e in epochs:
            for b in range(n_blocks):
                entry = maps.get(b)
                if entry is not None:
                    s = entry[1] @ s
                fit.record(e, b, s[:d])
    parts = kernel.split_state(s, d)
    fit.weights = parts["weight"]
    fit.velocity = parts.get("velocity")
    return fit


class ReplayKernel:
    """Replays an affine rule (SGD or momentum) row by row from a known start
    and records whether a weight left the divergence bound.  The state is the
    optimiser state without its trailing 1, plus a 0/1 flag."""

    kind = "serial"
    name = "replay"

    def __init__(self, kernel):
        self.kernel = kernel

    def fold(self, s, X, y):
        s = np.array(s, dtype=float)
        if s[-1] > 0:
            return s
        k = self.kernel
        d = X.shape[1]
        w = s[:d].copy()
        momentum = isinstance(k, MomentumKernel)
        v = s[d:2 * d].copy() if momentum else None
        a2 = 2.0 * k.alpha
        with np.errstate(all="ignore"):
            for i in range(X.shape[0]):
                x = X[i]
                r = w @ x - y[i]
                if momentum:
                    v = k.beta * v + a2 * r * x
                    w = w - v
                else:
                    w = w - a2 * r * x
                if not bounded(w):
                    s[-1] = 1.0
                    break
        s[:d] = w
        if momentum:
            s[d:2 * d] = v
        return s


def first_divergence(examples: DataFrame, kernel, maps: dict, d: int, epochs, n_blocks: int,
                     start, last: tuple, id_col: str = "row_id"):
    """The first (epoch, block) whose rows take a weight out of the
    divergence bound, checked row by row up to ``last`` (the first block whose
    end state is out of bounds).

    Block start states come from the composed block maps, so all candidate
    blocks replay in parallel, each from its own start.  The table of starts
    has one row per candidate block (at most epochs x n_blocks)."""
    spark = examples.sparkSession
    s = np.array(start, dtype=float)
    rows = []
    with np.errstate(all="ignore"):
        for e in epochs:
            for b in range(n_blocks):
                if (e, b) > last:
                    break
                rows.append((int(e), int(b), s[:-1].tolist() + [0.0]))
                if b in maps:
                    s = maps[b][1] @ s
    if not rows:
        return last
    starts = spark.createDataFrame(rows, "epoch int, block_id int, _start array<double>")
    per_epoch = examples.select("block_id", "ord", id_col, "features", "label",
                                F.explode(F.sequence(F.lit(int(min(epochs))),
                                                     F.lit(int(last[0])))).alias("epoch"))
    data = per_epoch.join(F.broadcast(starts), ["epoch", "block_id"])
    out = ordered_fold(data, ["epoch", "block_id"], ["ord", id_col], ReplayKernel(kernel),
                       init_col="_start").collect()
    flagged = sorted((int(r["epoch"]), int(r["block_id"])) for r in out if r["state"][-1] > 0)
    return flagged[0] if flagged else last


def refine_divergence(fit: Fit, examples: DataFrame, kernel, maps: dict, d: int, epochs,
                      n_blocks: int, init_w=None, init_v=None, id_col: str = "row_id") -> Fit:
    """For a run whose block ends left the bound, locate the first block in
    which a single row update did (a second pass over the blocks up to it)."""
    if fit.diverged and fit.diverged_at is not None and fit.diverged_at[1] is not None:
        start = kernel.initial_state(d, init_w, init_v)
        fit.diverged_at = first_divergence(examples, kernel, maps, d, epochs, n_blocks, start,
                                           fit.diverged_at, id_col)
    return fit


def fit_sgd(examples: DataFrame, d: int, alpha: float, epochs: int = 3, n_blocks: int = 10,
            *, id_col: str = "row_id", init=None, first_epoch: int = 1,
            parts: int | None = None) -> Fit:
    """Row-wise SGD over hash blocks: per row ``w <- w - alpha * g``; each block
    continues from the previous block's weights."""
    kernel = SGDKernel(alpha)
    maps = block_maps(examples, kernel, id_col, parts)
    epoch_range = range(first_epoch, first_epoch + epochs)
    fit = run_affine_epochs(maps, kernel, d, epoch_range, n_blocks, init)
    return refine_divergence(fit, examples, kernel, maps, d, epoch_range, n_blocks, init,
                             id_col=id_col)


def fit_momentum(examples: DataFrame, d: int, alpha: float, beta: float = 0.9,
                 epochs: int = 3, n_blocks: int = 10, *, id_col: str = "row_id",
                 init=None, init_velocity=None, first_epoch: int = 1,
                 parts: int | None = None) -> Fit:
    """Row-wise momentum: ``v <- beta v + alpha g``, ``w <- w - v``; velocity
    carries across blocks and epochs."""
    kernel = MomentumKernel(alpha, beta)
    maps = block_maps(examples, kernel, id_col, parts)
    epoch_range = range(first_epoch, first_epoch + epochs)
    fit = run_affine_epochs(maps, kernel, d, epoch_range, n_blocks, init, init_velocity)
    return refine_divergence(fit, examples, kernel, maps, d, epoch_range, n_blocks, init,
                             init_velocity, id_col)


def fit_normalized_averaged(examples: DataFrame, d: int, alpha: float, epochs: int = 3,
                            n_blocks: int = 10, *, id_col: str = "row_id",
                            init=None) -> Fit:
    """Normalised steps with blocks trained side by side: every block starts
    from the epoch's weights, folds its rows serially, and the next epoch
    starts from the row-weighted mean of the blocks' end weights (model
    averaging, Zinkevich et al. 2010).  The rows are shuffled and sorted once
    and kept; each epoch is one pass over them."""
    kernel = NormalizedKernel(alpha)
    ex = arrange_for_fold(examples.select("block_id", "ord", id_col, "features", "label"),
                          ["block_id"], ["ord", id_col]).persist()
    w = np.zeros(d) if init is None else np.array(init, dtype=float)
    fit = Fit("normalized", w.copy())
    try:
        for e in range(1, epochs + 1):
            out = ordered_fold(ex, ["block_id"], ["ord", id_col], kernel,
                               init_state=w.tolist(), arranged=True).collect()
            total = sum(int(r["n_rows"]) for r in out)
            if total > 0:
                acc = np.zeros(d)
                for r in out:
                    acc += int(r["n_rows"]) * np.asarray(r["state"], dtype=float)
                w = acc / total
            fit.record(e, None, w)
    finally:
        ex.unpersist()
    fit.weights = w
    return fit


def fit_normalized_serial(examples: DataFrame, d: int, alpha: float, epochs: int = 3,
                          n_blocks: int = 10, *, id_col: str = "row_id", init=None) -> Fit:
    """Normalised steps as one serial chain through every block and epoch.

    The rule is sequential by definition, so the rows stream in visit order
    through a single task (constant memory; Spark's sort spills).  Block-end
    weights are reported from inside the fold."""
    kernel = NormalizedKernel(alpha)
    per_epoch = examples.select(
        "block_id", "ord", id_col, "features", "label",
        F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch"))
    w0 = np.zeros(d) if init is None else np.array(init, dtype=float)
    out = ordered_fold(per_epoch, [], ["epoch", "block_id", "ord", id_col], kernel,
                       seg_cols=["epoch", "block_id"], init_state=w0.tolist()).collect()
    ends = {(int(r["epoch"]), int(r["block_id"])): np.asarray(r["state"], dtype=float)
            for r in out}
    fit = Fit("normalized", w0.copy())
    w = w0
    for e in range(1, epochs + 1):
        for b in range(n_blocks):
            if (e, b) in ends:
                w = ends[(e, b)]
            fit.record(e, b, w)
    fit.weights = w
    return fit


def mse_of_models(examples: DataFrame, models: dict) -> dict:
    """Training mean squared error of several weight vectors in one pass.
    Models with a non-finite or missing weight get None."""
    exprs, names = [], []
    for name, w in models.items():
        if w is None or not np.all(np.isfinite(np.asarray(w, dtype=float))):
            continue
        lit_w = [float(v) for v in w]
        if len(lit_w) <= UNROLL_MAX_DIM:
            dot = vec_dot(F.col("features"), lit_w)
        else:
            dot = vec_dot(F.col("features"), F.array(*[F.lit(v) for v in lit_w]))
        r = dot - F.col("label")
        exprs.append(F.avg(r * r).alias(f"m{len(names)}"))
        names.append(name)
    result = {name: None for name in models}
    if exprs:
        row = examples.agg(*exprs).first()
        for i, name in enumerate(names):
            result[name] = None if row[f"m{i}"] is None else float(row[f"m{i}"])
    return result


def weights_frame(spark: SparkSession, weights, velocity=None, extra: dict | None = None):
    """``(dim, weight[, velocity])`` rows from a model-sized vector."""
    rows = []
    for i, v in enumerate(np.asarray(weights, dtype=float).tolist()):
        row = [i, float(v)]
        if velocity is not None:
            row.append(float(np.asarray(velocity, dtype=float)[i]))
        rows.append(tuple(row))
    schema = "dim int, weight double" + (", velocity double" if velocity is not None else "")
    return spark.createDataFrame(rows, schema)


def trace_frame(spark: SparkSession, fit: Fit, with_block: bool = True):
    """The per-update trace as ``(epoch, block_id, dim, weight)`` rows (or
    ``(iteration, dim, weight)`` for batch runs)."""
    rows = []
    for epoch, block, w in fit.trace:
        for i, v in enumerate(w.tolist()):
            rows.append((int(epoch), None if block is None else int(block), i, float(v)))
    if with_block:
        return spark.createDataFrame(rows, "epoch int, block_id int, dim int, weight double")
    return spark.createDataFrame([(r[0], r[2], r[3]) for r in rows],
                                 "iteration int, dim int, weight double")
