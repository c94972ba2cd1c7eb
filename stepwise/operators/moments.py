"""Sufficient statistics of squared-error regression and the gradient
aggregates built on them.

Over any set of rows ``sum g = 2 (Sxx w - Sxy)`` with ``Sxx = sum x x^T`` and
``Sxy = sum y x``.  The sums do not depend on ``w``, so one aggregation serves
every iteration of batch and block-wise mini-batch descent, and Spark's
partial (map-side) aggregation means only ``O(d^2)`` numbers per partition and
group cross the shuffle.

Small dimensions use plain ``sum`` aggregates (whole-stage code generation).
Wide vectors use per-partition NumPy Gram matrices combined by an ordinary
grouped sum over matrix cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.session import ship_package

SCALAR_MAX_DIM = 16


def _weight(weight_col):
    if weight_col is None:
        return None
    return F.col(weight_col).cast("double") if isinstance(weight_col, str) else weight_col


def moments(examples: DataFrame, group_cols, d: int, weight_col=None) -> DataFrame:
    """Per group: ``n`` (row count, or the weight sum), ``xtx`` (d*d,
    row-major), ``xty`` (d) and ``yy``.  Elements past a row's length count as
    zero, so groups of different lengths can share ``d = max length``."""
    group_cols = list(group_cols)
    if d <= SCALAR_MAX_DIM:
        return _scalar_moments(examples, group_cols, d, weight_col)
    return _gram_moments(examples, group_cols, d, weight_col)


def _scalar_moments(examples, group_cols, d, weight_col):
    wt = _weight(weight_col)
    x = [F.coalesce(F.get(F.col("features"), i), F.lit(0.0)) for i in range(d)]
    y = F.col("label")
    aggs = [(F.sum(wt) if wt is not None else F.count(F.lit(1)).cast("double")).alias("n")]
    for i in range(d):
        for j in range(i, d):
            term = x[i] * x[j]
            aggs.append(F.sum(term * wt if wt is not None else term).alias(f"_s{i}_{j}"))
    for i in range(d):
        term = x[i] * y
        aggs.append(F.sum(term * wt if wt is not None else term).alias(f"_b{i}"))
    yy = y * y
    aggs.append(F.sum(yy * wt if wt is not None else yy).alias("yy"))
    agg = examples.groupBy(*group_cols).agg(*aggs)
    cells = []
    for i in range(d):
        for j in range(d):
            a, b = min(i, j), max(i, j)
            cells.append(F.coalesce(F.col(f"_s{a}_{b}"), F.lit(0.0)))
    return agg.select(*group_cols, "n", F.array(*cells).alias("xtx"),
                      F.array(*[F.coalesce(F.col(f"_b{i}"), F.lit(0.0)) for i in range(d)])
                      .alias("xty"), F.coalesce(F.col("yy"), F.lit(0.0)).alias("yy"))


def _gram_partial_fn(group_cols, d, has_weight):
    def run(batches):
        acc: dict = {}
        types = {}
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            types = {c: batch.schema.field(c).type for c in group_cols}
            feats = batch.column("features")
            X = feats.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(m, d)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            w = (batch.column("_w").to_numpy(zero_copy_only=False).astype(float)
                 if has_weight else np.ones(m))
            if group_cols:
                kdf = pd.DataFrame({c: batch.column(c).to_numpy(zero_copy_only=False)
                                    for c in group_cols})
                items = [((k if isinstance(k, tuple) else (k,)), idx)
                         for k, idx in kdf.groupby(group_cols, sort=False).indices.items()]
            else:
                items = [((), np.arange(m))]
            for key, sel in items:
                Xg, yg, wg = X[sel], y[sel], w[sel]
                Xw = Xg * wg[:, None]
                part = acc.get(key)
                vals = (wg.sum(), Xw.T @ Xg, Xw.T @ yg, float((wg * yg) @ yg))
                if part is None:
                    acc[key] = list(vals)
                else:
                    for k in range(4):
                        part[k] = part[k] + vals[k]
        rows = {c: [] for c in group_cols}
        rows["cell"], rows["value"] = [], []
        for key, (n, xtx, xty, yy) in acc.items():
            vec = np.concatenate([[n], xtx.ravel(), xty, [yy]])
            for c, v in zip(group_cols, key):
                rows[c].extend([v.item() if hasattr(v, "item") else v] * vec.size)
            rows["cell"].extend(range(vec.size))
            rows["value"].extend(vec.tolist())
        if rows["cell"]:
            arrays = [pa.array(rows[c], type=types[c]) for c in group_cols]
            arrays += [pa.array(rows["cell"], type=pa.int32()),
                       pa.array(rows["value"], type=pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=list(group_cols) + ["cell", "value"])
    return run


def _gram_moments(examples, group_cols, d, weight_col):
    ship_package(examples.sparkSession)
    wt = _weight(weight_col)
    data = examples.select(*group_cols, "features", "label",
                           *([wt.alias("_w")] if wt is not None else []))
    fields = [examples.schema[c] for c in group_cols] + [
        T.StructField("cell", T.IntegerType()), T.StructField("value", T.DoubleType())]
    partial = data.mapInArrow(_gram_partial_fn(group_cols, d, wt is not None), T.StructType(fields))
    summed = partial.groupBy(*group_cols, "cell").agg(F.sum("value").alias("value"))
    packed = summed.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("cell", "value"))).alias("cells"))
    vals = F.transform("cells", lambda c: c["value"])
    dd = d * d
    return packed.select(
        *group_cols, vals[0].alias("n"), F.slice(vals, 2, dd).alias("xtx"),
        F.slice(vals, 2 + dd, d).alias("xty"), vals[1 + dd + d].alias("yy"))


#: What is left of a feature's sum of squares below this share depends on other features.
DEPENDENT = 1e-12


def least_errors(upper: np.ndarray, d: int) -> np.ndarray:
    """The least summed squared error of ``w.x = y`` for many sets of rows at a time.

    ``upper`` has a row for each cell in the upper half of ``sum z z^T``, where ``z``
    is the ``d`` features and the label, and a column for each set."""
    cells = iter(upper)
    left = {(i, j): next(cells) for i in range(d + 1) for j in range(i, d + 1)}
    least = [DEPENDENT * left[i, i] for i in range(d)]
    for k in range(d):
        own = left[k, k] > least[k]
        share = np.where(own, 1 / np.where(own, left[k, k], 1.0), 0.0)
        for i in range(k + 1, d + 1):
            part = left[k, i] * share
            for j in range(i, d + 1):
                left[i, j] = left[i, j] - part * left[k, j]
    return left[d, d]


def block_gradient_sums(examples: DataFrame, weights, group_cols=("block_id",)) -> DataFrame:
    """Sum of row gradients per group at fixed weights, one row per
    (group, dim): a JVM-only aggregate over ``g = 2 (w.x - y) x``."""
    from stepwise.functions.vectors import residual
    w = [float(v) for v in weights]
    d = len(w)
    r = residual(F.col("features"), F.col("label"), w)
    with_r = examples.select(*group_cols, "features", r.alias("_r"))
    aggs = [F.sum(F.lit(2.0) * F.col("_r") * F.col("features")[i]).alias(f"g{i}") for i in range(d)]
    agg = with_r.groupBy(*group_cols).agg(*aggs)
    stacked = agg.select(*group_cols, F.posexplode(F.array(*[F.col(f"g{i}") for i in range(d)]))
                         .alias("dim", "grad_sum"))
    return stacked.withColumn("dim", F.col("dim").cast("int"))


def mean_gradient(examples: DataFrame, weights) -> DataFrame:
    """Mean row gradient over the whole table at fixed weights, one row per
    dim, with the row count ``n``."""
    from stepwise.functions.vectors import residual
    w = [float(v) for v in weights]
    d = len(w)
    r = residual(F.col("features"), F.col("label"), w)
    with_r = examples.select("features", r.alias("_r"))
    aggs = [F.avg(F.lit(2.0) * F.col("_r") * F.col("features")[i]).alias(f"g{i}") for i in range(d)]
    agg = with_r.agg(F.count(F.lit(1)).alias("n"), *aggs)
    out = agg.select("n", F.posexplode(F.array(*[F.col(f"g{i}") for i in range(d)]))
                     .alias("dim", "value"))
    return out.select(F.col("dim").cast("int"), "value", "n")


def block_steps(examples: DataFrame, weights, alpha: float, group_cols=("block_id",),
                weight_col=None) -> DataFrame:
    """One gradient step per group from the same start: ``w0 - alpha *
    (mean row gradient of the group at w0)``, the mean weighted by
    ``weight_col`` (e.g. resampling multiplicities) when given.  One row per
    (group, dim); a JVM-only grouped aggregate."""
    from stepwise.functions.vectors import residual
    w = [float(v) for v in weights]
    d = len(w)
    r = residual(F.col("features"), F.col("label"), w)
    m = F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")
    with_r = examples.select(*group_cols, "features", r.alias("_r"), m.alias("_m"))
    aggs = [F.sum(F.col("_m") * F.lit(2.0) * F.col("_r") * F.col("features")[i]).alias(f"g{i}")
            for i in range(d)]
    agg = with_r.groupBy(*group_cols).agg(F.sum("_m").alias("_n"), *aggs).where(F.col("_n") > 0)
    steps = F.array(*[F.lit(w[i]) - F.lit(float(alpha)) * (F.col(f"g{i}") / F.col("_n"))
                      for i in range(d)])
    out = agg.select(*group_cols, F.posexplode(steps).alias("dim", "weight"))
    return out.select(*group_cols, F.col("dim").cast("int"), "weight")
