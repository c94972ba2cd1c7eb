"""Fitting the points so that wild labels can't spoil the model, and a small
sample that stands for all of them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.hashing import seeded_hash
from stepwise.plans.common import materialize, write_table
from stepwise.sources import points as P

BEND = 0.5          # residuals beyond this size count linearly
SETTLED = 1e-12     # relative change of the weights at which the fit ends


def _residual(w: np.ndarray) -> Column:
    return F.col("x1") * float(w[0]) + F.col("x2") * float(w[1]) - F.col("y")


@dataclass
class _Pass:
    """What one pass over the points tells about weights."""

    weights: np.ndarray
    change: float       # of the total loss, from the weights before
    newton: np.ndarray
    reweighted: np.ndarray


def _loss(r: Column) -> Column:
    return F.when(F.abs(r) <= BEND, r * r).otherwise(2 * BEND * F.abs(r) - BEND * BEND)


def _look(points: DataFrame, w: np.ndarray, before: np.ndarray) -> _Pass:
    """How much the loss differs from that of the weights ``before``, and two
    proposals for better weights: the minimum if each row stays on its side of the
    bend, and the reweighted least squares, which never raises the loss.

    The change is summed row by row.  For a row beyond the bend both times it
    doesn't depend on the label, so that wild ones can't drown the others."""
    r, r_before = _residual(w), _residual(before)
    moved = F.col("x1") * float(w[0] - before[0]) + F.col("x2") * float(w[1] - before[1])
    beyond = (F.least(F.abs(r), F.abs(r_before)) > BEND) & (F.signum(r) == F.signum(r_before))
    change = F.when(beyond, 2 * BEND * F.signum(r) * moved).otherwise(_loss(r) - _loss(r_before))
    near = F.abs(r) <= BEND
    share = F.when(near, 1.0).otherwise(BEND / F.abs(r))
    x1, x2, y = F.col("x1"), F.col("x2"), F.col("y")
    products = [x1 * x1, x1 * x2, x2 * x2, x1 * y, x2 * y]
    sums = points.agg(
        F.sum(change),
        *[F.sum(F.when(near, p).otherwise(0.0)) for p in products],
        *[F.sum(F.when(near, 0.0).otherwise(F.signum(r) * x)) for x in (x1, x2)],
        *[F.sum(p * share) for p in products]).first()
    change, a, b, c, ay, by, pull1, pull2, *rest = (float(v or 0.0) for v in sums)

    def solved(a, b, c, ay, by):
        return np.linalg.lstsq(np.array([[a, b], [b, c]]), np.array([ay, by]), rcond=1e-15)[0]

    return _Pass(w, change, solved(a, b, c, ay - BEND * pull1, by - BEND * pull2), solved(*rest))


def huber_weights(points: DataFrame) -> np.ndarray:
    """The weights with the least total loss ``r*r`` up to ``BEND`` and
    ``2*BEND*|r| - BEND*BEND`` beyond.  The loss is convex and made of quadratic
    pieces, so Newton steps end exactly once they reach the right piece; where
    one would raise the loss, a reweighted step is taken.  No rows: zeros."""
    here = _look(points, np.zeros(2), np.zeros(2))
    while True:
        for proposal in (here.newton, here.reweighted):
            if np.abs(proposal - here.weights).max() <= SETTLED * (1 + np.abs(proposal).max()):
                return proposal
            there = _look(points, proposal, here.weights)
            if there.change < 0:
                break
        else:
            return here.weights
        here = there


def points_huber_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The robust model of the points and the number of its outliers, rows with
    a residual beyond ``BEND``.  Invalid rows, the model and the outliers with
    their residuals are written to tables of their own."""
    raw = P.read_points(spark, base_dir)
    write_table(spark, P.points_quarantine(raw), "points_huber_fit_quarantine")
    points = materialize(spark, P.valid_points(raw), "valid-points")
    w = huber_weights(points)
    outliers = points.withColumn("residual", _residual(w)).where(F.abs("residual") > BEND)
    path = write_table(spark, outliers, "points_huber_fit_outliers")
    found = spark.read.schema(outliers.schema).parquet(path).count()
    model = spark.createDataFrame([(i, float(v), found) for i, v in enumerate(w)],
                                  "dim int, weight double, n_outliers bigint")
    write_table(spark, model, "points_huber_fit_model")
    return model


MOST_CHOSEN, EXPECTED = 2000, 1700
ALLOWED = 0.1       # of the error of any model


def points_coreset(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """At most ``MOST_CHOSEN`` weighted points on which every linear model has nearly
    the same total squared error as on all of them.

    A point is drawn the likelier, the larger its part in some model's error can be,
    and weighs as many points as it stands for; wild labels are thus always in.  The
    drawn points' sums are compared with those of all, which bounds the difference for
    every model at once; a draw beyond ``ALLOWED`` is repeated with the next seed."""
    points = materialize(spark, P.valid_points(P.read_points(spark, base_dir)), "valid-points")
    z = [F.col(c) for c in P.VALUE_COLS]
    cells = [(i, j) for i in range(3) for j in range(i, 3)]

    def sums(rows: DataFrame, values: list[Column], weight: Column) -> tuple[np.ndarray, int]:
        *found, n = rows.agg(*[F.sum(values[i] * values[j] * weight) for i, j in cells], F.count("*")).first()
        out = np.zeros((3, 3))
        for (i, j), value in zip(cells, found):
            out[i, j] = out[j, i] = value or 0.0
        return out, n

    # in these coordinates the sums of all points are the identity, or 0 where they don't reach
    scale = np.sqrt(np.maximum(np.diag(sums(points, z, F.lit(1.0))[0]), 1e-300))
    scaled = [v / float(c) for v, c in zip(z, scale)]
    values, axes = np.linalg.eigh(sums(points, scaled, F.lit(1.0))[0])
    reached = values > 1e-13
    turned = [sum((x * float(a) for x, a in zip(scaled, axis)), F.lit(0.0)) for axis in (axes / np.sqrt(np.maximum(values, 1e-300))).T[reached]]
    turned += [F.lit(0.0)] * (3 - len(turned))
    part = sum((t * t for t in turned), F.lit(0.0))
    share = F.least(F.lit(1.0), EXPECTED / max(1, int(reached.sum())) * part)
    while True:
        drawn = points.withColumn("share", share).where(
            (seeded_hash(seed, F.col("row_id")) + 0.5) / 2.0 ** 32 < F.col("share")).withColumn("weight", 1 / F.col("share"))
        drawn = materialize(spark, drawn, "drawn-points")
        found, n = sums(drawn, turned, F.col("weight"))
        if n <= MOST_CHOSEN and np.abs(np.linalg.eigvalsh(found)[3 - int(reached.sum()):] - 1).max(initial=0) <= ALLOWED:
            return drawn.select("row_id", F.array("x1", "x2").alias("features"), F.col("y").alias("label"), "weight")
        seed += 1
