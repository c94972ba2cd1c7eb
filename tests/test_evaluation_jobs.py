"""Evaluation, robust and forecast jobs against plain serial versions."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from stepwise.plans import embeddings_jobs as E, robust_jobs as R, series_jobs as S

import serial
from compare import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def samples(base):
    """Clean samples by series: (ts, sample_id, arrival, features, label)."""
    found = defaultdict(list)
    for i, series, ts, x, y, seen in duck(base).execute(S.CLEAN_SAMPLES_SQL).fetchall():
        found[series].append((ts.replace(tzinfo=None), i, seen.replace(tzinfo=None), np.array(x), y))
    return {k: sorted(v, key=lambda r: r[:2]) for k, v in found.items()}


def _mse(w, rows):
    return float(np.mean([(w @ r[3] - r[4]) ** 2 for r in rows])) if rows else None


def _same(a, b):
    return a == b if a is None or b is None else np.isclose(a, b, rtol=1e-7, atol=1e-12)


def test_huber_fit_is_the_minimum_and_ignores_how_wild_a_label_is(spark, base):
    rows = np.array(duck(base).execute("SELECT DISTINCT x1, x2, y, row_id FROM points WHERE isfinite(x1) AND "
                                       "isfinite(x2) AND isfinite(y)").fetchall(), float)
    got = sorted(R.points_huber_fit(spark, base).collect())
    w = np.array([r["weight"] for r in got])
    r = rows[:, :2] @ w - rows[:, 2]
    slope = rows[:, :2].T @ np.clip(2 * r, -1, 1)
    assert np.abs(slope).max() < 1e-7 * len(rows)
    assert [g["n_outliers"] for g in got] == [(np.abs(r) > 0.5).sum()] * 2
    wilder = np.where(np.abs(r) > 0.5, rows[:, 2] - 1000 * np.sign(r), rows[:, 2])
    points = spark.createDataFrame(np.c_[rows[:, :2], wilder].tolist(), "x1 double, x2 double, y double")
    assert np.allclose(R.huber_weights(points), w, rtol=1e-7, atol=1e-9)


def test_huber_fit_without_points(spark):
    assert R.huber_weights(spark.createDataFrame([], "x1 double, x2 double, y double")).tolist() == [0, 0]


def test_wild_labels_do_not_matter(spark):
    # made-up points near a line, with a few labels far off it
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, (800, 2))
    found = []
    for wild in (1e3, 1e6, 1e15):
        y = x @ [2.0, 3.0] + np.random.default_rng(4).normal(0, 0.3, 800)
        y[:5] = wild
        points = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "x1 double, x2 double, y double")
        found.append(R.huber_weights(points))
    assert np.allclose(found, found[0], rtol=0, atol=1e-9) and np.allclose(found[0], [2, 3], atol=0.1)


@pytest.mark.parametrize("seed", range(3))
def test_coreset(spark, base, seed):
    rows = R.points_coreset(spark, base, seed).collect()
    valid = duck(base).execute("SELECT DISTINCT row_id, x1, x2, y FROM points WHERE isfinite(x1) AND isfinite(x2) AND isfinite(y)").fetchall()
    assert len({r.row_id for r in rows}) == len(rows) <= 2000 and all(r.weight > 0 for r in rows)
    assert {(r.row_id, *r.features, r.label) for r in rows} <= set(valid)
    z, chosen = np.array(valid)[:, 1:], np.array([[*r.features, r.label] for r in rows])
    # the largest difference over all models, in coordinates in which all points weigh alike
    q, r = np.linalg.qr(z / np.abs(z).max(axis=0))
    turned = np.linalg.solve(r.T, (chosen / np.abs(z).max(axis=0)).T).T
    parts = np.linalg.eigvalsh(turned.T * np.array([row.weight for row in rows]) @ turned)
    assert 0.85 < parts.min() and parts.max() < 1.15


def test_sparse_path(spark, base):
    rows = duck(base).execute("SELECT embedding, label FROM embeddings WHERE len(embedding) = 64 AND label IS NOT NULL AND "
                              "list_bool_and(list_transform(embedding, lambda e: e IS NOT NULL AND isfinite(e)))").fetchall()
    x, y = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float)
    first, before = 2 * np.abs(x.T @ y / len(y)).max(), np.inf
    got = sorted(E.embeddings_sparse_path(spark, base).collect(), key=lambda r: (r.step, r.dim))
    assert [(r.step, r.dim) for r in got] == [(s, d) for s in range(1, 8) for d in range(64)]
    for step in range(1, 8):
        part = got[64 * (step - 1):64 * step]
        w, penalty = np.array([r.weight for r in part]), first / 2 ** step
        slope = 2 * x.T @ (x @ w - y) / len(y)
        assert np.allclose(slope[w != 0], -penalty * np.sign(w[w != 0]), atol=1e-8 * first) and (np.abs(slope) <= penalty + 1e-8 * first).all()
        assert {round(r.penalty / penalty, 9) for r in part} == {1} and np.isclose(part[0].mse, np.mean((x @ w - y) ** 2))
        assert part[0].mse <= before + 1e-12
        before = part[0].mse
