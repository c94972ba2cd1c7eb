"""Whole jobs against plain serial loops over the same tables (read with
DuckDB, ordered and blocked in Python)."""

import json
import math

import numpy as np
import pytest

from stepwise.plans import (embeddings_jobs as E, lineitem_jobs as L, packed_jobs as PK,
                            points_jobs as P, series_jobs as S)
from stepwise.streaming import packed_stream

import serial
from compare import data_dir, duck

SCALE = "sf0.01"


def _weights(df, col="weight"):
    rows = sorted(df.collect(), key=lambda r: r["dim"])
    return np.array([r[col] for r in rows])


@pytest.fixture(scope="module")
def clean_points():
    con = duck(data_dir(SCALE))
    rows = con.execute("SELECT DISTINCT row_id, x1, x2, y FROM points WHERE isfinite(x1) "
                       "AND isfinite(x2) AND isfinite(y)").fetchall()
    return {r[0]: ([r[1], r[2]], r[3]) for r in rows}


def _visit(points, n_blocks=10):
    blocks = serial.blocked_order(list(points), n_blocks=n_blocks)
    return [[points[i] for i in blocks.get(b, [])] for b in range(n_blocks)]


def test_points_sgd(spark, clean_points):
    w = np.zeros(2)
    for _ in range(3):
        for rows in _visit(clean_points):
            w = serial.sgd(rows, w, 0.01)
    got = _weights(P.points_sgd(spark, data_dir(SCALE)))
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9)


def test_points_momentum_and_resume(spark, clean_points):
    w, v = np.zeros(2), np.zeros(2)
    for _ in range(3):
        for rows in _visit(clean_points):
            w, v = serial.momentum(rows, w, v, 0.001, 0.9)
    got = P.points_momentum(spark, data_dir(SCALE))
    assert np.allclose(_weights(got), w, rtol=1e-9, atol=1e-9)
    assert np.allclose(_weights(got, "velocity"), v, rtol=1e-8, atol=1e-12)
    resumed = P.resume_momentum_after_stop(spark, data_dir(SCALE))
    assert np.allclose(_weights(resumed), w, rtol=1e-9, atol=1e-9)
    assert np.allclose(_weights(resumed, "velocity"), v, rtol=1e-8, atol=1e-12)


def _serial_run(blocks, method, alpha, epochs, beta=0.0):
    """Final weights of a run, or the (epoch, block) in which it left the bound."""
    w, v = np.zeros(2), np.zeros(2)
    for e in range(1, epochs + 1):
        if method == "batch":
            w = serial.mean_gradient_step([r for rows in blocks for r in rows], w, alpha)
        elif method == "normalized":
            w = sum(len(rows) * serial.normalized(rows, w, alpha) for rows in blocks) / sum(map(len, blocks))
        for b, rows in enumerate(blocks if method in ("sgd", "minibatch", "momentum") else []):
            if method == "minibatch":
                w = serial.mean_gradient_step(rows, w, alpha)
            for row in rows if method != "minibatch" else []:
                if method == "sgd":
                    w = serial.sgd([row], w, alpha)
                else:
                    w, v = serial.momentum([row], w, v, alpha, beta)
                if not (np.abs(w) <= 1e6).all():
                    return None, (e, b)
            if not (np.abs(w) <= 1e6).all():
                return None, (e, b)
        if not (np.abs(w) <= 1e6).all():
            return None, (e, None)
    return w, None


def _mse(points, w):
    return float(np.mean([(np.dot(w, x) - y) ** 2 for x, y in points.values()]))


def test_points_normalized_averaged(spark, clean_points):
    w, _ = _serial_run(_visit(clean_points), "normalized", 0.0025, 3)
    got = _weights(P.points_normalized_averaged(spark, data_dir(SCALE)))
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_step_size_sweep(spark, clean_points):
    rows = P.alpha_sweep_points_averaged(spark, data_dir(SCALE)).collect()
    assert len(rows) == 25
    for r in rows:
        w, left = _serial_run(_visit(clean_points), r["method"], r["alpha"],
                              10 if r["method"] == "batch" else 3, 0.9)
        assert r["diverged"] == (left is not None), r
        assert r["mse"] is None if left else math.isclose(r["mse"], _mse(clean_points, w), rel_tol=1e-7), r


def test_gap_to_the_optimum(spark, clean_points):
    X, y = (np.array(c) for c in zip(*clean_points.values()))
    best = np.linalg.lstsq(X, y, rcond=None)[0]
    got = {r["method"]: r for r in P.convergence_gap_averaged(spark, data_dir(SCALE)).collect()}
    assert len(got) == 6
    for run in P.standard_runs():
        if run["method_norm"] == "minibatch_resampled":
            continue
        w, _ = _serial_run(_visit(clean_points), run["method_norm"], run["alpha"], run["epochs"], run["beta"])
        r = got[run["method_norm"]]
        assert math.isclose(r["gap"], np.linalg.norm(w - best), rel_tol=1e-5), r
        assert math.isclose(r["excess_mse"], _mse(clean_points, w) - _mse(clean_points, best),
                            rel_tol=1e-4, abs_tol=1e-9), r


@pytest.mark.parametrize("parts", [None, 25])
def test_runs_and_where_they_diverge(spark, clean_points, parts):
    """Runs of all kinds, two of which leave the bound."""
    base = {"beta": 0.5, "rate": None, "n_blocks": 10, "seed": 42, "carry_gradient": False, "float32_scale": False}
    runs = [base | {"run_id": i, "method_norm": m, "alpha": a, "epochs": e} for i, (m, a, e) in enumerate(
        [("sgd", 0.01, 2), ("sgd", 2.0, 2), ("momentum", 1.0, 1), ("normalized", 0.01, 1), ("normalized", 0.001, 3)])]
    points = spark.createDataFrame([(i, *x, y) for i, (x, y) in clean_points.items()],
                                   "row_id bigint, x1 double, x2 double, y double")
    fits = P.fit_runs(points, runs, locate_divergence=True, parts=parts)
    left = 0
    for r in runs:
        w, at = _serial_run(_visit(clean_points), r["method_norm"], r["alpha"], r["epochs"], r["beta"])
        fit = fits[r["run_id"]]
        assert fit.diverged == (at is not None)
        assert fit.diverged_at == at if at else np.allclose(fit.weights, w, rtol=1e-9)
        left += at is not None
    assert left == 2


def test_points_minibatch_and_batch(spark, clean_points):
    w = np.zeros(2)
    for _ in range(3):
        for rows in _visit(clean_points):
            w = serial.mean_gradient_step(rows, w, 0.1)
    assert np.allclose(_weights(P.points_minibatch(spark, data_dir(SCALE))), w, rtol=1e-9)
    allrows = list(clean_points.values())
    wb = np.zeros(2)
    for _ in range(10):
        wb = serial.mean_gradient_step(allrows, wb, 0.1)
    assert np.allclose(_weights(P.points_batch_gd(spark, data_dir(SCALE))), wb, rtol=1e-9)


def test_points_minibatch_resampled(spark, clean_points):
    blocks = serial.blocked_order(list(clean_points))
    w = np.zeros(2)
    for e in range(1, 4):
        for b in range(10):
            ids = blocks.get(b, [])
            m = [serial.poisson_multiplicity((serial.h(f"42:{e}:{i}") + 0.5) / 2 ** 32, 30.0)
                 for i in ids]
            w = serial.mean_gradient_step([clean_points[i] for i in ids], w, 0.1, m)
    got = _weights(P.points_minibatch_resampled(spark, data_dir(SCALE)))
    assert np.allclose(got, w, rtol=1e-9)


def test_resume_sgd_trace_once(spark, clean_points):
    from stepwise.operators.kernels import SGDKernel
    from stepwise.session import scratch_path
    ex = P.clean_examples(spark, data_dir(SCALE))
    ckpt = scratch_path(spark, "test-resume")
    first = P.resumable_affine_run(spark, ex, SGDKernel(0.01), 2, 3, 10, ckpt, stop_after=2)
    assert first["stopped_after"] == 2
    final = P.resumable_affine_run(spark, ex, SGDKernel(0.01), 2, 3, 10, ckpt)
    trace = P.read_resumed_trace(spark, ckpt)
    keys = [(r["epoch"], r["block_id"], r["dim"]) for r in trace.collect()]
    assert len(keys) == len(set(keys)) == 3 * 10 * 2
    want = _weights(P.points_sgd(spark, data_dir(SCALE)))
    assert np.allclose(final["weights"], want, rtol=1e-12)


@pytest.fixture(scope="module")
def embeddings():
    con = duck(data_dir(SCALE))
    rows = con.execute("SELECT vec_id, embedding::DOUBLE[], label::DOUBLE FROM embeddings "
                       "WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL "
                       "AND list_bool_and(list_transform(embedding, lambda e: e IS NOT NULL "
                       "AND isfinite(e)))").fetchall()
    return {r[0]: (r[1], r[2]) for r in rows}


def test_embeddings_sgd_and_warm_start(spark, embeddings):
    w = np.zeros(64)
    for _ in range(3):
        for rows in _visit(embeddings):
            w = serial.sgd(rows, w, 0.01)
    assert np.allclose(_weights(E.fit_sgd(spark, data_dir(SCALE))), w, rtol=1e-9, atol=1e-12)
    assert np.allclose(_weights(E.warm_start(spark, data_dir(SCALE))), w, rtol=1e-9, atol=1e-12)
    trace = E.weight_trace(spark, data_dir(SCALE)).where("epoch = 3 AND block_id = 9")
    assert np.allclose(_weights(trace), w, rtol=1e-9, atol=1e-12)


def _averaged(blocks):
    w = np.zeros(64)
    for _ in range(3):
        ends = [(len(rows), serial.normalized(rows, w, 0.001)) for rows in blocks if rows]
        w = sum(n * e for n, e in ends) / sum(n for n, _ in ends)
    return w


@pytest.mark.parametrize("n_blocks", [10, 64])
def test_embeddings_normalized_averaged(spark, embeddings, n_blocks):
    got = _weights(E.fit_normalized(spark, data_dir(SCALE), n_blocks))
    assert np.allclose(got, _averaged(_visit(embeddings, n_blocks)), rtol=1e-9, atol=1e-12)


def test_embeddings_momentum_and_comparison(spark, embeddings):
    blocks = _visit(embeddings)
    want = {"batch": np.zeros(64), "sgd": np.zeros(64), "minibatch": np.zeros(64), "normalized": _averaged(blocks)}
    for _ in range(10):
        want["batch"] = serial.mean_gradient_step(list(embeddings.values()), want["batch"], 0.1)
    w, v = np.zeros(64), np.zeros(64)
    for _ in range(3):
        for rows in blocks:
            want["sgd"] = serial.sgd(rows, want["sgd"], 0.01)
            want["minibatch"] = serial.mean_gradient_step(rows, want["minibatch"], 0.1)
            w, v = serial.momentum(rows, w, v, 0.001, 0.9)
    want["momentum"] = w
    assert np.allclose(_weights(E.fit_momentum(spark, data_dir(SCALE))), w, rtol=1e-9, atol=1e-12)
    got = {r.method: r.mse for r in E.compare_optimizers(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(want)
    for method, weights in want.items():
        assert np.isclose(got[method], _mse(embeddings, weights), rtol=1e-9), method


def test_embeddings_minibatch_resampled(spark, embeddings):
    blocks = serial.blocked_order(list(embeddings))
    w = np.zeros(64)
    for e in range(1, 4):
        for b in range(10):
            ids = blocks.get(b, [])
            m = [serial.poisson_multiplicity((serial.h(f"42:{e}:{i}") + 0.5) / 2 ** 32, 30.0) for i in ids]
            w = serial.mean_gradient_step([embeddings[i] for i in ids], w, 0.01, m)
    got = _weights(E.fit_minibatch_resampled_job(spark, data_dir(SCALE)))
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_order_lines_minibatch(spark):
    blocks = [[] for _ in range(10)]
    for key, x, y in duck(data_dir(SCALE)).execute(f"SELECT l_orderkey, features, label FROM ({L.VALID_ORDER_LINES_SQL})").fetchall():
        blocks[serial.h(f"42:{key}") % 10].append(([float(v) for v in x], y))
    w = np.zeros(4)
    for _ in range(3):
        for rows in blocks:
            w = serial.mean_gradient_step(rows, w, L.ALPHA)
    assert np.allclose(_weights(L.fit_minibatch_job(spark, data_dir(SCALE))), w, rtol=1e-9)


def _events_by_user():
    con = duck(data_dir(SCALE))
    rows = con.execute("SELECT user_id, ts, event_id, value, props FROM events "
                       "WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)").fetchall()
    users = {}
    for u, ts, eid, value, props in rows:
        try:
            k = json.loads(props)["k"] if props else None
        except (ValueError, TypeError, KeyError):
            k = None
        if not isinstance(k, (int, float)) or isinstance(k, bool) or not math.isfinite(k):
            continue
        users.setdefault(u, []).append((ts, eid, value, k))
    return {u: [([1.0, k / 100.0], v / 100.0) for _, _, v, k in sorted(rs)]
            for u, rs in users.items()}


def _clean_series(con):
    rows = con.execute(S.CLEAN_SAMPLES_SQL).fetchall()
    by = {}
    for sid, ser, ts, feats, label, first in rows:
        by.setdefault(ser, []).append((ts, sid, feats, label, first))
    return by


@pytest.mark.parametrize("parts", [None, 40])
def test_series_models(spark, parts):
    base = data_dir(SCALE)
    by = _clean_series(duck(base))
    kw = {} if parts is None else {"parts": parts}
    sgd = {(r["series_id"], r["dim"]): r for r in S.series_sgd_models(spark, base, **kw).collect()}
    mom = {(r["series_id"], r["dim"]): r for r in S.series_momentum_models(spark, base, **kw).collect()}
    for ser, rs in by.items():
        rows = [(f, y) for _, _, f, y, _ in sorted(rs)]
        d = len(rows[0][0])
        w = serial.sgd(rows, np.zeros(d), 0.01)
        wm, vm = serial.momentum(rows, np.zeros(d), np.zeros(d), 0.001, 0.9)
        for i in range(d):
            assert math.isclose(sgd[(ser, i)]["weight"], w[i], rel_tol=1e-8, abs_tol=1e-10)
            assert sgd[(ser, i)]["n_samples"] == len(rows)
            assert math.isclose(mom[(ser, i)]["weight"], wm[i], rel_tol=1e-8, abs_tol=1e-10)


def test_series_batch_and_least_squares(spark):
    base = data_dir(SCALE)
    by = _clean_series(duck(base))
    bgd = {(r["series_id"], r["dim"]): r["weight"] for r in S.series_batch_gd_models(spark, base).collect()}
    ls = {(r["series_id"], r["dim"]): r["weight"] for r in S.series_least_squares(spark, base).collect()}
    nor = {(r["series_id"], r["dim"]): r["weight"] for r in S.series_normalized_models(spark, base).collect()}
    for ser, rs in by.items():
        rows = [(f, y) for _, _, f, y, _ in sorted(rs)]
        d = len(rows[0][0])
        w = np.zeros(d)
        for _ in range(10):
            w = serial.mean_gradient_step(rows, w, 0.1)
        X = np.array([f for f, _ in rows])
        y = np.array([t for _, t in rows])
        wn = serial.normalized(rows, np.zeros(d), 0.0025)
        for i in range(d):
            assert math.isclose(bgd[(ser, i)], w[i], rel_tol=1e-8, abs_tol=1e-10)
            assert math.isclose(nor[(ser, i)], wn[i], rel_tol=1e-9, abs_tol=1e-12)
        if len(rows) >= d and np.linalg.matrix_rank(X) == d:
            want = np.linalg.lstsq(X, y, rcond=None)[0]
            got = np.array([ls[(ser, i)] for i in range(d)])
            assert np.allclose(got, want, rtol=1e-6, atol=1e-8)


def _packed_rows(con):
    rows = con.execute(PK.UNPACKED_INNER_ROWS_SQL).fetchall()
    dims = dict(con.execute("SELECT series_id, n_features FROM series").fetchall())
    by = {}
    for row_id, block, ser, sent, pos, feats, label in rows:
        if ser not in dims or feats is None or len(feats) != dims[ser]:
            continue
        if any(v is None or not math.isfinite(v) for v in feats):
            continue
        if label is None or not math.isfinite(label):
            continue
        by.setdefault(ser, []).append((sent, block, pos, feats, label))
    return by


def test_packed_blocks_trainers_and_stream(spark):
    base = data_dir(SCALE)
    by = _packed_rows(duck(base))
    sgd = {(r["series_id"], r["dim"]): r for r in PK.packed_blocks_sgd(spark, base).collect()}
    mb = {(r["series_id"], r["dim"]): r for r in PK.packed_blocks_minibatch(spark, base).collect()}
    st = {(r["series_id"], r["dim"]): r for r in
          packed_stream.stream_packed_blocks_sgd(spark, base).collect()}
    for ser, rs in by.items():
        rs.sort()
        rows = [(f, y) for _, _, _, f, y in rs]
        d = len(rows[0][0])
        w = serial.sgd(rows, np.zeros(d), 0.01)
        wb = np.zeros(d)
        blocks = {}
        for sent, block, pos, f, y in rs:
            blocks.setdefault((sent, block), []).append((f, y))
        for key in sorted(blocks):
            wb = serial.mean_gradient_step(blocks[key], wb, 0.1)
        for i in range(d):
            assert math.isclose(sgd[(ser, i)]["weight"], w[i], rel_tol=1e-9, abs_tol=1e-11)
            assert math.isclose(st[(ser, i)]["weight"], w[i], rel_tol=1e-9, abs_tol=1e-11)
            assert math.isclose(mb[(ser, i)]["weight"], wb[i], rel_tol=1e-9, abs_tol=1e-11)
            assert mb[(ser, i)]["n_updates"] == len(blocks)


def test_series_adagrad(spark):
    base = data_dir(SCALE)
    by = _clean_series(duck(base))
    got = {(r["series_id"], r["dim"]): r for r in S.series_adagrad_models(spark, base).collect()}
    for ser, rs in by.items():
        rows = [(f, y) for _, _, f, y, _ in sorted(rs)]
        d = len(rows[0][0])
        w = serial.adagrad(rows, np.zeros(d), 0.1)
        for i in range(d):
            assert math.isclose(got[(ser, i)]["weight"], w[i], rel_tol=1e-9, abs_tol=1e-12)
            assert got[(ser, i)]["n_samples"] == len(rows)


def test_series_holdout_by_method(spark):
    import datetime as dt
    base = data_dir(SCALE)
    by = _clean_series(duck(base))
    split = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    got = {(r["series_id"], r["method"]): r for r in
           S.series_holdout_by_method(spark, base).collect()}
    checked = 0
    for ser, rs in by.items():
        rs = sorted(rs)
        train = [(f, y) for ts, _, f, y, _ in rs if ts < split]
        hold = [(f, y) for ts, _, f, y, _ in rs if ts >= split]
        if not train or not hold:
            assert (ser, "sgd") not in got
            continue
        d = len(train[0][0])
        w = serial.sgd(train, np.zeros(d), 0.01)
        mse = np.mean([(np.dot(w, f) - y) ** 2 for f, y in hold])
        r = got[(ser, "sgd")]
        assert r["n_train"] == len(train) and r["n_holdout"] == len(hold)
        assert math.isclose(r["mse"], mse, rel_tol=1e-8, abs_tol=1e-12)
        ranks = sorted(got[(ser, m)]["rank"] for m in ("batch", "sgd", "momentum", "normalized"))
        assert ranks == [1, 2, 3, 4]
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("method,alpha", [("sgd", 1.0), ("sgd", 0.3), ("momentum", 0.05)])
def test_first_diverging_block(spark, clean_points, method, alpha):
    from stepwise.operators import trainers as T
    w, v = np.zeros(2), np.zeros(2)
    first = None
    with np.errstate(all="ignore"):
        for e in range(1, 4):
            for b, rows in enumerate(_visit(clean_points)):
                for x, y in rows:
                    x = np.asarray(x)
                    g = 2.0 * (w @ x - y) * x
                    if method == "sgd":
                        w = w - alpha * g
                    else:
                        v = 0.9 * v + alpha * g
                        w = w - v
                    if first is None and not T.bounded(w):
                        first = (e, b)
    ex = P.clean_examples(spark, data_dir(SCALE))
    fit = (T.fit_sgd(ex, 2, alpha, 3, 10) if method == "sgd"
           else T.fit_momentum(ex, 2, alpha, 0.9, 3, 10))
    assert fit.diverged == (first is not None)
    if first is not None:
        assert fit.diverged_at == first


def test_run_table_locates_divergence(spark, clean_points):
    from stepwise.operators import trainers as T
    from stepwise.sources import points as PT
    run = {"run_id": 1, "method_norm": "sgd", "alpha": 0.5, "beta": None, "epochs": 2,
           "n_blocks": 5, "seed": 7, "rate": None, "carry_gradient": False,
           "float32_scale": False}
    blocks = serial.blocked_order(list(clean_points), seed=7, n_blocks=5)
    w, first = np.zeros(2), None
    with np.errstate(all="ignore"):
        for e in (1, 2):
            for b in range(5):
                for i in blocks.get(b, []):
                    x, y = clean_points[i]
                    x = np.asarray(x)
                    w = w - 0.5 * (2.0 * (w @ x - y) * x)
                    if first is None and not T.bounded(w):
                        first = (e, b)
    vp = PT.valid_points(PT.read_points(spark, data_dir(SCALE)))
    fit = P.fit_runs(vp, [run], locate_divergence=True)[1]
    assert fit.diverged == (first is not None)
    if first is not None:
        assert fit.diverged_at == first
    else:
        assert np.allclose(fit.weights, w, rtol=1e-9)
