"""How series change over time, against plain serial versions."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.operators.order_statistics import medians
from stepwise.plans import history_jobs as H, series_jobs as S

from compare import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def samples(base):
    """Used samples by series in order of time: (ts, x, y)."""
    found = defaultdict(list)
    for _, series, ts, x, y, _ in duck(base).execute(S.CLEAN_SAMPLES_SQL).fetchall():
        found[series].append((ts.replace(tzinfo=None), np.array(x), y))
    usual = {k: np.median([abs(r[2]) for r in v]) for k, v in found.items()}
    found = {k: sorted((r for r in v if abs(r[2]) <= 10 * usual[k]), key=lambda r: r[0]) for k, v in found.items()}
    return {k: v for k, v in found.items() if v}


def test_medians_of_groups_over_many_tasks(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), float(v)) for k, v in zip(rng.choice([1, 1, 1, 1, 2, 3], 5000), rng.integers(0, 300, 5000))]
    rows += [(4, 7.0), (5, 1.0), (5, 2.0), (6, None)]
    got = {r[0]: r[1] for r in medians(spark.createDataFrame(rows, "k int, v double"), "k", "v").collect()}
    assert got == {k: np.median([v for g, v in rows if g == k]) for k in (1, 2, 3, 4, 5)}


def _tracked(rows):
    """Mean and variance after the last sample of each day."""
    mean, spread, last, found = np.zeros(len(rows[0][1])), np.eye(len(rows[0][1])), rows[0][0], {}
    for ts, x, y in rows:
        spread = spread + 0.001 * ((ts - last) / timedelta(days=1)) * np.eye(len(x))
        gain = spread @ x / (x @ spread @ x + 0.1)
        mean, spread, last = mean + gain * (y - x @ mean), spread - np.outer(gain, x @ spread), ts
        found[ts.date()] = mean, np.diag(spread)
    return found


@pytest.mark.parametrize("summed_rows", [64, 2])
def test_tracked_weights(spark, base, samples, summed_rows, monkeypatch):
    monkeypatch.setattr(H, "SUMMED_ROWS", summed_rows)
    got = defaultdict(dict)
    for r in H.series_tracked_weights(spark, base).collect():
        got[r.series_id, r.day][r.dim] = r.weight, r.variance
    want = {(k, day): state for k, rows in samples.items() for day, state in _tracked(rows).items()}
    assert got.keys() == want.keys()
    for key, (mean, variance) in want.items():
        found = np.array([got[key][i] for i in range(len(mean))])
        assert np.allclose(found[:, 0], mean, rtol=1e-7, atol=1e-9) and np.allclose(found[:, 1], variance, rtol=1e-7)


def test_busy_days_and_series_over_many_batches(spark, monkeypatch):
    # made-up samples: days of series 7 have 0 to 200 of them, the others one each
    rng, rows = np.random.default_rng(4), []
    for day in range(12):
        for second in sorted(rng.choice(86400, rng.integers(0, 200), replace=False).tolist()):
            rows.append((7, day * 86400 + second, [1.0, float(rng.normal())], float(rng.normal()), 2))
        rows += [(series, day * 86400 + series, [float(rng.normal())], 1.0, 1) for series in range(10, 90)]
    made = spark.createDataFrame(rows, "series_id long, s long, features array<double>, label double, n_features int").withColumn(
        "ts", F.timestamp_seconds("s"))
    monkeypatch.setattr(H, "used_samples", lambda *_: made)
    monkeypatch.setattr(H, "widest_series", lambda *_: 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {(r.series_id, r.day, r.dim): (r.weight, r.variance) for r in H.series_tracked_weights(spark, "").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for series in {r[0] for r in rows}:
        own = [(datetime(1970, 1, 1) + timedelta(seconds=r[1]), np.array(r[2]), r[3]) for r in rows if r[0] == series]
        want |= {(series, day, i): (m[i], v[i]) for day, (m, v) in _tracked(own).items() for i in range(len(m))}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k], rtol=1e-7, atol=1e-9) for k in want)


def test_a_series_with_most_samples_uses_several_tasks(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("series_id"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
        F.array(F.lit(1.0), F.rand(1)).alias("features"), F.rand(2).alias("label"), F.lit(2).alias("n_features"))
    # tasks of so few rows would be put together
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = H.day_parts(rows, 2).where("series_id = 7").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # days and the tasks that share one, not samples
    assert len({r.task for r in parts}) >= 4 and len(parts) < 50


def _error(rows):
    x, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return float(left @ left)


def test_regime_changes(spark, base, samples):
    got = defaultdict(list)
    for r in H.series_regime_changes(spark, base).collect():
        got[r.series_id].append((r.start_day, r.n_samples))
    assert got.keys() == samples.keys()
    for series, rows in samples.items():
        days = sorted({r[0].date() for r in rows})
        n, d = len(rows), len(rows[0][1])
        by_day = [[r for r in rows if r[0].date() == day] for day in days]
        best = [(0.0, 0, [])]
        charge = (d + 1) * np.log(n) * _error(rows) / n
        for end in range(1, len(days) + 1):
            options = [(best[i][0] + _error(sum(by_day[i:end], [])) + charge, best[i][1] + 1, [*best[i][2], i]) for i in range(end)]
            least = min(o[0] for o in options)
            best.append(min((o for o in options if o[0] <= least + 1e-9 * max(1, least)), key=lambda o: o[1]))
            if n <= 5 * d:
                best[-1] = (0.0, 1, [0])
        starts = best[-1][2]
        want = [(days[i], sum(map(len, by_day[i:j]))) for i, j in zip(starts, [*starts[1:], len(days)])]
        assert sorted(got[series]) == want, series


def test_regimes_are_found(spark, monkeypatch, tmp_path):
    # made-up samples whose relation turns round on the 20th and 21st day
    rng, rows = np.random.default_rng(5), []
    for day in range(40):
        w = [1.0, 2.0] if day < 20 else [1.0, -2.0]
        for x in rng.uniform(-1, 1, 12):
            rows.append((7, day * 86400 + 3600, [1.0, float(x)], float(w[0] + w[1] * x + rng.normal(0, 0.1)), 2))
    made = spark.createDataFrame(rows, "series_id long, s long, features array<double>, label double, n_features int").withColumn(
        "ts", F.timestamp_seconds("s"))
    monkeypatch.setattr(H, "used_samples", lambda *_: made)
    monkeypatch.setattr(H, "widest_series", lambda *_: 2)
    assert [(str(r.start_day), r.n_samples) for r in H.series_regime_changes(spark, "").orderBy("start_day").collect()] == [
        ("1970-01-01", 240), ("1970-01-21", 240)]


def test_pooled_models(spark, base, samples):
    pools = defaultdict(list)
    for series, d, owner in duck(base).execute("SELECT series_id, n_features, owner FROM series").fetchall():
        pools[d, None if owner is None else owner.strip(" ").lower()].append(series)
    got = defaultdict(dict)
    for r in H.series_pooled_models(spark, base).collect():
        got[r.series_id][r.dim] = r.weight, r.n_samples
    assert len(got) == sum(map(len, pools.values()))
    for (d, _), members in pools.items():
        m, v, s = np.zeros(d), 1.0, 1.0
        data = {k: (np.array([r[1] for r in samples[k]]), np.array([r[2] for r in samples[k]])) for k in members if k in samples}

        def fit(x, y):
            spread = np.linalg.inv(x.T @ x / s + np.eye(d) / v)
            return spread @ (x.T @ y / s + m / v), spread

        for _ in range(20 if data else 0):
            fits = {k: fit(*xy) for k, xy in data.items()}
            m = np.mean([f[0] for f in fits.values()], axis=0)
            v = np.mean([(w - m) ** 2 + np.diag(c) for w, c in fits.values()])
            s = sum(((x @ fits[k][0] - y) ** 2).sum() + np.trace(x.T @ x @ fits[k][1]) for k, (x, y) in data.items()) / sum(
                len(y) for _, y in data.values())
        for k in members:
            want = fit(*data[k])[0] if k in data else m
            assert np.allclose([got[k][i][0] for i in range(d)], want, rtol=1e-6, atol=1e-8)
            assert {x[1] for x in got[k].values()} == {len(samples.get(k, []))}
