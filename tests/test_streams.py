"""Streaming jobs: the final state over the whole feed equals the batch jobs
and serial references, also when the feed arrives in several files and the
stream is stopped and restarted in between."""

import math
import os
import shutil
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stepwise.plans import series_jobs as S
from stepwise.session import scratch_path
from stepwise.streaming import samples_stream as SS

import serial
from compare import assert_same_rows, data_dir, duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def split_feed():
    """The sample feed cut into four files in arrival order."""
    table = pq.read_table(os.path.join(data_dir(SCALE), "samples.parquet")).sort_by("ingest_ts")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    return [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]


def _restarted(spark, job, pieces):
    """Run ``job`` while the feed folder holds the first two files, stop, add
    the other two files and run it again on the same state folder."""
    base = tempfile.mkdtemp(prefix="stepwise-feed-")
    feed = os.path.join(base, "samples.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(data_dir(SCALE), "series.parquet"), os.path.join(base, "series.parquet"))
    root = scratch_path(spark, "test-stream")
    for i in (0, 1):
        pq.write_table(pieces[i], os.path.join(feed, f"part-{i}.parquet"))
    job(spark, base, root=root, max_files_per_trigger=1)
    for i in (2, 3):
        pq.write_table(pieces[i], os.path.join(feed, f"part-{i}.parquet"))
    return job(spark, base, root=root, max_files_per_trigger=1)


def test_dedupe_stream_equals_batch_after_restart(spark, split_feed):
    got = _restarted(spark, SS.stream_samples_dedupe, split_feed)
    want = duck(data_dir(SCALE)).execute(S.CLEAN_SAMPLES_SQL).fetchall()
    assert_same_rows(got.collect(), want, got.columns)


def test_late_rows_stream_equals_reference(spark, split_feed):
    from stepwise.operators.lateness import LATE_FEED_ROWS_SQL
    got = _restarted(spark, SS.stream_late_samples, split_feed)
    want = duck(data_dir(SCALE)).execute(LATE_FEED_ROWS_SQL).fetchall()
    assert_same_rows(got.collect(), want, got.columns)


@pytest.mark.parametrize("order", [(3, 1, 2, 0), (1, 0, 3, 2)])
def test_late_rows_of_files_out_of_order(spark, split_feed, order):
    from stepwise.operators.lateness import LATE_FEED_ROWS_SQL
    got = _restarted(spark, SS.stream_late_samples, [split_feed[i] for i in order])
    want = duck(data_dir(SCALE)).execute(LATE_FEED_ROWS_SQL).fetchall()
    assert_same_rows(got.collect(), want, got.columns)


def test_rows_of_one_arrival_time_in_two_files(spark, split_feed):
    """Neither row is late: none of them arrived before the other."""
    row = split_feed[0].slice(0, 1).to_pylist()[0]
    early = row | {"sample_id": 1, "ts": row["ts"] - timedelta(days=1)}
    pieces = [pa.Table.from_pylist(rows, split_feed[0].schema) for rows in ([row], [early], [], [])]
    assert _restarted(spark, SS.stream_late_samples, pieces).collect() == []


def test_moments_stream_takes_a_wider_series_after_restart(spark):
    base = tempfile.mkdtemp(prefix="stepwise-wider-")
    os.makedirs(os.path.join(base, "samples.parquet"))
    source = data_dir(SCALE)
    series_type = pq.read_schema(os.path.join(source, "series.parquet"))
    sample_type = pq.read_schema(os.path.join(source, "samples.parquet"))
    root, at = scratch_path(spark, "test-wider"), datetime(2026, 1, 5, tzinfo=timezone.utc)
    series, want = [], {}
    for run, (sid, x) in enumerate([(7, [1.0, 2.0]), (8, [1.0, 2.0, 3.0, 4.0])]):
        series.append({"series_id": sid, "n_features": len(x)})
        pq.write_table(pa.Table.from_pylist(series, series_type), os.path.join(base, "series.parquet"))
        rows = [{"sample_id": 10 * run + i, "series_id": s["series_id"], "ts": at, "ingest_ts": at,
                 "features": [1.0, 2.0, 3.0, 4.0][:s["n_features"]], "label": 2.0} for i, s in enumerate(series)]
        pq.write_table(pa.Table.from_pylist(rows, sample_type), os.path.join(base, "samples.parquet", f"{run}.parquet"))
        for r in rows:
            n, xtx = want.get(r["series_id"], (0, 0.0))
            want[r["series_id"]] = n + 1, xtx + np.outer(r["features"], r["features"])
        got = {r["series_id"]: r for r in SS.stream_series_moments(spark, base, root=root).collect()}
        assert {k: (r["n"], r["xtx"]) for k, r in got.items()} == {
            k: (n, xtx.ravel().tolist()) for k, (n, xtx) in want.items()}


def _arrival_order():
    rows = duck(data_dir(SCALE)).execute(S.CLEAN_SAMPLES_SQL).fetchall()
    by = {}
    for sid, ser, ts, feats, label, first in rows:
        by.setdefault(ser, []).append((first, sid, feats, label))
    return {k: sorted(v) for k, v in by.items()}


def test_online_sgd_stream(spark, split_feed):
    got = {(r["series_id"], r["dim"]): r for r in
           _restarted(spark, SS.stream_series_online_sgd, split_feed).collect()}
    for ser, rows in _arrival_order().items():
        seq = [(f, y) for _, _, f, y in rows]
        w = serial.sgd(seq, np.zeros(len(seq[0][0])), 0.01)
        for i, v in enumerate(w):
            assert math.isclose(got[(ser, i)]["weight"], v, rel_tol=1e-8, abs_tol=1e-10)
            assert got[(ser, i)]["n_applied"] == len(seq)


def test_prequential_stream(spark, split_feed):
    got = {(r["series_id"], r["day"]): r for r in
           _restarted(spark, SS.stream_prequential_error, split_feed).collect()}
    n_keys = 0
    for ser, rows in _arrival_order().items():
        seq = [(f, y) for _, _, f, y in rows]
        _, errs = serial.prequential(seq, np.zeros(len(seq[0][0])), 0.01)
        per_day = {}
        for (first, _, _, _), e in zip(rows, errs):
            per_day.setdefault(first.date(), []).append(e)
        for day, es in per_day.items():
            r = got[(ser, day)]
            assert r["n"] == len(es)
            assert math.isclose(r["mean_sq_error"], sum(es) / len(es), rel_tol=1e-8, abs_tol=1e-12)
            n_keys += 1
    assert n_keys == len(got)


def test_moments_stream(spark, split_feed):
    got = {r["series_id"]: r for r in _restarted(spark, SS.stream_series_moments, split_feed).collect()}
    for ser, rows in _arrival_order().items():
        X = np.array([f for _, _, f, _ in rows])
        y = np.array([t for _, _, _, t in rows])
        r = got[ser]
        assert r["n"] == len(rows)
        assert np.allclose(np.array(r["xtx"]).reshape(X.shape[1], X.shape[1]), X.T @ X, rtol=1e-9)
        assert np.allclose(r["xty"], X.T @ y, rtol=1e-9, atol=1e-9)
        assert math.isclose(r["yy"], float(y @ y), rel_tol=1e-9)


def test_resample_total_on_built_table(spark):
    from stepwise.operators.blocks import resample
    from stepwise.plans.notebook_jobs import synth_linear
    rows = synth_linear(spark, data_dir(SCALE))
    total = resample(rows, "row_id", 30.0, 42, 1).agg({"multiplicity": "sum"}).first()[0]
    assert total == 30165





def test_prequential_chunked_equals_serial(spark):
    from pyspark.sql import functions as F
    from stepwise.functions.hashing import utc_date
    from stepwise.sources.samples import read_clean_samples
    fresh = read_clean_samples(spark, data_dir(SCALE), keep_dims=True) \
        .withColumn("day", utc_date(F.col("first_ingest_ts")))
    days, last, _ = SS.prequential_errors(fresh, None, 0.01, parts=50)
    got = {(r["series_id"], r["day"]): r for r in days.collect()}
    weights = {r["series_id"]: r["weight"] for r in last.collect()}
    for ser, rows in _arrival_order().items():
        seq = [(f, y) for _, _, f, y in rows]
        w, errs = serial.prequential(seq, np.zeros(len(seq[0][0])), 0.01)
        assert np.allclose(weights[ser], w, rtol=1e-8, atol=1e-10)
        per_day = {}
        for (first, _, _, _), e in zip(rows, errs):
            per_day.setdefault(first.date(), []).append(e)
        for day, es in per_day.items():
            assert got[(ser, day)]["n"] == len(es)
            assert math.isclose(got[(ser, day)]["sum_e"], sum(es), rel_tol=1e-8, abs_tol=1e-10)


def test_streams_on_an_empty_feed(spark):
    base = tempfile.mkdtemp(prefix="stepwise-empty-")
    os.makedirs(os.path.join(base, "samples.parquet"))
    shutil.copy(os.path.join(data_dir(SCALE), "series.parquet"), os.path.join(base, "series.parquet"))
    for job in (SS.stream_series_online_sgd, SS.stream_series_moments,
                SS.stream_prequential_error, SS.stream_late_samples, SS.stream_samples_dedupe):
        assert job(spark, base).collect() == []
