"""Per-series jobs over the sample feed: ingest, quarantine, per-series
trainers, least squares, model snapshots, warm starts and scoring.

Clean samples: one per ``sample_id``; the series exists; ``features`` has
exactly ``n_features`` finite elements; the label is finite.  Within a series
rows are visited by ``(ts, sample_id)``.  Series are independent, so every
per-series trainer is one distributed job; SGD and momentum split a hot
series into time chunks whose affine maps compose exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.functions.hashing import utc_date
from stepwise.operators.folds import (affine_fold, apply_maps,
                                      explode_state, ordered_fold)
from stepwise.operators.kernels import AdagradKernel, MomentumKernel, NormalizedKernel, SGDKernel
from stepwise.operators.moments import moments
from stepwise.plans.common import materialize, read_previous, table_location, write_table
from stepwise.session import scratch_path, ship_package
from stepwise.sources import models as M
from stepwise.sources import samples as S
from stepwise.sources.tables import read_if_written

ORDER = ["ts", "sample_id"]
SERIES_ALPHA = {"sgd": 0.01, "momentum": 0.001, "normalized": 0.0025}
BETA = 0.9
FORECAST_SPLIT_EPOCH_SECONDS = 1772323200       # 2026-03-01 00:00:00 UTC


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.read_clean_samples(spark, base_dir, keep_dims=True)


# --- ingest -----------------------------------------------------------------

def merge_clean_samples(spark: SparkSession, new_rows: DataFrame, path: str) -> None:
    """Add clean rows to the table at ``path`` (partitioned by event date).

    Files are only ever added, and a write that fails leaves none behind, so a
    stopped run loses nothing.  Rows already there are skipped, which makes
    repeated runs harmless.  A sample that turns out to have arrived earlier is
    added once more; ``read_merged_samples`` keeps its earliest arrival."""
    new_rows = new_rows.select(*S.CLEAN_COLUMNS).withColumn("event_date", utc_date(F.col("ts")))
    existing = read_if_written(spark, path)
    if existing is not None:
        # copies of a sample share its event time, so only these dates can hold them
        known = existing.join(new_rows.select("event_date").distinct(), "event_date", "left_semi").select(
            F.col("sample_id").alias("known_id"), F.col("first_ingest_ts").alias("known_ts"))
        new_rows = new_rows.join(
            known, (F.col("sample_id") == F.col("known_id")) & (F.col("known_ts") <= F.col("first_ingest_ts")),
            "left_anti")
    # rebalance lets adaptive execution size the files of each date
    new_rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)


def read_merged_samples(table: DataFrame) -> DataFrame:
    """The clean samples of a merged table, each with its earliest arrival."""
    return table.groupBy("sample_id").agg(
        *[F.first(c).alias(c) for c in ("series_id", "ts", "features", "label")],
        F.min("first_ingest_ts").alias("first_ingest_ts")).select(*S.CLEAN_COLUMNS)


def samples_ingest_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the feed: quarantine invalid rows with their reason and merge the
    clean rows (one per sample_id, earliest arrival) into the clean table,
    partitioned by event date.  Validation runs once for both outputs; the
    result is the clean table as written."""
    raw, series = S.read_samples(spark, base_dir), S.read_series(spark, base_dir)
    tagged = S.with_reason(raw, series).persist()
    try:
        bad = (tagged.where(F.col("reason").isNotNull()).groupBy("sample_id")
               .agg(F.first("series_id").alias("series_id"), F.first("reason").alias("reason"),
                    F.count(F.lit(1)).alias("n_copies")))
        write_table(spark, bad, "samples_quarantine")
        good = (tagged.where(F.col("reason").isNull()).groupBy("sample_id")
                .agg(F.min("ingest_ts").alias("first_ingest_ts"),
                     F.first("series_id").alias("series_id"), F.first("ts").alias("ts"),
                     F.first("features").alias("features"), F.first("label").alias("label")))
        path = table_location(spark, "clean_samples")
        merge_clean_samples(spark, good, path)
    finally:
        tagged.unpersist()
    # the schema is given, as a feed without clean rows leaves no file to take it from
    return read_merged_samples(spark.read.schema(good.schema).parquet(path))


def samples_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples that fail validation, once per sample_id, with the first rule."""
    return S.samples_quarantine(S.read_samples(spark, base_dir), S.read_series(spark, base_dir))


# --- per-series trainers ------------------------------------------------------

SNAPSHOT_COLUMNS = ("snapshot_id", "series_id", "method", "version", "weights", "velocity",
                    "trained_through", "saved_ts")


def _append_snapshots(spark, base_dir, state: DataFrame, method: str, job: str):
    """Append one snapshot per series (next version, trained through the last
    applied sample) to the job's snapshot table, in the layout of the models
    table.  ``state`` may carry the ``base_version`` it continued from;
    otherwise the next version follows the highest saved one.  Nothing is
    written when there is nothing to save."""
    if "base_version" not in state.columns:
        models = _models_with_previous(spark, base_dir, job)
        base_versions = (models.where(M.normalized_method() == method)
                         .groupBy("series_id").agg(F.max("version").alias("base_version")))
        state = state.join(base_versions, "series_id", "left")
    version = (F.coalesce("base_version", F.lit(0)) + 1).cast("int")
    snap = (state
            .select("series_id", F.lit(method).alias("method"), version.alias("version"),
                    F.col("weight").alias("weights"),
                    (F.col("velocity") if "velocity" in state.columns
                     else F.lit(None).cast("array<double>")).alias("velocity"),
                    "trained_through", F.current_timestamp().alias("saved_ts")))
    snap = snap.withColumn("snapshot_id", F.xxhash64("series_id", "method", "version",
                                                     "trained_through"))
    snap = snap.select(*SNAPSHOT_COLUMNS)
    if not snap.isEmpty():
        write_table(spark, snap, f"{job}_snapshots", mode="append")


def _models_with_previous(spark, base_dir, job) -> DataFrame:
    """The saved snapshots plus those this job appended in earlier runs (when
    the session keeps a persistent output folder)."""
    models = M.read_models(spark, base_dir).select(*SNAPSHOT_COLUMNS)
    prev = read_previous(spark, f"{job}_snapshots")
    return models if prev is None else models.unionByName(prev.select(*SNAPSHOT_COLUMNS))


def _last_ts(ex: DataFrame) -> DataFrame:
    return ex.groupBy("series_id").agg(F.max("ts").alias("trained_through"))


def affine_models(ex: DataFrame, kernel, parts, init=None) -> DataFrame:
    maps = affine_fold(ex, ["series_id"], ORDER, kernel,
                       parts=parts)
    return apply_maps(maps, ["series_id"], kernel, init)


def series_sgd_models(spark: SparkSession, base_dir: str,
                      parts: int | None = None) -> DataFrame:
    """One SGD model per series (step 0.01, one pass in time order)."""
    ex = clean(spark, base_dir)
    st = materialize(spark, affine_models(ex, SGDKernel(SERIES_ALPHA["sgd"]), parts)
                     .join(_last_ts(ex), "series_id"), "series_sgd_models")
    _append_snapshots(spark, base_dir, st, "sgd", "series_sgd_models")
    return explode_state(st.select("series_id", "n_rows", "weight"), ["series_id"], ["weight"]) \
        .select("series_id", "dim", "weight", F.col("n_rows").alias("n_samples"))


def series_momentum_models(spark: SparkSession, base_dir: str,
                           parts: int | None = None) -> DataFrame:
    """One momentum model per series (step 0.001, beta 0.9), with velocity."""
    ex = clean(spark, base_dir)
    st = materialize(spark, affine_models(ex, MomentumKernel(SERIES_ALPHA["momentum"], BETA),
                                           parts).join(_last_ts(ex), "series_id"),
                     "series_momentum_models")
    _append_snapshots(spark, base_dir, st, "momentum", "series_momentum_models")
    return explode_state(st.select("series_id", "n_rows", "weight", "velocity"), ["series_id"],
                         ["weight", "velocity"]) \
        .select("series_id", "dim", "weight", F.col("n_rows").alias("n_samples"), "velocity")


def _normalized_states(ex: DataFrame) -> DataFrame:
    out = ordered_fold(ex, ["series_id"], ORDER, NormalizedKernel(SERIES_ALPHA["normalized"]))
    return out.select("series_id", "n_rows", F.col("state").alias("weight"))


def series_normalized_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One normalised-step model per series (step 0.0025), folded serially."""
    ex = clean(spark, base_dir)
    st = materialize(spark, _normalized_states(ex).join(_last_ts(ex), "series_id"),
                     "series_normalized_models")
    _append_snapshots(spark, base_dir, st, "normalized", "series_normalized_models")
    return explode_state(st.select("series_id", "n_rows", "weight"), ["series_id"], ["weight"]) \
        .select("series_id", "dim", "weight", F.col("n_rows").alias("n_samples"))


ADAGRAD_ALPHA = 0.1


def series_adagrad_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One per-coordinate AdaGrad model per series (step 0.1, one pass in time
    order): the adaptive method the normalised step is often mistaken for,
    trained on the same clean samples for comparison."""
    ex = clean(spark, base_dir)
    out = ordered_fold(ex, ["series_id"], ORDER, AdagradKernel(ADAGRAD_ALPHA))
    st = out.select("series_id", "n_rows", F.slice("state", 1, F.col("d")).alias("weight"),
                    F.slice("state", F.col("d") + 1, F.col("d")).alias("accumulator"))
    return explode_state(st, ["series_id"], ["weight", "accumulator"]).select(
        "series_id", "dim", "weight", "accumulator", F.col("n_rows").alias("n_samples"))


def widest_series(spark: SparkSession, base_dir: str) -> int:
    """The longest feature vector that a series declares, at least 1."""
    return int(S.read_series(spark, base_dir).agg(F.max("n_features")).first()[0] or 1)


def _series_moments(ex: DataFrame, widest: int) -> DataFrame:
    return (moments(ex, ["series_id", "n_features"], widest)
            .withColumnRenamed("n_features", "d").withColumn("dmax", F.lit(widest)))


def _per_series_fn(solver):
    def run(it):
        for pdf in it:
            rows = []
            for rec in pdf.itertuples(index=False):
                d, dmax = int(rec.d), int(rec.dmax)
                full = np.asarray(rec.xtx, dtype=float).reshape(dmax, dmax)
                xtx = full[:d, :d]
                xty = np.asarray(rec.xty, dtype=float)[:d]
                w = solver(float(rec.n), xtx, xty, d)
                for i in range(d):
                    rows.append((rec.series_id, i, None if w is None else float(w[i]),
                                 int(round(rec.n))))
            yield pd.DataFrame(rows, columns=["series_id", "dim", "weight", "n_samples"])
    return run


PER_SERIES_SCHEMA = T.StructType([T.StructField("series_id", T.LongType()),
                                  T.StructField("dim", T.IntegerType()),
                                  T.StructField("weight", T.DoubleType()),
                                  T.StructField("n_samples", T.LongType())])


def batch_solver(alpha=0.1, iterations=10):
    """Weights after some batch steps; all sums may have a leading dimension."""
    def solve(n, xtx, xty, d):
        w = np.zeros((*xty.shape[:-1], d))
        with np.errstate(all="ignore"):
            for _ in range(iterations):
                w = w - alpha * (2.0 * ((xtx @ w[..., None])[..., 0] - xty) / n)
        return w
    return solve


def batch_models(ex: DataFrame, widest: int) -> DataFrame:
    """``series_id, weight``: each series' weights after ten full-batch steps."""
    return _weights_by_series(_series_moments(ex, widest).mapInPandas(
        _per_series_fn(batch_solver()), PER_SERIES_SCHEMA), "batch").drop("method")


def _ls_solver(n, xtx, xty, d):
    if n < d:
        return None
    eig = np.linalg.eigvalsh(xtx)
    if eig.max() <= 0 or eig.min() <= eig.max() * 1e-12:
        return None
    return np.linalg.solve(xtx, xty)


def series_batch_gd_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten full-batch steps of 0.1 per series from per-series moments; the
    per-series recurrence runs on executors over one moments row each."""
    ship_package(spark)
    mom = _series_moments(clean(spark, base_dir), widest_series(spark, base_dir))
    return mom.mapInPandas(_per_series_fn(batch_solver()), PER_SERIES_SCHEMA)


def series_least_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact least-squares weights per series; null when not unique."""
    ship_package(spark)
    mom = _series_moments(clean(spark, base_dir), widest_series(spark, base_dir))
    return mom.mapInPandas(_per_series_fn(_ls_solver), PER_SERIES_SCHEMA)


def _lstsq_solver(n, xtx, xty, d):
    w, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return w


def series_forecast_learned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares weights fitted on samples before 2026-03-01 for series
    with at least 20 training rows per feature and one later row."""
    ship_package(spark)
    ex = clean(spark, base_dir)
    split = F.timestamp_seconds(F.lit(FORECAST_SPLIT_EPOCH_SECONDS))
    train = ex.where(F.col("ts") < split)
    counts = ex.groupBy("series_id").agg(
        F.sum(F.when(F.col("ts") < split, 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("ts") >= split, 1).otherwise(0)).alias("n_hold"),
        F.first("n_features").alias("nf"))
    eligible = counts.where((F.col("n_train") >= F.lit(20) * F.col("nf"))
                            & (F.col("n_hold") >= 1)).select("series_id")
    mom = _series_moments(train.join(eligible, "series_id", "left_semi"), widest_series(spark, base_dir))
    out = mom.mapInPandas(_per_series_fn(_lstsq_solver), PER_SERIES_SCHEMA)
    return out.select("series_id", "dim", "weight")


# --- snapshots and scoring ----------------------------------------------------

def latest_model_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current usable snapshot per (series, method)."""
    return M.latest_model_snapshots(M.read_models(spark, base_dir), S.read_series(spark, base_dir))


def models_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots unusable for warm starts, with the first failing rule."""
    return M.models_quarantine(M.read_models(spark, base_dir), S.read_series(spark, base_dir))


def _dot(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def score_samples_latest_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction and residual of every clean sample under each current
    model of its series."""
    ex = clean(spark, base_dir)
    latest = latest_model_snapshots(spark, base_dir).select("series_id", "method", "snapshot_id",
                                                            "weights")
    joined = ex.join(latest, "series_id")
    pred = _dot(F.col("weights"), F.col("features"))
    return joined.select("sample_id", "method", "snapshot_id", pred.alias("prediction"),
                         (pred - F.col("label")).alias("residual"))


def series_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout MSE of each current model on the clean samples after its
    ``trained_through``."""
    ex = clean(spark, base_dir)
    latest = latest_model_snapshots(spark, base_dir).select("series_id", "method", "weights",
                                                            "trained_through")
    hold = ex.join(latest, "series_id").where(F.col("ts") > F.col("trained_through"))
    err = _dot(F.col("weights"), F.col("features")) - F.col("label")
    agg = hold.groupBy("series_id", "method").agg(F.count(F.lit(1)).alias("n_holdout"),
                                                  F.avg(err * err).alias("mse"))
    return latest.select("series_id", "method").join(agg, ["series_id", "method"], "left").select(
        "series_id", "method", F.coalesce("n_holdout", F.lit(0)).cast("bigint").alias("n_holdout"),
        "mse")


def _warm_start(spark, base_dir, method, kernel, parts, job):
    ex = clean(spark, base_dir)
    models = _models_with_previous(spark, base_dir, job)
    latest = M.latest_model_snapshots(models, S.read_series(spark, base_dir)) \
        .where(F.col("method") == method)
    base = latest.select("series_id", "snapshot_id", "version", "weights", "velocity",
                         "trained_through")
    joined = ex.join(base.select("series_id", F.col("trained_through").alias("_cut")),
                     "series_id", "left")
    new_rows = joined.where(F.col("_cut").isNull() | (F.col("ts") > F.col("_cut"))).drop("_cut")
    init = base.select("series_id", F.col("weights").alias("init_weights"),
                       F.col("velocity").alias("init_velocity"))
    st = affine_models(new_rows, kernel, parts, init)
    last = _last_ts(new_rows)
    st = st.join(last, "series_id").join(
        base.select("series_id", F.col("snapshot_id").alias("base_snapshot_id"),
                    F.col("version").alias("base_version")), "series_id", "left")
    return st


def series_warm_start_sgd(spark: SparkSession, base_dir: str,
                          parts: int | None = None) -> DataFrame:
    """Each series' SGD model continued from its latest usable snapshot on
    the clean samples after that snapshot (from zero when there is none)."""
    st = materialize(spark, _warm_start(spark, base_dir, "sgd", SGDKernel(SERIES_ALPHA["sgd"]),
                                        parts, "series_warm_start_sgd"),
                     "series_warm_start_sgd")
    _append_snapshots(spark, base_dir, st, "sgd", "series_warm_start_sgd")
    return explode_state(st.select("series_id", "n_rows", "base_snapshot_id", "weight"),
                         ["series_id"], ["weight"]).select(
        "series_id", "dim", "weight", F.col("n_rows").alias("n_new"), "base_snapshot_id")


def series_warm_start_momentum(spark: SparkSession, base_dir: str,
                               parts: int | None = None) -> DataFrame:
    """Each series' momentum model continued from its latest usable snapshot,
    weights and velocity, on the clean samples after it."""
    st = materialize(spark, _warm_start(spark, base_dir, "momentum",
                                        MomentumKernel(SERIES_ALPHA["momentum"], BETA),
                                        parts, "series_warm_start_momentum"),
                     "series_warm_start_momentum")
    _append_snapshots(spark, base_dir, st, "momentum", "series_warm_start_momentum")
    return explode_state(st.select("series_id", "n_rows", "weight", "velocity"), ["series_id"],
                         ["weight", "velocity"]).select(
        "series_id", "dim", "weight", "velocity", F.col("n_rows").alias("n_new"))


def compare_methods_by_series(spark: SparkSession, base_dir: str,
                              parts: int | None = None) -> DataFrame:
    """Per series: training MSE of the SGD, momentum and normalised models,
    and which one wins (lowest MSE, ties to the alphabetically first)."""
    ex = clean(spark, base_dir).persist()
    sgd = affine_models(ex, SGDKernel(SERIES_ALPHA["sgd"]), parts) \
        .select("series_id", F.lit("sgd").alias("method"), "weight")
    mom = affine_models(ex, MomentumKernel(SERIES_ALPHA["momentum"], BETA), parts) \
        .select("series_id", F.lit("momentum").alias("method"), "weight")
    nor = _normalized_states(ex).select("series_id", F.lit("normalized").alias("method"),
                                        "weight")
    models = sgd.unionByName(mom).unionByName(nor)
    finite = F.forall("weight", lambda v: F.abs(v) < F.lit(float("inf")))
    err = _dot(F.col("weight"), F.col("features")) - F.col("label")
    scored = (ex.select("series_id", "features", "label").join(models, "series_id")
              .groupBy("series_id", "method")
              .agg(F.avg(err * err).alias("mse"), F.first(finite).alias("ok")))
    scored = scored.select("series_id", "method",
                           F.when(F.col("ok"), F.col("mse")).alias("mse"))
    best = (scored.where(F.col("mse").isNotNull()).groupBy("series_id")
            .agg(F.min(F.struct("mse", "method")).alias("b"))
            .select("series_id", F.col("b.method").alias("best")))
    out = scored.join(best, "series_id", "left").select(
        "series_id", "method", "mse",
        F.coalesce(F.col("method") == F.col("best"), F.lit(False)).alias("is_best"))
    path = scratch_path(spark, "compare_methods_by_series")
    try:
        out.write.parquet(path)
    finally:
        ex.unpersist()
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the relational jobs, over views ``samples``,
# ``series`` and ``models``.

_TAGGED_SAMPLES = """
WITH t AS (
  SELECT s.*, r.n_features,
    CASE WHEN r.n_features IS NULL THEN 'unknown_series'
         WHEN s.features IS NULL THEN 'null_features'
         WHEN len(s.features) <> r.n_features THEN 'wrong_length'
         WHEN NOT list_bool_and(list_transform(s.features, lambda e: e IS NOT NULL AND isfinite(e)))
           THEN 'bad_feature'
         WHEN s.label IS NULL OR NOT isfinite(s.label) THEN 'bad_label'
    END AS reason
  FROM samples s LEFT JOIN series r ON r.series_id = s.series_id)
"""

SAMPLE_REJECTIONS_SQL = _TAGGED_SAMPLES + """
SELECT sample_id, any_value(series_id) AS series_id, any_value(reason) AS reason,
       count(*)::BIGINT AS n_copies
FROM t WHERE reason IS NOT NULL GROUP BY sample_id
"""

CLEAN_SAMPLES_SQL = _TAGGED_SAMPLES + """
SELECT sample_id, any_value(series_id) AS series_id, any_value(ts) AS ts,
       any_value(features) AS features, any_value(label) AS label,
       min(ingest_ts) AS first_ingest_ts
FROM t WHERE reason IS NULL GROUP BY sample_id
"""

_TAGGED_SNAPSHOTS = """
WITH t AS (
  SELECT m.*, lower(trim(m.method)) AS method_norm, r.n_features,
    CASE WHEN lower(trim(m.method)) NOT IN ('sgd', 'momentum', 'normalized') THEN 'unknown_method'
         WHEN r.n_features IS NULL THEN 'unknown_series'
         WHEN m.weights IS NULL OR len(m.weights) <> r.n_features
              OR NOT list_bool_and(list_transform(m.weights, lambda e: e IS NOT NULL AND isfinite(e)))
           THEN 'bad_weights'
         WHEN m.velocity IS NOT NULL AND (len(m.velocity) <> r.n_features
              OR NOT list_bool_and(list_transform(m.velocity, lambda e: e IS NOT NULL AND isfinite(e))))
           THEN 'bad_velocity'
    END AS reason
  FROM models m LEFT JOIN series r ON r.series_id = m.series_id)
"""

UNUSABLE_SNAPSHOTS_SQL = _TAGGED_SNAPSHOTS + """
SELECT snapshot_id, series_id, reason FROM t WHERE reason IS NOT NULL
"""

CURRENT_SNAPSHOTS_SQL = _TAGGED_SNAPSHOTS + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, method_norm
                               ORDER BY version DESC, saved_ts DESC, snapshot_id DESC) AS rk
  FROM t WHERE reason IS NULL)
SELECT series_id, method_norm AS method, snapshot_id, version, weights,
       CASE WHEN method_norm <> 'momentum' THEN NULL
            ELSE coalesce(velocity, list_transform(range(n_features), lambda i: 0.0)) END AS velocity,
       trained_through
FROM ranked WHERE rk = 1
"""


def _weights_by_series(exploded: DataFrame, method: str) -> DataFrame:
    """``(series_id, dim, weight)`` rows back to one weight array per series
    (at most ``n_features`` values each)."""
    return (exploded.groupBy("series_id")
            .agg(F.array_sort(F.collect_list(F.struct("dim", "weight"))).alias("_w"))
            .select("series_id", F.lit(method).alias("method"),
                    F.transform("_w", lambda c: c["weight"]).alias("weight")))


def series_holdout_by_method(spark: SparkSession, base_dir: str,
                             parts: int | None = None) -> DataFrame:
    """Out-of-sample comparison of the per-series trainers: each method is
    fitted on a series' clean samples before 2026-03-01 and scored on the
    later ones.  One row per (series with both kinds of rows, method in batch,
    sgd, momentum, normalized): training and hold-out counts, hold-out MSE
    (null for a non-finite model) and the method's rank within the series
    (1 = lowest MSE, ties by name)."""
    ship_package(spark)
    ex = clean(spark, base_dir).persist()
    split = F.timestamp_seconds(F.lit(FORECAST_SPLIT_EPOCH_SECONDS))
    train = ex.where(F.col("ts") < split)
    hold = ex.where(F.col("ts") >= split)
    sgd = affine_models(train, SGDKernel(SERIES_ALPHA["sgd"]), parts) \
        .select("series_id", F.lit("sgd").alias("method"), "weight")
    mom = affine_models(train, MomentumKernel(SERIES_ALPHA["momentum"], BETA), parts) \
        .select("series_id", F.lit("momentum").alias("method"), "weight")
    nor = _normalized_states(train).select("series_id", F.lit("normalized").alias("method"),
                                           "weight")
    bgd = _weights_by_series(_series_moments(train, widest_series(spark, base_dir)).mapInPandas(
        _per_series_fn(batch_solver()), PER_SERIES_SCHEMA), "batch")
    models = bgd.unionByName(sgd).unionByName(mom).unionByName(nor)
    counts = ex.groupBy("series_id").agg(
        F.sum(F.when(F.col("ts") < split, 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("ts") >= split, 1).otherwise(0)).cast("bigint").alias("n_holdout"))
    finite = F.forall("weight", lambda v: F.abs(v) < F.lit(float("inf")))
    err = _dot(F.col("weight"), F.col("features")) - F.col("label")
    scored = (hold.select("series_id", "features", "label").join(models, "series_id")
              .groupBy("series_id", "method")
              .agg(F.avg(err * err).alias("mse"), F.first(finite).alias("ok"))
              .select("series_id", "method", F.when(F.col("ok"), F.col("mse")).alias("mse")))
    rank = F.row_number().over(Window.partitionBy("series_id")
                               .orderBy(F.col("mse").asc_nulls_last(), "method"))
    out = (scored.join(counts, "series_id")
           .select("series_id", "method", "n_train", "n_holdout", "mse",
                   rank.cast("int").alias("rank")))
    path = scratch_path(spark, "series_holdout_by_method")
    try:
        out.write.parquet(path)
    finally:
        ex.unpersist()
    return spark.read.parquet(path)

SCORES_UNDER_CURRENT_MODELS_SQL = _TAGGED_SAMPLES.rstrip() + """
, m AS (
  SELECT mm.*, lower(trim(mm.method)) AS method_norm, r.n_features AS nf,
    CASE WHEN lower(trim(mm.method)) NOT IN ('sgd', 'momentum', 'normalized') THEN 'x'
         WHEN r.n_features IS NULL THEN 'x'
         WHEN mm.weights IS NULL OR len(mm.weights) <> r.n_features
              OR NOT list_bool_and(list_transform(mm.weights, lambda e: e IS NOT NULL AND isfinite(e)))
           THEN 'x'
         WHEN mm.velocity IS NOT NULL AND (len(mm.velocity) <> r.n_features
              OR NOT list_bool_and(list_transform(mm.velocity, lambda e: e IS NOT NULL AND isfinite(e))))
           THEN 'x'
    END AS bad
  FROM models mm LEFT JOIN series r ON r.series_id = mm.series_id),
latest AS (
  SELECT series_id, method_norm AS method, snapshot_id, weights, trained_through FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, method_norm
                                 ORDER BY version DESC, saved_ts DESC, snapshot_id DESC) AS rk
    FROM m WHERE bad IS NULL) WHERE rk = 1),
c AS (
  SELECT sample_id, any_value(series_id) AS series_id, any_value(ts) AS ts,
         any_value(features) AS features, any_value(label) AS label
  FROM t WHERE reason IS NULL GROUP BY sample_id),
p AS (
  SELECT c.sample_id, l.method, l.snapshot_id, c.ts, l.trained_through, c.series_id, c.label,
         0.0 + list_reduce(list_transform(range(len(c.features)),
                                          lambda i: l.weights[i + 1] * c.features[i + 1]),
                           lambda a, b: a + b) AS prediction
  FROM c JOIN latest l ON l.series_id = c.series_id)
"""

SAMPLE_SCORES_SQL = SCORES_UNDER_CURRENT_MODELS_SQL + """
SELECT sample_id, method, snapshot_id, prediction, prediction - label AS residual FROM p
"""

HOLDOUT_SCORES_SQL = SCORES_UNDER_CURRENT_MODELS_SQL + """
SELECT l.series_id, l.method, count(p.sample_id)::BIGINT AS n_holdout,
       avg((p.prediction - p.label) * (p.prediction - p.label)) AS mse
FROM latest l LEFT JOIN p ON p.series_id = l.series_id AND p.method = l.method
                          AND p.ts > p.trained_through
GROUP BY l.series_id, l.method
"""
