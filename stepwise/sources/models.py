"""Saved model snapshots: usability checks, quarantine and the current
snapshot per (series, method) for warm starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import all_finite
from stepwise.sources.samples import series_dims
from stepwise.sources.tables import read_table

ROW_METHODS = ("sgd", "momentum", "normalized")


def read_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "models")


def normalized_method(c: F.Column | None = None) -> F.Column:
    """Method name trimmed and lower-cased."""
    return F.lower(F.trim(F.col("method") if c is None else c))


def snapshot_reason() -> F.Column:
    """First reason a snapshot (joined to its series' n_features) is unusable."""
    n = F.col("n_features")
    return (F.when(~normalized_method().isin(*ROW_METHODS), F.lit("unknown_method"))
            .when(n.isNull(), F.lit("unknown_series"))
            .when(F.col("weights").isNull() | (F.size("weights") != n)
                  | ~all_finite(F.col("weights")), F.lit("bad_weights"))
            .when(F.col("velocity").isNotNull()
                  & ((F.size("velocity") != n) | ~all_finite(F.col("velocity"))),
                  F.lit("bad_velocity")))


def with_snapshot_reason(models: DataFrame, series: DataFrame) -> DataFrame:
    joined = models.join(series_dims(series), "series_id", "left")
    return joined.withColumn("reason", snapshot_reason())


def models_quarantine(models: DataFrame, series: DataFrame) -> DataFrame:
    """Unusable snapshots with the first reason each fails."""
    return (with_snapshot_reason(models, series).where(F.col("reason").isNotNull())
            .select("snapshot_id", "series_id", "reason"))


def latest_model_snapshots(models: DataFrame, series: DataFrame) -> DataFrame:
    """Per (series_id, method) the usable snapshot with the highest version,
    then latest saved_ts, then highest snapshot_id.

    A max over a struct keyed by (version, saved_ts, snapshot_id) is an
    ordinary aggregate with a map-side partial step, so many snapshots of one
    series never meet in a single task.  Momentum snapshots without a velocity
    get zeros; other methods carry none."""
    usable = (with_snapshot_reason(models, series).where(F.col("reason").isNull())
              .withColumn("method", normalized_method()))
    best = usable.groupBy("series_id", "method").agg(
        F.max(F.struct("version", "saved_ts", "snapshot_id", "weights", "velocity",
                       "trained_through", "n_features")).alias("b"))
    vel = F.when(F.col("method") != F.lit("momentum"), F.lit(None).cast("array<double>")) \
        .otherwise(F.coalesce(F.col("b.velocity"),
                              F.array_repeat(F.lit(0.0), F.col("b.n_features"))))
    return best.select(
        "series_id", "method",
        F.col("b.snapshot_id").alias("snapshot_id"), F.col("b.version").alias("version"),
        F.col("b.weights").alias("weights"), vel.alias("velocity"),
        F.col("b.trained_through").alias("trained_through"))
