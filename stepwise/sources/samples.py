"""The per-series sample feed: validation against ``series``, redelivery
removal and quarantine.

Copies of a ``sample_id`` carry one payload, so validity is decided per stored
row (after a join with the series table) and only valid rows are shuffled to
de-duplicate.  ``first_ingest_ts`` is the earliest arrival of the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import all_finite, is_finite
from stepwise.sources.tables import read_table

REASONS = ("unknown_series", "null_features", "wrong_length", "bad_feature", "bad_label")
CLEAN_COLUMNS = ("sample_id", "series_id", "ts", "features", "label", "first_ingest_ts")


def read_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "samples")


def read_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series")


def series_dims(series: DataFrame) -> DataFrame:
    """``(series_id, n_features)``, one row per series."""
    return series.select("series_id", "n_features").where(F.col("series_id").isNotNull())


def sample_reason(n_features: F.Column | None = None) -> F.Column:
    """First validation rule a sample row breaks, or null when it is clean.
    Expects the row joined (left) to its series' ``n_features``."""
    if n_features is None:
        n_features = F.col("n_features")
    return (F.when(n_features.isNull(), F.lit("unknown_series"))
            .when(F.col("features").isNull(), F.lit("null_features"))
            .when(F.size("features") != n_features, F.lit("wrong_length"))
            .when(~all_finite(F.col("features")), F.lit("bad_feature"))
            .when(~is_finite(F.col("label")), F.lit("bad_label")))


def with_reason(samples: DataFrame, series: DataFrame) -> DataFrame:
    joined = samples.join(series_dims(series), "series_id", "left")
    return joined.withColumn("reason", sample_reason())


def clean_samples(samples: DataFrame, series: DataFrame, keep_dims: bool = False) -> DataFrame:
    """One row per clean sample_id:
    ``(sample_id, series_id, ts, features, label, first_ingest_ts)``,
    plus ``n_features`` when ``keep_dims``."""
    tagged = with_reason(samples, series).where(F.col("reason").isNull())
    aggs = [F.min("ingest_ts").alias("first_ingest_ts"),
            F.first("series_id").alias("series_id"), F.first("ts").alias("ts"),
            F.first("features").alias("features"), F.first("label").alias("label")]
    if keep_dims:
        aggs.append(F.first("n_features").alias("n_features"))
    out = tagged.groupBy("sample_id").agg(*aggs)
    cols = list(CLEAN_COLUMNS) + (["n_features"] if keep_dims else [])
    return out.select(*cols)


def samples_quarantine(samples: DataFrame, series: DataFrame) -> DataFrame:
    """One row per sample_id that is not clean, with the first rule it breaks
    and the number of stored copies."""
    tagged = with_reason(samples, series).where(F.col("reason").isNotNull())
    return (tagged.groupBy("sample_id")
            .agg(F.first("series_id").alias("series_id"), F.first("reason").alias("reason"),
                 F.count(F.lit(1)).alias("n_copies")))


def read_clean_samples(spark: SparkSession, base_dir: str, keep_dims: bool = False) -> DataFrame:
    return clean_samples(read_samples(spark, base_dir), read_series(spark, base_dir), keep_dims)
