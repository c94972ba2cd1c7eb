"""Flat ``(row_id, x1, x2, y)`` points: validation, de-duplication, quarantine
and the canonical example table.

A repeated ``row_id`` is an exact copy, so validity is decided per stored row
and de-duplication can run after the filter, shuffling only valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.hashing import block_of, seeded_hash
from stepwise.functions.vectors import is_finite
from stepwise.sources.tables import read_table

VALUE_COLS = ("x1", "x2", "y")


def _any_null() -> F.Column:
    return F.col("x1").isNull() | F.col("x2").isNull() | F.col("y").isNull()


def _all_finite() -> F.Column:
    return is_finite(F.col("x1")) & is_finite(F.col("x2")) & is_finite(F.col("y"))


def value_status() -> F.Column:
    """'null_value', 'non_finite' or 'valid' for one stored row."""
    return (F.when(_any_null(), F.lit("null_value"))
            .when(~_all_finite(), F.lit("non_finite"))
            .otherwise(F.lit("valid")))


def read_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "points")


def valid_points(points: DataFrame) -> DataFrame:
    """One row per valid row_id: ``(row_id, x1, x2, y)``."""
    return (points.where(_all_finite() & F.col("row_id").isNotNull())
            .dropDuplicates(["row_id"]))


def points_quarantine(points: DataFrame) -> DataFrame:
    """One row per invalid row_id with its reason and number of stored copies."""
    return (points.where(~_all_finite())
            .groupBy("row_id")
            .agg(F.first(value_status()).alias("reason"), F.count(F.lit(1)).alias("n_copies")))


STATUSES = ("repeated", "null_value", "non_finite", "valid")


def points_quality_report(points: DataFrame) -> DataFrame:
    """Rows by status, first match wins: repeated (second or later copy),
    null_value, non_finite, valid.  All four statuses are always present."""
    spark = points.sparkSession
    per_id = (points.groupBy("row_id")
              .agg(F.count(F.lit(1)).alias("c"), F.first(value_status()).alias("status")))
    counted = per_id.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
    repeated = per_id.agg(F.sum(F.col("c") - F.lit(1)).alias("n_rows")).select(
        F.lit("repeated").alias("status"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    all_status = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    rest = all_status.where(F.col("status") != "repeated").join(counted, "status", "left").select(
        "status", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    return repeated.unionByName(rest)


def with_hash_blocks(df: DataFrame, id_col: str, seed=42, n_blocks=10) -> DataFrame:
    """Adds ``ord = h(seed:id)`` and ``block_id = ord mod n_blocks``."""
    ord_col = seeded_hash(seed, F.col(id_col))
    return df.withColumn("ord", ord_col).withColumn("block_id", block_of(F.col("ord"), n_blocks))


def points_examples(points: DataFrame, seed=42, n_blocks=10) -> DataFrame:
    """The canonical example table: one row per valid row_id with
    ``features = (x1, x2)``, ``label = y`` and its hash block and order."""
    v = valid_points(points)
    ex = v.select("row_id", F.array("x1", "x2").alias("features"), F.col("y").alias("label"))
    return with_hash_blocks(ex, "row_id", seed, n_blocks).select(
        "row_id", "features", "label", "block_id", "ord")
