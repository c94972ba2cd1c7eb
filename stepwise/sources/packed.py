"""Shipped mini-batch records ``(block_id, series_id, sent_ts, rows)``:
redelivery removal, unpacking, validity and the per-block audit.

A repeated ``block_id`` is an exact copy, so one aggregate per id both removes
copies and counts them.  Inner rows are checked with array functions, without
exploding, when only counts are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import is_finite
from stepwise.sources.samples import series_dims
from stepwise.sources.tables import read_table


def read_packed_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "packed_blocks")


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block_id with its payload and ``n_copies``."""
    return blocks.groupBy("block_id").agg(
        F.first("series_id").alias("series_id"), F.first("sent_ts").alias("sent_ts"),
        F.first("rows").alias("rows"), F.count(F.lit(1)).alias("n_copies"))


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """One row per inner row of each distinct block, exactly as stored, with
    its 0-based position; blocks with null or empty rows give nothing."""
    d = blocks.dropDuplicates(["block_id"])
    exploded = d.select("block_id", "series_id", "sent_ts",
                        F.posexplode("rows").alias("pos", "r"))
    return exploded.select(
        F.col("r.row_id").alias("row_id"), "block_id", "series_id", "sent_ts",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.features").alias("features"), F.col("r.label").alias("label"))


def inner_row_valid(r: F.Column, n_features: F.Column) -> F.Column:
    feats = r["features"]
    return (n_features.isNotNull() & feats.isNotNull() & (F.size(feats) == n_features)
            & F.coalesce(F.forall(feats, lambda v: is_finite(v)), F.lit(False))
            & is_finite(r["label"]))


def packed_blocks_audit(blocks: DataFrame, series: DataFrame) -> DataFrame:
    """Per distinct block: copies, inner rows, valid inner rows and a status
    (null_rows, empty, unknown_series or ok, first match wins)."""
    d = distinct_blocks(blocks).join(series_dims(series), "series_id", "left")
    n_rows = F.when(F.col("rows").isNull(), F.lit(0)).otherwise(F.size("rows"))
    n_valid = F.when(F.col("rows").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("rows", lambda r: inner_row_valid(r, F.col("n_features")))))
    status = (F.when(F.col("rows").isNull(), F.lit("null_rows"))
              .when(F.size("rows") == 0, F.lit("empty"))
              .when(F.col("n_features").isNull(), F.lit("unknown_series"))
              .otherwise(F.lit("ok")))
    return d.select("block_id", "series_id", F.col("n_copies").cast("bigint").alias("n_copies"),
                    n_rows.cast("bigint").alias("n_rows"), n_valid.cast("bigint").alias("n_valid"),
                    status.alias("status"))


def packed_examples(blocks: DataFrame, series: DataFrame) -> DataFrame:
    """Valid inner rows of distinct blocks as examples, with the per-series
    visit order ``(sent_ts, block_id, pos)`` and ``n_features``."""
    u = unpack_blocks(blocks).join(series_dims(series), "series_id", "inner")
    valid = (F.col("features").isNotNull() & (F.size("features") == F.col("n_features"))
             & F.coalesce(F.forall("features", lambda v: is_finite(v)), F.lit(False))
             & is_finite(F.col("label")))
    return u.where(valid).select("series_id", "sent_ts", "block_id", "pos", "row_id",
                                 "features", "label", "n_features")
