"""Jobs over shipped mini-batch records ``(block_id, series_id, sent_ts, rows)``.

Distinct blocks by ``block_id``; an inner row is valid when its block's
series exists, ``features`` has exactly ``n_features`` finite elements and the
label is finite.  Per series, blocks are taken by ``(sent_ts, block_id)`` and
rows by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.folds import affine_fold, apply_maps, explode_state
from stepwise.operators.kernels import BlockMapKernel, SGDKernel
from stepwise.sources import packed as PK
from stepwise.sources.samples import read_series

ORDER = ["sent_ts", "block_id", "pos"]
SGD_ALPHA = 0.01
MINIBATCH_ALPHA = 0.1


def _blocks(spark, base_dir):
    return PK.read_packed_blocks(spark, base_dir)


def packed_blocks_unpack(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per inner row of each distinct block, as stored."""
    return PK.unpack_blocks(_blocks(spark, base_dir))


def packed_blocks_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies, inner rows, valid rows and status of every distinct block."""
    return PK.packed_blocks_audit(_blocks(spark, base_dir), read_series(spark, base_dir))


def packed_sgd_states(examples: DataFrame, parts=None,
                      init: DataFrame | None = None) -> DataFrame:
    """Per-series SGD state after the valid rows of ``examples`` (from
    :func:`stepwise.sources.packed.packed_examples`), in send order."""
    kernel = SGDKernel(SGD_ALPHA)
    maps = affine_fold(examples, ["series_id"], ORDER, kernel, parts=parts)
    return apply_maps(maps, ["series_id"], kernel, init)


def packed_blocks_sgd(spark: SparkSession, base_dir: str,
                      parts: int | None = None) -> DataFrame:
    """One SGD model per series over its shipped blocks in send order."""
    ex = PK.packed_examples(_blocks(spark, base_dir), read_series(spark, base_dir))
    st = packed_sgd_states(ex, parts)
    return explode_state(st.select("series_id", "n_rows", "weight"), ["series_id"], ["weight"]) \
        .select("series_id", "dim", "weight", "n_rows")


def block_update_maps(examples: DataFrame, alpha: float) -> DataFrame:
    """The affine map of one mean-gradient update per (series, block):
    ``w <- (I - 2a/n Sxx) w + 2a/n Sxy`` from the block's moments, as a flat
    ``(d+1) x (d+1)`` array in ``features``.  Blocks without valid rows have
    no map, so they change nothing."""
    d = examples.agg(F.max("n_features")).first()[0] or 1
    from stepwise.operators.moments import moments
    mom = moments(examples, ["series_id", "block_id", "sent_ts"], int(d))
    dims = examples.groupBy("series_id").agg(F.first("n_features").alias("nf"))
    mom = mom.join(dims, "series_id")
    dmax = int(d)

    D = F.col("nf") + F.lit(1)
    idx = F.sequence(F.lit(0), D * D - F.lit(1))
    scale = F.lit(2.0 * alpha) / F.col("n")

    def entry(k):
        i = (k / D).cast("int")
        j = k % D
        nf = F.col("nf")
        eye = F.when(i == j, F.lit(1.0)).otherwise(F.lit(0.0))
        sxx = F.col("xtx")[i * F.lit(dmax) + j]
        sxy = F.col("xty")[i]
        return (F.when(i == nf, eye)
                .when(j == nf, scale * sxy)
                .otherwise(eye - scale * sxx))

    maps = mom.select("series_id", "block_id", "sent_ts", F.transform(idx, entry).alias("features"),
                      F.lit(0.0).alias("label"), "n")
    return maps


def packed_blocks_minibatch(spark: SparkSession, base_dir: str,
                            parts: int | None = None) -> DataFrame:
    """One mean-gradient step of 0.1 per shipped block, per series, in send
    order.  Each block's update is an affine map built from its moments; the
    maps of a series are composed in order (chunked for a hot series)."""
    ex = PK.packed_examples(_blocks(spark, base_dir), read_series(spark, base_dir))
    maps = block_update_maps(ex, MINIBATCH_ALPHA)
    kernel = BlockMapKernel()
    composed = affine_fold(maps, ["series_id"], ["sent_ts", "block_id"], kernel, parts=parts)
    st = apply_maps(composed, ["series_id"], kernel)
    return explode_state(st.select("series_id", F.col("n_rows").alias("n_updates"), "weight"),
                         ["series_id"], ["weight"]).select("series_id", "dim", "weight",
                                                           "n_updates")


# Reference SQL (DuckDB) for the relational jobs, over views ``packed_blocks``
# and ``series``.

UNPACKED_INNER_ROWS_SQL = """
WITH d AS (SELECT DISTINCT ON (block_id) * FROM packed_blocks),
u AS (SELECT block_id, series_id, sent_ts, unnest(rows) AS r,
             unnest(range(len(rows))) AS pos FROM d WHERE rows IS NOT NULL)
SELECT r.row_id AS row_id, block_id, series_id, sent_ts, pos::INTEGER AS pos,
       r.features AS features, r.label AS label FROM u
"""

BLOCK_AUDIT_SQL = """
WITH c AS (SELECT block_id, count(*)::BIGINT AS n_copies FROM packed_blocks GROUP BY block_id),
d AS (SELECT DISTINCT ON (block_id) * FROM packed_blocks),
j AS (SELECT d.*, s.n_features, c.n_copies FROM d JOIN c USING (block_id)
      LEFT JOIN series s ON s.series_id = d.series_id)
SELECT block_id, series_id, n_copies,
       coalesce(len(rows), 0)::BIGINT AS n_rows,
       CASE WHEN rows IS NULL OR n_features IS NULL THEN 0
            ELSE len(list_filter(rows, lambda r: r.features IS NOT NULL
                   AND len(r.features) = n_features
                   AND list_bool_and(list_transform(r.features, lambda e: e IS NOT NULL AND isfinite(e)))
                   AND r.label IS NOT NULL AND isfinite(r.label))) END::BIGINT AS n_valid,
       CASE WHEN rows IS NULL THEN 'null_rows' WHEN len(rows) = 0 THEN 'empty'
            WHEN n_features IS NULL THEN 'unknown_series' ELSE 'ok' END AS status
FROM j
"""
