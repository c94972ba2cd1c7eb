"""Jobs over the 64-dimensional embeddings table: vector column functions,
blocking operators and the row-wise whole-table trainers.

Examples: embeddings with exactly 64 finite elements and a label; x = the
embedding as doubles, y = the label.  Blocks: ``ord = h('42:' || vec_id)``,
``block_id = ord mod 10``; rows visited by ``(block_id, ord, vec_id)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions import vectors as V
from stepwise.operators import blocks as B
from stepwise.operators.sparse import sparse_path
from stepwise.operators.trainers import (collect_moments, fit_batch, fit_minibatch, fit_minibatch_resampled,
                                         fit_momentum as train_momentum,
                                         fit_normalized_averaged, fit_sgd as train_sgd,
                                         mse_of_models, trace_frame, weights_frame)
from stepwise.plans.common import write_table
from stepwise.sources.examples import EMBEDDING_DIM, read_embeddings_examples
from stepwise.sources.tables import read_table

D = EMBEDDING_DIM
SEED = 42
N_BLOCKS = 10
# the literal vector u with u_i = (i + 1) / 100, i = 0..63
U = [(i + 1) / 100.0 for i in range(D)]


def examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_embeddings_examples(spark, base_dir)


def blocked(spark: SparkSession, base_dir: str, n_blocks: int = N_BLOCKS) -> DataFrame:
    """Valid embeddings with hash blocks, ``vec_id`` renamed ``row_id``."""
    ex = examples(spark, base_dir).withColumnRenamed("vec_id", "row_id")
    return B.assign_blocks(ex, "row_id", SEED, n_blocks)


def assign_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block id and visit order of every embeddings row (valid or not)."""
    raw = read_table(spark, base_dir, "embeddings").select("vec_id")
    return B.assign_blocks(raw, "vec_id", SEED, N_BLOCKS).select("vec_id", "block_id", "ord")


def pack_block_pages(spark: SparkSession, base_dir: str, page_bits: int = 8) -> DataFrame:
    """Each block's valid rows in visit order, packed into one record per page."""
    return B.pack_block_pages(blocked(spark, base_dir), page_bits=page_bits)


def select_block(spark: SparkSession, base_dir: str, block_id: int = 3) -> DataFrame:
    """The valid rows of block 3."""
    ex = B.assign_blocks(examples(spark, base_dir), "vec_id", SEED, N_BLOCKS)
    return B.select_block(ex, block_id).select("vec_id", "features", "label")


def resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poisson(30) multiplicity of every valid row for seed 42, epoch 1."""
    return B.resample(examples(spark, base_dir), "vec_id", 30.0, SEED, 1).select(
        "vec_id", "multiplicity")


def vec_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return examples(spark, base_dir).select("vec_id", V.vec_scale(F.col("features"), 10.0)
                                            .alias("result"))


def vec_dot(spark: SparkSession, base_dir: str) -> DataFrame:
    return examples(spark, base_dir).select(
        "vec_id", V.vec_dot(F.col("features"), U).alias("dot"),
        V.sq_norm(F.col("features")).alias("sq_norm"))


def vec_add(spark: SparkSession, base_dir: str) -> DataFrame:
    return examples(spark, base_dir).select("vec_id", V.vec_add(F.col("features"), U)
                                            .alias("result"))


def vec_sub(spark: SparkSession, base_dir: str) -> DataFrame:
    return examples(spark, base_dir).select("vec_id", V.vec_sub(F.col("features"), U)
                                            .alias("result"))


def row_gradient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual and gradient of every valid row at w = u."""
    with_r = examples(spark, base_dir).select(
        "vec_id", "features", V.residual(F.col("features"), F.col("label"), U).alias("residual"))
    return with_r.select("vec_id", "residual",
                         V.gradient_from_residual(F.col("features"), F.col("residual"))
                         .alias("gradient"))


def normalized_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed-length normalised step of every valid row at w = u."""
    g = row_gradient(spark, base_dir)
    return g.select("vec_id", V.normalized_step(F.col("gradient"), 0.01).alias("step"))


def fit_sgd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-wise SGD, step 0.01, three epochs over the hash blocks."""
    fit = train_sgd(blocked(spark, base_dir), D, 0.01, 3, N_BLOCKS)
    return weights_frame(spark, fit.weights)


def fit_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-wise momentum, step 0.001, beta 0.9, three epochs."""
    fit = train_momentum(blocked(spark, base_dir), D, 0.001, 0.9, 3, N_BLOCKS)
    return weights_frame(spark, fit.weights, fit.velocity)


def fit_normalized(spark: SparkSession, base_dir: str, n_blocks: int = N_BLOCKS) -> DataFrame:
    """Normalised step 0.001 with blocks trained side by side and averaged.

    Each block is one task, so ``n_blocks`` should grow with the table."""
    fit = fit_normalized_averaged(blocked(spark, base_dir, n_blocks), D, 0.001, 3, n_blocks)
    return weights_frame(spark, fit.weights)


def fit_minibatch_resampled_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update per block visit on a fresh Poisson(30) resample, step 0.01."""
    fit = fit_minibatch_resampled(blocked(spark, base_dir), D, 0.01, 3, N_BLOCKS,
                                  rate=30.0, seed=SEED)
    return weights_frame(spark, fit.weights)


def weight_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights after every block of the SGD run, as a table."""
    fit = train_sgd(blocked(spark, base_dir), D, 0.01, 3, N_BLOCKS)
    trace = trace_frame(spark, fit)
    write_table(spark, trace, "weight_trace")
    return trace


def model_weights(model: DataFrame, d: int):
    """A ``(dim, weight)`` model table as a dense vector; a missing dim is
    an error."""
    rows = model.select("dim", "weight").collect()
    got = {int(r["dim"]): float(r["weight"]) for r in rows}
    missing = [i for i in range(d) if i not in got]
    if missing:
        raise ValueError(f"model table lacks dims {missing[:5]}")
    return [got[i] for i in range(d)]


def warm_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """One SGD epoch, saved as a model table, then two more epochs started
    from that table; equals three epochs in one run."""
    ex = blocked(spark, base_dir)
    first = train_sgd(ex, D, 0.01, 1, N_BLOCKS)
    path = write_table(spark, weights_frame(spark, first.weights), "warm_start_epoch1")
    model = spark.read.parquet(path)
    second = train_sgd(ex, D, 0.01, 2, N_BLOCKS, init=model_weights(model, D), first_epoch=2)
    return weights_frame(spark, second.weights)


def compare_optimizers(spark: SparkSession, base_dir: str, n_blocks: int = N_BLOCKS) -> DataFrame:
    """All five methods from zero on one table; training MSE of each.

    Normalised steps train each block in one task, so ``n_blocks`` should grow with
    the table."""
    ex = blocked(spark, base_dir, n_blocks).persist()
    try:
        fits = {
            "batch": fit_batch(ex, D, 0.1, 10),
            "sgd": train_sgd(ex, D, 0.01, 3, n_blocks),
            "minibatch": fit_minibatch(ex, D, 0.1, 3, n_blocks),
            "momentum": train_momentum(ex, D, 0.001, 0.9, 3, n_blocks),
            "normalized": fit_normalized_averaged(ex, D, 0.001, 3, n_blocks),
        }
        mse = mse_of_models(ex, {k: f.weights for k, f in fits.items()})
    finally:
        ex.unpersist()
    models = [(k, i, float(v)) for k, f in fits.items() for i, v in enumerate(f.weights.tolist())]
    write_table(spark, spark.createDataFrame(models, "method string, dim int, weight double"),
                "compare_optimizers_models")
    return spark.createDataFrame([(k, mse[k]) for k in fits], "method string, mse double")


# Reference SQL (DuckDB) for the column-function jobs, over a view ``embeddings``.

_VALID_EMBEDDINGS = """
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS x, label::DOUBLE AS y,
         list_transform(range(64), lambda i: (i + 1) / 100) AS u
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL
    AND list_bool_and(list_transform(embedding, lambda e: e IS NOT NULL AND isfinite(e))))
"""

HASH_BLOCKS_OF_EMBEDDINGS_SQL = """
SELECT vec_id,
       (('0x' || substr(md5('42:' || vec_id), 1, 8))::BIGINT % 10)::INTEGER AS block_id,
       ('0x' || substr(md5('42:' || vec_id), 1, 8))::BIGINT AS ord
FROM embeddings
"""

BLOCK_THREE_ROWS_SQL = _VALID_EMBEDDINGS + """
SELECT vec_id, x AS features, y AS label FROM v
WHERE ('0x' || substr(md5('42:' || vec_id), 1, 8))::BIGINT % 10 = 3
"""

SCALED_BY_TEN_SQL = _VALID_EMBEDDINGS + """
SELECT vec_id, list_transform(x, lambda e: e * 10) AS result FROM v
"""

DOT_AND_SQUARED_NORM_SQL = _VALID_EMBEDDINGS + """
SELECT vec_id,
       0.0 + list_reduce(list_transform(range(64), lambda i: x[i + 1] * u[i + 1]), lambda a, b: a + b) AS dot,
       list_reduce(list_transform(x, lambda e: e * e), lambda a, b: a + b) AS sq_norm
FROM v
"""

PLUS_LITERAL_SQL = _VALID_EMBEDDINGS + """
SELECT vec_id, list_transform(range(64), lambda i: x[i + 1] + u[i + 1]) AS result FROM v
"""

MINUS_LITERAL_SQL = _VALID_EMBEDDINGS + """
SELECT vec_id, list_transform(range(64), lambda i: x[i + 1] - u[i + 1]) AS result FROM v
"""

GRADIENT_AT_LITERAL_SQL = _VALID_EMBEDDINGS + """
, r AS (SELECT vec_id, x,
        0.0 + list_reduce(list_transform(range(64), lambda i: x[i + 1] * u[i + 1]), lambda a, b: a + b)
        - y AS residual FROM v)
SELECT vec_id, residual, list_transform(x, lambda e: e * (2 * residual)) AS gradient FROM r
"""

NORMALIZED_STEP_AT_LITERAL_SQL = _VALID_EMBEDDINGS + """
, r AS (SELECT vec_id, x,
        0.0 + list_reduce(list_transform(range(64), lambda i: x[i + 1] * u[i + 1]), lambda a, b: a + b)
        - y AS residual FROM v),
g AS (SELECT vec_id, list_transform(x, lambda e: e * (2 * residual)) AS g FROM r)
SELECT vec_id,
       list_transform(g, lambda e: e * 0.01 / sqrt(list_reduce(list_transform(g, lambda c: c * c),
                                                          lambda a, b: a + b) + 1e-8)) AS step
FROM g
"""

PACKED_PAGES_SQL = _VALID_EMBEDDINGS + """
, b AS (SELECT ('0x' || substr(md5('42:' || vec_id), 1, 8))::BIGINT AS ord, vec_id, x, y FROM v)
SELECT (ord % 10)::INTEGER AS block_id, (ord >> 24)::INTEGER AS page,
       list({'ord': ord, 'row_id': vec_id, 'features': x, 'label': y} ORDER BY ord, vec_id) AS rows
FROM b GROUP BY ord % 10, ord >> 24
"""

# Poisson(30) CDF built term by term (pmf_k = pmf_{k-1} * 30 / k), then the
# multiplicity of a row is the number of CDF entries at or below its draw u
POISSON_MULTIPLICITIES_SQL = _VALID_EMBEDDINGS + """
, cdf AS (
  WITH RECURSIVE c(k, pmf, cum) AS (
    SELECT 0, exp(-30.0), exp(-30.0)
    UNION ALL
    SELECT k + 1, pmf * 30.0 / (k + 1), cum + pmf * 30.0 / (k + 1) FROM c WHERE k < 200)
  SELECT cum FROM c),
u AS (SELECT vec_id,
             (('0x' || substr(md5('42:1:' || vec_id), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u
      FROM v)
SELECT vec_id, (SELECT count(*) FROM cdf WHERE cum <= u.u)::INTEGER AS multiplicity FROM u
"""


def embeddings_sparse_path(spark: SparkSession, base_dir: str, steps: int = 7) -> DataFrame:
    """Which few dimensions predict the label: models with ever more non-zero
    weights, as the penalty on their sizes is halved ``steps`` times from the least
    one that leaves none.  One pass adds up the products of all dimensions; the
    models follow from these sums."""
    nothing = 0.0, np.zeros((D, D)), np.zeros(D), 0.0
    sums = collect_moments(examples(spark, base_dir), D).get((), nothing)
    model = spark.createDataFrame(list(sparse_path(*sums, steps)), "step int, dim int, penalty double, weight double, mse double")
    write_table(spark, model, "embeddings_sparse_path")
    return model
