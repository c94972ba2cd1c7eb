"""Jobs over order lines: the order-free operators (moments, block counts,
gradient aggregates) and the batch and block mini-batch trainers.

Examples: x = (1, l_quantity/50, l_discount*10, l_tax*10), y =
l_extendedprice/1e5, rows with a null or non-finite value dropped, repeated
rows each counted.  Blocks are hashed from ``l_orderkey`` (seed 42, 10
blocks), so all lines of an order share a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepwise.operators.blocks import assign_blocks, block_counts as count_blocks
from stepwise.operators.moments import block_gradient_sums, block_steps, mean_gradient as mean_grad
from stepwise.operators.trainers import fit_batch, fit_minibatch, trace_frame, weights_frame
from stepwise.plans.common import write_table
from stepwise.sources.examples import read_lineitem_examples

D = 4
ALPHA = 0.1
SEED = 42
N_BLOCKS = 10
ZERO = [0.0] * D


def blocked_lineitem(spark: SparkSession, base_dir: str) -> DataFrame:
    ex = read_lineitem_examples(spark, base_dir)
    return assign_blocks(ex, "l_orderkey", SEED, N_BLOCKS)


def to_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid order lines as ``(l_orderkey, l_linenumber, features, label)``."""
    return read_lineitem_examples(spark, base_dir)


def block_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows per hash block, all ten blocks listed."""
    return count_blocks(blocked_lineitem(spark, base_dir), N_BLOCKS)


def block_gradient_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of row gradients at w = 0 per (block, dim)."""
    return block_gradient_sums(blocked_lineitem(spark, base_dir), ZERO).select(
        "block_id", "dim", "grad_sum")


def mean_gradient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch mean gradient at w = 0 per dim, with the row count."""
    return mean_grad(read_lineitem_examples(spark, base_dir), ZERO)


def minibatch_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One step from w0 = 0 per block on that block's mean gradient."""
    return block_steps(blocked_lineitem(spark, base_dir), ZERO, ALPHA).select(
        "block_id", "dim", "weight")


def sampled_mean_gradient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean gradient at w = 0 within any stated error: one aggregation reads
    every row once, which a sample of a counted table would do as well."""
    return mean_grad(read_lineitem_examples(spark, base_dir, keep=()), ZERO).select("dim", "value")


def fit_batch_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten full-batch steps from zero with step 0.1; one moments pass."""
    ex = read_lineitem_examples(spark, base_dir, keep=())
    fit = fit_batch(ex, D, ALPHA, 10)
    write_table(spark, trace_frame(spark, fit, with_block=False), "fit_batch_gd_trace")
    return weights_frame(spark, fit.weights)


def fit_batch_gd_carry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch descent under the original notebook rules: the gradient
    accumulator is never reset and means use a 32-bit reciprocal of n."""
    ex = read_lineitem_examples(spark, base_dir, keep=())
    fit = fit_batch(ex, D, ALPHA, 10, carry_gradient=True, float32_scale=True)
    return weights_frame(spark, fit.weights)


def fit_minibatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mean-gradient update per hash block, blocks 0..9, three epochs."""
    fit = fit_minibatch(blocked_lineitem(spark, base_dir), D, ALPHA, 3, N_BLOCKS)
    write_table(spark, trace_frame(spark, fit), "fit_minibatch_trace")
    return weights_frame(spark, fit.weights)


# Reference SQL (DuckDB) for the relational jobs above, over a view ``lineitem``.

VALID_ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber,
       [1.0, l_quantity / 50, l_discount * 10, l_tax * 10] AS features,
       l_extendedprice / 1e5 AS label
FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_discount) AND isfinite(l_tax)
  AND isfinite(l_extendedprice)
"""

_BLOCKED_LINES = """
WITH v AS (
  SELECT (('0x' || substr(md5('42:' || l_orderkey), 1, 8))::BIGINT % 10)::INTEGER AS block_id,
         1.0 AS x0, l_quantity / 50 AS x1, l_discount * 10 AS x2, l_tax * 10 AS x3,
         l_extendedprice / 1e5 AS y
  FROM lineitem
  WHERE isfinite(l_quantity) AND isfinite(l_discount) AND isfinite(l_tax)
    AND isfinite(l_extendedprice))
"""

BLOCK_ROW_COUNTS_SQL = _BLOCKED_LINES + """
SELECT r.range::INTEGER AS block_id, count(v.block_id)::BIGINT AS n_rows
FROM range(10) r LEFT JOIN v ON v.block_id = r.range
GROUP BY 1
"""

BLOCK_GRADIENT_SUMS_AT_ZERO_SQL = _BLOCKED_LINES + """
, s AS (SELECT block_id, sum(-2 * y * x0) g0, sum(-2 * y * x1) g1, sum(-2 * y * x2) g2,
               sum(-2 * y * x3) g3 FROM v GROUP BY block_id)
SELECT block_id, 0 AS dim, g0 AS grad_sum FROM s UNION ALL
SELECT block_id, 1, g1 FROM s UNION ALL
SELECT block_id, 2, g2 FROM s UNION ALL
SELECT block_id, 3, g3 FROM s
"""

MEAN_GRADIENT_AT_ZERO_SQL = _BLOCKED_LINES + """
, s AS (SELECT avg(-2 * y * x0) g0, avg(-2 * y * x1) g1, avg(-2 * y * x2) g2,
               avg(-2 * y * x3) g3, count(*) n FROM v)
SELECT 0 AS dim, g0 AS value, n FROM s UNION ALL
SELECT 1, g1, n FROM s UNION ALL
SELECT 2, g2, n FROM s UNION ALL
SELECT 3, g3, n FROM s
"""

BLOCK_STEP_FROM_ZERO_SQL = _BLOCKED_LINES + """
, s AS (SELECT block_id, avg(-2 * y * x0) g0, avg(-2 * y * x1) g1, avg(-2 * y * x2) g2,
               avg(-2 * y * x3) g3 FROM v GROUP BY block_id)
SELECT block_id, 0 AS dim, 0 - 0.1 * g0 AS weight FROM s UNION ALL
SELECT block_id, 1, 0 - 0.1 * g1 FROM s UNION ALL
SELECT block_id, 2, 0 - 0.1 * g2 FROM s UNION ALL
SELECT block_id, 3, 0 - 0.1 * g3 FROM s
"""

# ten full-batch steps as a recursive query over the order-line moments
BATCH_DESCENT_WEIGHTS_SQL = _BLOCKED_LINES + """
, m AS (SELECT count(*)::DOUBLE n,
  sum(x0*x0) s00, sum(x0*x1) s01, sum(x0*x2) s02, sum(x0*x3) s03,
  sum(x1*x1) s11, sum(x1*x2) s12, sum(x1*x3) s13, sum(x2*x2) s22, sum(x2*x3) s23,
  sum(x3*x3) s33, sum(x0*y) b0, sum(x1*y) b1, sum(x2*y) b2, sum(x3*y) b3 FROM v),
it AS (
  WITH RECURSIVE r(k, w0, w1, w2, w3) AS (
    SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
    UNION ALL
    SELECT k + 1,
      w0 - 0.1 * 2 * (s00*w0 + s01*w1 + s02*w2 + s03*w3 - b0) / n,
      w1 - 0.1 * 2 * (s01*w0 + s11*w1 + s12*w2 + s13*w3 - b1) / n,
      w2 - 0.1 * 2 * (s02*w0 + s12*w1 + s22*w2 + s23*w3 - b2) / n,
      w3 - 0.1 * 2 * (s03*w0 + s13*w1 + s23*w2 + s33*w3 - b3) / n
    FROM r, m WHERE k < 10)
  SELECT * FROM r WHERE k = 10)
SELECT 0 AS dim, w0 AS weight FROM it UNION ALL SELECT 1, w1 FROM it
UNION ALL SELECT 2, w2 FROM it UNION ALL SELECT 3, w3 FROM it
"""
