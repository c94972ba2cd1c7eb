"""The original three notebook workflows, end to end, on the built linear
table: five methods in the notebooks' order with their constants.

Rows: ``x = (i, i + offset)``, ``y = 5i + 2`` for ``i`` in 1..1000, no
intercept; blocks ``h('42:' || i) mod 10``, rows by ``(h, i)``.  Means use a
32-bit reciprocal of the count, as the notebooks did.  A method diverges when
a weight becomes non-finite or exceeds 1e6 in magnitude; its weights are then
reported as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


from stepwise.operators.blocks import assign_blocks
from stepwise.operators.trainers import (fit_batch, fit_minibatch, fit_minibatch_resampled,
                                         fit_momentum, fit_normalized_serial, fit_sgd)
from stepwise.plans.common import write_table
from stepwise.sources.examples import flat_examples, synth_linear as build_linear
from stepwise.sources.tables import read_table

D = 2
SEED = 42
N_BLOCKS = 10


@dataclass(frozen=True)
class Notebook:
    """Constants of one notebook: second-feature offset, whether mini-batches
    are resampled (and at what rate), the normalised step and whether SGD
    continues from the batch weights."""
    name: str
    offset: float
    resample_rate: float | None
    normalized_alpha: float
    sgd_from_batch: bool


# the three notebooks' constants, in their original order
RDD_NOTEBOOK = Notebook("rdd", 5.0, None, 0.001, True)
DATAFRAME_NOTEBOOK = Notebook("dataframe", 5.0, 30.0, 0.0025, False)
DATASET_NOTEBOOK = Notebook("dataset", 1.0, 20.0, 0.0025, False)

ALPHA = 1e-6
BETA = 0.9


def synth_linear(spark: SparkSession, base_dir: str, n: int = 1000, offset: float = 5.0) -> DataFrame:
    """The noise-free linear table built from the nation keys."""
    return build_linear(read_table(spark, base_dir, "nation"), n, offset)


def run_notebook(spark: SparkSession, base_dir: str, nb: Notebook) -> DataFrame:
    rows = synth_linear(spark, base_dir, 1000, nb.offset)
    ex = assign_blocks(flat_examples(rows), "row_id", SEED, N_BLOCKS).persist()
    try:
        batch = fit_batch(ex, D, ALPHA, 10, carry_gradient=True, float32_scale=True)
        sgd = fit_sgd(ex, D, ALPHA, 3, N_BLOCKS,
                      init=batch.weights if nb.sgd_from_batch else None)
        if nb.resample_rate is None:
            mini = fit_minibatch(ex, D, ALPHA, 3, N_BLOCKS, float32_scale=True)
        else:
            mini = fit_minibatch_resampled(ex, D, ALPHA, 3, N_BLOCKS, rate=nb.resample_rate,
                                           seed=SEED, float32_scale=True)
        mom = fit_momentum(ex, D, ALPHA, BETA, 3, N_BLOCKS)
        nor = fit_normalized_serial(ex, D, nb.normalized_alpha, 3, N_BLOCKS)
    finally:
        ex.unpersist()
    fits = [("batch", batch), ("sgd", sgd), ("minibatch", mini), ("momentum", mom),
            ("normalized", nor)]
    trace = [(m, int(e), None if b is None else int(b), i, float(v))
             for m, f in fits for e, b, w in f.trace for i, v in enumerate(w.tolist())]
    write_table(spark, spark.createDataFrame(
        trace, "method string, epoch int, block_id int, dim int, weight double"),
        f"notebook_{nb.name}_trace")
    out = []
    for m, f in fits:
        for i in range(D):
            w = None if f.diverged else float(f.weights[i])
            out.append((m, i, w, bool(f.diverged)))
    return spark.createDataFrame(out, "method string, dim int, weight double, diverged boolean")


def notebook_rdd_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """First notebook: offset 5, whole-block mini-batches, SGD warm-started
    from batch, normalised step 0.001."""
    return run_notebook(spark, base_dir, RDD_NOTEBOOK)


def notebook_dataframe_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second notebook: offset 5, Poisson(30) resampled mini-batches,
    normalised step 0.0025."""
    return run_notebook(spark, base_dir, DATAFRAME_NOTEBOOK)


def notebook_dataset_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third notebook: offset 1, Poisson(20) resampled mini-batches,
    normalised step 0.0025."""
    return run_notebook(spark, base_dir, DATASET_NOTEBOOK)



# Reference SQL (DuckDB) for the built table, over a view ``nation``.

LINEAR_TABLE_SQL = """
WITH k AS (SELECT DISTINCT n_nationkey AS v FROM nation WHERE n_nationkey BETWEEN 0 AND 9),
i AS (SELECT 1 + 100 * a.v + 10 * b.v + c.v AS i FROM k a, k b, k c)
SELECT i::BIGINT AS row_id, i::DOUBLE AS x1, (i + 5)::DOUBLE AS x2, (5 * i + 2)::DOUBLE AS y
FROM i WHERE i <= 1000
"""
