"""Update rules on small hand-checkable tables, and the parallel forms
(affine maps, chunking, tree composition) against plain serial loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.functions import vectors as V
from stepwise.operators import trainers as T
from stepwise.operators.folds import affine_fold, apply_maps, arrange_by_range, ordered_fold
from stepwise.operators.kernels import (AdagradKernel, MomentumKernel, NormalizedKernel,
                                        SGDKernel, compose, tree_product)

import serial

FOUR_ROWS = [(1, 0, [1.0, 2.0], 5.0), (2, 0, [2.0, 1.0], 4.0),
             (3, 1, [1.0, 1.0], 3.0), (4, 1, [3.0, 1.0], 5.0)]


@pytest.fixture(scope="module")
def four(spark):
    return (spark.createDataFrame(FOUR_ROWS, "row_id bigint, block_id int, features array<double>, "
                                             "label double")
            .withColumn("ord", F.col("row_id")))


def _trace(fit):
    return [w.tolist() for _, _, w in fit.trace]


def test_four_rows_batch(four):
    assert np.allclose(_trace(T.fit_batch(four, 2, 0.01, 2)), [[0.155, 0.11], [0.293975, 0.20995]])
    carry = T.fit_batch(four, 2, 0.01, 2, carry_gradient=True)
    assert np.allclose(_trace(carry), [[0.155, 0.11], [0.332725, 0.23745]])


def test_four_rows_blockwise(four):
    assert np.allclose(_trace(T.fit_sgd(four, 2, 0.01, 1, 2)),
                       [[0.244, 0.272], [0.5215168, 0.3976256]])
    assert np.allclose(_trace(T.fit_minibatch(four, 2, 0.01, 1, 2)),
                       [[0.13, 0.14], [0.2914, 0.212]])
    assert np.allclose(_trace(T.fit_momentum(four, 2, 0.01, 0.9, 1, 2)),
                       [[0.334, 0.452], [0.9688888, 1.0172576]])
    assert np.allclose(_trace(T.fit_normalized_serial(four, 2, 0.01, 1, 2)),
                       [[0.0134164079, 0.0134164079], [0.0299743087, 0.0236497533]])


def test_vector_literals(spark):
    df = spark.createDataFrame([([5.0, 2.0, 5.0], [2.0, 1.0, 1.0]),
                                ([10.0, 55.0, 5.0], [5.0, 5.0, 1.0])],
                               "x array<double>, y array<double>")
    rows = df.select(V.vec_scale(F.col("x"), 10).alias("s"), V.vec_dot(F.col("x"), F.col("y"))
                     .alias("d"), V.vec_add(F.col("x"), F.col("x")).alias("a"),
                     V.vec_sub(F.col("x"), F.col("y")).alias("b")).collect()
    assert rows[0]["s"] == [50.0, 20.0, 50.0] and rows[0]["d"] == 17.0
    assert rows[0]["a"] == [10.0, 4.0, 10.0] and rows[0]["b"] == [3.0, 1.0, 4.0]
    assert rows[1]["s"] == [100.0, 550.0, 50.0] and rows[1]["d"] == 330.0
    g = spark.range(1).select(V.row_gradient([1.0, 2.0, 3.0], 2.0, [3.0, 1.0, 5.0]).alias("g"))
    assert g.first()["g"] == [36.0, 72.0, 108.0]


def test_unequal_lengths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "x array<double>, y array<double>")
    for fn in (V.vec_add, V.vec_sub, V.vec_dot):
        with pytest.raises(Exception):
            df.select(fn(F.col("x"), F.col("y"))).collect()
    with pytest.raises(Exception):
        df.select(V.vec_dot(F.col("x"), [1.0, 2.0, 3.0])).collect()


def test_no_python_in_vector_plans(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1.0)], "features array<double>, label double")
    out = df.select(V.normalized_step(V.row_gradient(F.col("features"), F.col("label"),
                                                     [0.5, 0.5]), 0.01))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_tree_product_matches_sequential():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(37, 3))
    y = rng.normal(size=37)
    for kernel in (SGDKernel(0.01), MomentumKernel(0.01, 0.9)):
        D = kernel.dim(3)
        seq = kernel.fold_sequential(np.eye(D), X, y)
        tree = tree_product(kernel.row_matrices(X, y))
        assert np.allclose(seq, tree, rtol=1e-12, atol=1e-12)
        halves = compose([kernel.fold(np.eye(D), X[:20], y[:20]),
                          kernel.fold(np.eye(D), X[20:], y[20:])])
        assert np.allclose(halves, seq, rtol=1e-12, atol=1e-12)


def _random_groups(spark, n=400, groups=3, d=3, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = int(rng.integers(groups)) if i % 5 else 0      # group 0 is hot
        rows.append((g, int(rng.integers(0, 50)), i, rng.normal(size=d).tolist(),
                     float(rng.normal())))
    df = spark.createDataFrame(rows, "g bigint, t bigint, i bigint, features array<double>, "
                                     "label double")
    return rows, df


@pytest.mark.parametrize("parts", [None, 7, 50])
def test_affine_fold_equals_serial(spark, parts):
    rows, df = _random_groups(spark)
    for kernel in (SGDKernel(0.02), MomentumKernel(0.02, 0.9)):
        maps = affine_fold(df, ["g"], ["t", "i"], kernel, parts=parts)
        got = {r["g"]: r for r in apply_maps(maps, ["g"], kernel).collect()}
        for g in sorted({r[0] for r in rows}):
            seq = [(r[3], r[4]) for r in sorted((r for r in rows if r[0] == g),
                                                key=lambda r: (r[1], r[2]))]
            if kernel.name == "sgd":
                want = serial.sgd(seq, np.zeros(3), 0.02)
                assert np.allclose(got[g]["weight"], want, rtol=1e-10, atol=1e-12)
            else:
                w, v = serial.momentum(seq, np.zeros(3), np.zeros(3), 0.02, 0.9)
                assert np.allclose(got[g]["weight"], w, rtol=1e-10, atol=1e-12)
                assert np.allclose(got[g]["velocity"], v, rtol=1e-10, atol=1e-12)
            assert got[g]["n_rows"] == len(seq)


def test_hot_group_with_an_outlying_time_spreads_evenly(spark):
    rng = np.random.default_rng(8)
    rows = [(0 if i < 900 else i, 10**12 if i == 5 else i, i, rng.normal(size=3).tolist(), float(rng.normal()))
            for i in range(1000)]
    df = spark.createDataFrame(rows, "g bigint, t bigint, i bigint, features array<double>, label double")
    sizes = arrange_by_range(df, ["g"], ["t", "i"], 8).groupBy("chunk").count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 300
    kernel = SGDKernel(0.02)
    got = {r["g"]: r for r in apply_maps(affine_fold(df, ["g"], ["t", "i"], kernel, parts=8), ["g"], kernel).collect()}
    hot = [(r[3], r[4]) for r in sorted(rows[:900], key=lambda r: r[1])]
    assert np.allclose(got[0]["weight"], serial.sgd(hot, np.zeros(3), 0.02), rtol=1e-9)
    assert len(got) == 101 and got[0]["n_rows"] == 900


def test_serial_fold_equals_loop_and_ignores_partitioning(spark):
    rows, df = _random_groups(spark)
    for kernel, ref in ((NormalizedKernel(0.05), lambda s: serial.normalized(s, np.zeros(3), 0.05)),
                        (AdagradKernel(0.1), lambda s: serial.adagrad(s, np.zeros(3), 0.1))):
        results = []
        for parts in (1, 7):
            out = ordered_fold(df.repartition(parts), ["g"], ["t", "i"], kernel, num_partitions=parts)
            results.append({r["g"]: np.asarray(r["state"][:3]) for r in out.collect()})
        for g in sorted({r[0] for r in rows}):
            seq = [(r[3], r[4]) for r in sorted((r for r in rows if r[0] == g),
                                                key=lambda r: (r[1], r[2]))]
            want = ref(seq)
            for res in results:
                assert np.allclose(res[g], want, rtol=1e-12, atol=1e-12)


def test_chunked_block_sgd_equals_unchunked(spark):
    _, df = _random_groups(spark, n=300, groups=1, d=2)
    ex = df.withColumnRenamed("i", "row_id").withColumn("ord", F.col("t") * 1000 + F.col("row_id")) \
        .withColumn("block_id", (F.col("row_id") % 4).cast("int"))
    a = T.fit_sgd(ex, 2, 0.05, 3, 4, parts=None).weights
    b = T.fit_sgd(ex, 2, 0.05, 3, 4, parts=5).weights
    assert np.allclose(a, b, rtol=1e-11, atol=1e-13)


@pytest.mark.parametrize("n_rows", [1, 64, 200])
@pytest.mark.parametrize("kernel", [SGDKernel(0.003), MomentumKernel(0.0005, 0.9), MomentumKernel(0.003, 0.0)])
def test_wide_rows_are_solved_in_groups(kernel, n_rows):
    rng = np.random.default_rng(5)
    X, y = rng.normal(size=(n_rows, 30)), rng.normal(size=n_rows)
    state = kernel.initial_state(30, rng.normal(size=30))
    one_by_one = state
    for row in kernel.row_matrices(X, y):
        one_by_one = row @ one_by_one
    assert np.allclose(kernel.fold_sequential(np.eye(len(state)), X, y) @ state, one_by_one, rtol=1e-9, atol=1e-12)


def test_normalized_steps_do_not_depend_on_width():
    rng = np.random.default_rng(6)
    X, y = rng.normal(size=(500, 3)), rng.normal(size=500)
    narrow = NormalizedKernel(0.01).fold(np.zeros(3), X, y)
    wide = NormalizedKernel(0.01).fold(np.zeros(20), np.hstack([X, np.zeros((500, 17))]), y)
    assert narrow.tolist() == wide[:3].tolist()
