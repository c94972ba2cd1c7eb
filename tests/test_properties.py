"""Properties that tie the trainers together and make them independent of
the physical layout of the data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.operators import trainers as T
from stepwise.plans import points_jobs as P

from compare import data_dir


@pytest.fixture(scope="module")
def points(spark):
    return P.clean_examples(spark, data_dir("sf0.01")).persist()


def test_layout_does_not_matter(points):
    base = T.fit_sgd(points, 2, 0.01, 3, 10).weights
    shuffled = points.repartition(7, F.rand(3))
    assert np.allclose(T.fit_sgd(shuffled, 2, 0.01, 3, 10).weights, base, rtol=1e-12)
    nb = T.fit_normalized_serial(points, 2, 0.0025, 3, 10).weights
    assert np.allclose(T.fit_normalized_serial(shuffled, 2, 0.0025, 3, 10).weights, nb,
                       rtol=1e-12)
    mb = T.fit_minibatch(points, 2, 0.1, 3, 10).weights
    assert np.allclose(T.fit_minibatch(shuffled.coalesce(1), 2, 0.1, 3, 10).weights, mb,
                       rtol=1e-12)


def test_momentum_without_beta_is_sgd(points):
    sgd = T.fit_sgd(points, 2, 0.001, 3, 10).weights
    mom = T.fit_momentum(points, 2, 0.001, 0.0, 3, 10).weights
    assert np.allclose(sgd, mom, rtol=1e-10)


def test_one_block_minibatch_is_batch(points):
    one = points.withColumn("block_id", F.lit(0))
    mb = T.fit_minibatch(one, 2, 0.1, 4, 1).weights
    batch = T.fit_batch(points, 2, 0.1, 4).weights
    assert np.allclose(mb, batch, rtol=1e-12)


def test_one_block_averaging_is_serial(points):
    one = points.withColumn("block_id", F.lit(0))
    avg = T.fit_normalized_averaged(one, 2, 0.0025, 2, 1).weights
    ser = T.fit_normalized_serial(one, 2, 0.0025, 2, 1).weights
    assert np.allclose(avg, ser, rtol=1e-12)


def test_split_runs_equal_one_run(points):
    full = T.fit_momentum(points, 2, 0.001, 0.9, 3, 10)
    first = T.fit_momentum(points, 2, 0.001, 0.9, 1, 10)
    rest = T.fit_momentum(points, 2, 0.001, 0.9, 2, 10, init=first.weights,
                          init_velocity=first.velocity, first_epoch=2)
    assert np.allclose(rest.weights, full.weights, rtol=1e-10)
    assert np.allclose(rest.velocity, full.velocity, rtol=1e-9)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "row_id bigint, block_id int, ord bigint, "
                                      "features array<double>, label double")
    assert np.allclose(T.fit_batch(empty, 2, 0.1, 3).weights, 0.0)
    assert np.allclose(T.fit_minibatch(empty, 2, 0.1, 3, 10).weights, 0.0)
    assert np.allclose(T.fit_sgd(empty, 2, 0.1, 3, 10).weights, 0.0)
    assert np.allclose(T.fit_normalized_serial(empty, 2, 0.1, 3, 10).weights, 0.0)


def test_divergence_is_reported(points):
    fit = T.fit_sgd(points, 2, 1.0, 3, 10)
    assert fit.diverged and fit.final_weights() is None and fit.diverged_at[0] == 1
