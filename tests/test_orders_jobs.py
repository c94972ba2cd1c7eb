"""Jobs over customers, orders and order lines against reference SQL and plain
versions, on the regular and the odd tables."""

import io

import numpy as np
import pytest
from stepwise.operators.logistic import fit_logistic

from compare import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def returned_lines(base):
    rows = np.array(duck(base).execute("""
        SELECT 1.0, l_quantity / 50, l_discount * 10, l_tax * 10, l_extendedprice / 1e5, (l_returnflag = 'R')::INT FROM lineitem
        WHERE isfinite(l_quantity) AND isfinite(l_discount) AND isfinite(l_tax) AND isfinite(l_extendedprice)
          AND l_returnflag IS NOT NULL""").fetchall(), float)
    return rows[:, :5], rows[:, 5]


def test_logistic_fit_of_separated_and_of_no_rows(spark):
    rows = [([1.0, float(x)], float(x > 0)) for x in range(-200, 201, 7)]
    examples = spark.createDataFrame(rows, "features array<double>, label double")
    w = fit_logistic(examples, 2, 1e-6)
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert np.abs((1 / (1 + np.exp(-x @ w)) - y) @ x / len(y) + 2e-6 * w).max() < 1e-9
    assert (fit_logistic(examples.limit(0), 2, 0.1) == 0).all()
