"""Many groups at a time."""

import numpy as np
import pyarrow as pa
from stepwise.operators.moments import least_errors


def test_least_errors_of_many_sets():
    rng = np.random.default_rng(2)
    sets = [rng.normal(size=(n, 4)) for n in (1, 2, 3, 8, 50)]
    sets[3][:, 1] = 2 * sets[3][:, 0]       # features that depend on each other
    sets[4][:, 2] = 0
    cells = np.array([[(z.T @ z)[i, j] for z in sets] for i in range(4) for j in range(i, 4)])
    want = []
    for z in sets:
        left = z[:, 3] - z[:, :3] @ np.linalg.lstsq(z[:, :3], z[:, 3], rcond=None)[0]
        want.append(left @ left)
    assert np.allclose(least_errors(cells, 3), want, atol=1e-9)
