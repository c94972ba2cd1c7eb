"""stepwise: gradient-descent linear regression on Spark DataFrames.

The library fits no-intercept least-squares linear models to large tables with
batch, stochastic, mini-batch, resampled mini-batch, momentum, normalised-step
and AdaGrad updates, for one model per table or one model per key.  All
per-row work runs on executors; the driver only ever holds model-sized state
(weight vectors and small affine maps).

Sub-packages:

* ``functions``  column expressions: vector arithmetic, gradients, seeded hashes.
* ``sources``    readers with declared schemas, validation and quarantine.
* ``operators``  blocking, moment aggregations, ordered folds and trainers.
* ``plans``      end-to-end jobs over the project's tables.
* ``streaming``  Structured Streaming jobs over the sample and block feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
