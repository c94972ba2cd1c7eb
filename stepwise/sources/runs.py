"""Optimiser configurations (the ``runs`` table): normalisation and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.sources.tables import read_table

METHODS = ("batch", "sgd", "minibatch", "minibatch_resampled", "momentum", "normalized")


def read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "runs")


def run_reason() -> F.Column:
    m = F.col("method_norm")
    return (F.when(~F.coalesce(m.isin(*METHODS), F.lit(False)), F.lit("unknown_method"))
            .when(F.col("alpha").isNull() | ~(F.col("alpha") > 0), F.lit("bad_alpha"))
            .when(~(F.col("epochs") >= 1), F.lit("bad_epochs"))
            .when(~(F.col("n_blocks") >= 1), F.lit("bad_blocks"))
            .when((m == "momentum") & F.col("beta").isNull(), F.lit("missing_beta"))
            .when((m == "minibatch_resampled")
                  & ~F.coalesce(F.col("rate") > 0, F.lit(False)), F.lit("bad_rate")))


def validate_runs(runs: DataFrame) -> DataFrame:
    """All run columns plus ``method_norm``, ``valid`` and ``reason``."""
    tagged = runs.withColumn("method_norm", F.lower(F.trim("method")))
    tagged = tagged.withColumn("reason", run_reason())
    return tagged.withColumn("valid", F.col("reason").isNull())
