"""Structured Streaming over the packed mini-batch feed: one SGD model per
series, updated block by block.

Blocks are collapsed per ``block_id`` in Spark's state store (update mode),
so a repeated delivery is recognised without rereading history.  Each
micro-batch unpacks the valid inner rows of its new blocks, builds one affine
map per series over them in ``(sent_ts, block_id, pos)`` order and applies it
to the series' current model.  Models and a commit log are kept per batch in
a shared folder, so a restart applies no block twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.folds import explode_state
from stepwise.plans.packed_jobs import packed_sgd_states
from stepwise.session import scratch_path
from stepwise.sources import packed as PK
from stepwise.sources.samples import read_series
from stepwise.sources.tables import SCHEMAS
from stepwise.streaming.state import (BatchState, first_arrivals, is_new, run_to_end,
                                      stream_source)


def stream_packed_blocks_sgd(spark: SparkSession, base_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The packed-block SGD models maintained from the block stream."""
    root = root or scratch_path(spark, "stream_packed_blocks_sgd")
    series = read_series(spark, base_dir)
    state = BatchState(spark, root)

    def process(batch: DataFrame, batch_id: int):
        if batch_id <= state.committed():
            return
        blocks = is_new(batch).withColumnRenamed("first_sent_ts", "sent_ts").persist()
        try:
            prev = state.latest("models")
            init = None if prev is None else prev.select(
                "series_id", F.col("weight").alias("init_weights"),
                F.lit(None).cast("array<double>").alias("init_velocity"))
            st = packed_sgd_states(PK.packed_examples(blocks, series), init=init)
            upd = st.select("series_id", "weight", "n_rows")
            if prev is not None:
                kept = prev.join(upd.select("series_id"), "series_id", "left_anti")
                old = prev.select("series_id", F.col("n_rows").alias("_old"))
                upd = (upd.join(old, "series_id", "left")
                       .select("series_id", "weight",
                               (F.col("n_rows") + F.coalesce("_old", F.lit(0))).alias("n_rows"))
                       .unionByName(kept))
            state.write("models", batch_id, upd)
        finally:
            blocks.unpersist()
        state.commit(batch_id)

    src = stream_source(spark, base_dir, "packed_blocks", SCHEMAS["packed_blocks"],
                        max_files_per_trigger)
    arrivals = first_arrivals(src, "block_id", ["series_id", "rows"], "sent_ts")
    run_to_end(arrivals, process, f"{root}/_checkpoint", output_mode="update")
    models = state.latest("models")
    if models is None:
        return spark.createDataFrame([], "series_id bigint, dim int, weight double, n_rows bigint")
    return explode_state(models.select("series_id", "n_rows", "weight"), ["series_id"],
                         ["weight"]).select("series_id", "dim", "weight",
                                            F.col("n_rows").cast("bigint").alias("n_rows"))
