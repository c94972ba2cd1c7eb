"""Structured Streaming jobs over the sample feed.

Every job reads ``samples`` as a file stream with its declared schema.  Clean
rows are collapsed per ``sample_id`` in Spark's state store (earliest arrival,
update mode), so a redelivered sample is recognised without rereading
history and applied once; late rows are applied when they arrive.  Each
micro-batch is handled in ``foreachBatch`` with exactly-once side tables
(:class:`stepwise.streaming.state.BatchState`): the per-series model or sums
and a commit log.  The
registered functions run the stream over everything available and return
the final table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.hashing import utc_date
from stepwise.operators.folds import (affine_fold, apply_maps,
                                      chunk_start_states, explode_state, ordered_fold)
from stepwise.operators.kernels import PrequentialSGDKernel, SGDKernel
from stepwise.operators.lateness import day_maxima, late_rows
from stepwise.operators.moments import moments
from stepwise.plans.series_jobs import merge_clean_samples, read_merged_samples
from stepwise.session import scratch_path
from stepwise.sources import samples as S
from stepwise.sources.tables import SCHEMAS, read_if_written
from stepwise.streaming.state import (BatchState, first_arrivals, is_new, run_to_end,
                                      stream_source)

ONLINE_ALPHA = 0.01
ARRIVAL = ["first_ingest_ts", "sample_id"]


def _source(spark, base_dir, max_files_per_trigger=None):
    return stream_source(spark, base_dir, "samples", SCHEMAS["samples"], max_files_per_trigger)


PAYLOAD = ["series_id", "ts", "features", "label", "n_features"]


def clean_arrivals(spark: SparkSession, base_dir: str, series: DataFrame,
                   max_files_per_trigger=None) -> DataFrame:
    """The clean sample stream collapsed to one row per sample_id with its
    earliest arrival ``first_ingest_ts`` (state kept by Spark, run in update
    mode); :func:`stepwise.streaming.state.is_new` picks first arrivals."""
    src = _source(spark, base_dir, max_files_per_trigger)
    tagged = S.with_reason(src, series).where(F.col("reason").isNull())
    return first_arrivals(tagged, "sample_id", PAYLOAD, "ingest_ts")


def stream_samples_dedupe(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a clean sample table up to date from the feed: invalid rows go
    to a quarantine table with their reason, redeliveries are dropped (the
    per-id state lives in Spark's state store) and each clean sample keeps its
    earliest arrival time."""
    root = root or scratch_path(spark, "stream_samples_dedupe")
    series = S.read_series(spark, base_dir)
    state = BatchState(spark, root)
    clean_path = f"{root}/clean"

    def quarantine(batch: DataFrame, batch_id: int):
        if batch_id <= state.committed():
            return
        bad = (S.with_reason(batch, series).where(F.col("reason").isNotNull())
               .groupBy("sample_id")
               .agg(F.first("series_id").alias("series_id"), F.first("reason").alias("reason"),
                    F.count(F.lit(1)).alias("n_copies")))
        state.write("quarantine", batch_id, bad)
        state.commit(batch_id)

    def upsert(batch: DataFrame, batch_id: int):
        # a redelivery with an earlier arrival updates first_ingest_ts; the
        # merge keeps the minimum, so replaying a batch changes nothing
        merge_clean_samples(spark, batch, clean_path)

    run_to_end(_source(spark, base_dir, max_files_per_trigger), quarantine,
               f"{root}/_checkpoint_quarantine")
    run_to_end(clean_arrivals(spark, base_dir, series, max_files_per_trigger), upsert,
               f"{root}/_checkpoint_clean", output_mode="update")
    clean = read_if_written(spark, clean_path)
    if clean is not None:
        return read_merged_samples(clean)
    return spark.createDataFrame([], ", ".join(
        ["sample_id bigint", "series_id bigint", "ts timestamp", "features array<double>",
         "label double", "first_ingest_ts timestamp"]))


def days_to_judge(before: dict, added: dict) -> list:
    """Days of the feed whose watermarks change when ``added`` arrives: those with
    new rows, and later ones that a new event time reaches over.

    Both map a day to the largest event time among its arrivals."""
    found, old, new = [], -math.inf, -math.inf
    for day in sorted(before.keys() | added.keys()):
        if day in added or new > old:
            found.append(day)
        old = max(old, before.get(day, old))
        new = max(new, old, added.get(day, new))
    return found


def stream_late_samples(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows that arrive more than an hour behind the event-time
    watermark (the largest event time among earlier arrivals).

    Files may come in any order.  Arrivals are kept by day, and a batch judges the
    days it touches or whose watermarks it raises; on a feed in order that is the
    current day.  More arrivals only raise a watermark, so the largest distance
    found for a row is the final one."""
    root = root or scratch_path(spark, "stream_late_samples")
    state = BatchState(spark, root)

    def largest(table: DataFrame | None) -> dict:
        """One number for each day, however many rows arrived."""
        if table is None:
            return {}
        known = table.where("day IS NOT NULL AND ev IS NOT NULL").groupBy("day").agg(F.max("ev").alias("ev"))
        return {r["day"]: r["ev"] for r in known.collect()}

    def process(batch: DataFrame, batch_id: int):
        if batch_id <= state.committed():
            return
        before = largest(state.all_committed("day_maxima"))
        rows = batch.select("sample_id", "ingest_ts", "series_id", "ts")
        state.write("arrivals", batch_id, rows.withColumn("day", utc_date(F.col("ingest_ts"))), ("day",))
        state.write("day_maxima", batch_id, day_maxima(rows))
        maxima = state.written_through("day_maxima", batch_id)
        judged = days_to_judge(before, largest(maxima.where(F.col("batch") == batch_id)))
        feed = state.written_through("arrivals", batch_id).where(F.col("day").isin(judged))
        days = maxima.groupBy("day").agg(F.max("ev").alias("ev"))
        state.write("late", batch_id, late_rows(feed.select(*rows.columns), days=days))
        state.commit(batch_id)

    run_to_end(_source(spark, base_dir, max_files_per_trigger), process, f"{root}/_checkpoint")
    late = state.all_committed("late")
    if late is None:
        return spark.createDataFrame([], "sample_id bigint, ingest_ts timestamp, series_id bigint, "
                                         "ts timestamp, behind_us bigint")
    return late.groupBy("sample_id", "ingest_ts").agg(
        F.max(F.struct("behind_us", "series_id", "ts")).alias("last")).select(
        "sample_id", "ingest_ts", "last.series_id", "last.ts", "last.behind_us")


def _series_dmax(series: DataFrame) -> int:
    got = series.agg(F.max("n_features")).first()[0]
    return int(got or 1)


SUMS_KEY = ["series_id", "n_features"]


def added_sums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sums of two tables of series moments; a series may be in either."""
    def both(name: str) -> Column:
        return F.coalesce(F.col(f"l.{name}") + F.col(f"r.{name}"), f"l.{name}", f"r.{name}").alias(name)

    def each(name: str) -> Column:
        return F.coalesce(F.zip_with(f"l.{name}", f"r.{name}", lambda a, b: a + b),
                          f"l.{name}", f"r.{name}").alias(name)

    return left.alias("l").join(right.alias("r"), SUMS_KEY, "full").select(
        *SUMS_KEY, both("n"), each("xtx"), each("xty"), both("yy"))


def stream_series_moments(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-series sufficient statistics of the clean stream (count, sum of
    x x^T, sum of y x, sum of y^2); a redelivery counts once.

    Sums are kept at each series' own width, so series of any width may be
    registered between runs."""
    root = root or scratch_path(spark, "stream_series_moments")
    series = S.read_series(spark, base_dir)
    dmax = _series_dmax(series)
    state = BatchState(spark, root)

    d = F.col("n_features")
    cells = F.transform(F.sequence(F.lit(0), d * d - F.lit(1)),
                        lambda k: F.col("xtx")[(k / d).cast("int") * F.lit(dmax) + k % d])

    def process(batch: DataFrame, batch_id: int):
        if batch_id <= state.committed():
            return
        sums = moments(is_new(batch), SUMS_KEY, dmax).select(
            *SUMS_KEY, F.col("n").cast("bigint").alias("n"), cells.alias("xtx"), F.slice("xty", 1, d).alias("xty"), "yy")
        prev = state.latest("moments")
        state.write("moments", batch_id, sums if prev is None else added_sums(prev, sums))
        state.commit(batch_id)

    run_to_end(clean_arrivals(spark, base_dir, series, max_files_per_trigger), process,
               f"{root}/_checkpoint", output_mode="update")
    mom = state.latest("moments")
    if mom is None:
        return spark.createDataFrame([], "series_id bigint, n bigint, xtx array<double>, "
                                         "xty array<double>, yy double")
    return mom.join(S.series_dims(series), SUMS_KEY).select("series_id", "n", "xtx", "xty", "yy")


def _model_init(prev: DataFrame | None):
    if prev is None:
        return None
    return prev.select("series_id", F.col("weight").alias("init_weights"),
                       F.lit(None).cast("array<double>").alias("init_velocity"))


def stream_series_online_sgd(spark: SparkSession, base_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """One SGD model per series (step 0.01) updated by every clean sample once,
    in arrival order; the model table is replaced after each batch."""
    root = root or scratch_path(spark, "stream_series_online_sgd")
    series = S.read_series(spark, base_dir)
    state = BatchState(spark, root)
    kernel = SGDKernel(ONLINE_ALPHA)

    def process(batch: DataFrame, batch_id: int):
        if batch_id <= state.committed():
            return
        fresh = is_new(batch).persist()
        try:
            prev = state.latest("models")
            maps = affine_fold(fresh, ["series_id"], ARRIVAL, kernel)
            st = apply_maps(maps, ["series_id"], kernel, _model_init(prev))
            upd = st.select("series_id", "weight", F.col("n_rows").alias("n_applied"))
            if prev is not None:
                kept = prev.join(upd.select("series_id"), "series_id", "left_anti")
                old_n = prev.select("series_id", F.col("n_applied").alias("_old"))
                upd = (upd.join(old_n, "series_id", "left")
                       .select("series_id", "weight",
                               (F.col("n_applied") + F.coalesce("_old", F.lit(0))).alias("n_applied"))
                       .unionByName(kept))
            state.write("models", batch_id, upd)
        finally:
            fresh.unpersist()
        state.commit(batch_id)

    run_to_end(clean_arrivals(spark, base_dir, series, max_files_per_trigger), process,
               f"{root}/_checkpoint", output_mode="update")
    models = state.latest("models")
    if models is None:
        return spark.createDataFrame([], "series_id bigint, dim int, weight double, "
                                         "n_applied bigint")
    return explode_state(models.select("series_id", "n_applied", "weight"), ["series_id"],
                         ["weight"]).select("series_id", "dim", "weight",
                                            F.col("n_applied").cast("bigint").alias("n_applied"))


def prequential_errors(fresh: DataFrame, prev: DataFrame | None, alpha: float = ONLINE_ALPHA,
                       parts: int | None = None):
    """Score each new clean sample with its series' online SGD model before
    learning from it.

    Returns (per (series, day) ``n`` and ``sum_e``, per-series final weights).
    Series are cut into chunks of arrival order; each chunk starts from the
    weights given by the composed maps of the earlier chunks, so all chunks are
    scored in parallel and the result equals the serial scan.  The third value
    lists the persisted tables for the caller to release."""
    init = None if prev is None else prev.select(
        "series_id", F.col("weight").alias("init_weights"))
    staged, arranged = chunk_start_states(fresh, ["series_id"], ARRIVAL, SGDKernel(alpha),
                                   parts=parts, init=init)
    out = ordered_fold(staged, ["series_id", "chunk"], ["day"] + ARRIVAL,
                       PrequentialSGDKernel(alpha), seg_cols=["day"],
                       init_col="start_weights").persist()
    d = F.col("d")
    days = (out.select("series_id", "day", F.col("state")[d + F.lit(1)].alias("n"),
                       F.col("state")[d].alias("sum_e"))
            .groupBy("series_id", "day").agg(F.sum("n").alias("n"), F.sum("sum_e").alias("sum_e")))
    last = (out.groupBy("series_id")
            .agg(F.max(F.struct("chunk", "day", "state", "d")).alias("s"))
            .select("series_id", F.slice("s.state", 1, F.col("s.d")).alias("weight")))
    return days, last, [out, arranged]


def stream_prequential_error(spark: SparkSession, base_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = None,
                             parts: int | None = None) -> DataFrame:
    """Score the online per-series SGD model on each clean sample before it
    learns from it; mean squared error per series and arrival day."""
    root = root or scratch_path(spark, "stream_prequential_error")
    series = S.read_series(spark, base_dir)
    state = BatchState(spark, root)

    def process(batch: DataFrame, batch_id: int):
        if batch_id <= state.committed():
            return
        fresh = is_new(batch).withColumn("day", utc_date(F.col("first_ingest_ts"))).persist()
        prev = state.latest("models")
        try:
            days, last, kept = prequential_errors(fresh, prev, ONLINE_ALPHA, parts)
            state.write("days", batch_id, days)
            if prev is not None:
                last = last.unionByName(prev.join(last.select("series_id"), "series_id",
                                                  "left_anti"))
            state.write("models", batch_id, last)
            for table in kept:
                table.unpersist()
        finally:
            fresh.unpersist()
        state.commit(batch_id)

    run_to_end(clean_arrivals(spark, base_dir, series, max_files_per_trigger), process,
               f"{root}/_checkpoint", output_mode="update")
    days = state.all_committed("days")
    if days is None:
        return spark.createDataFrame([], "series_id bigint, day date, n bigint, "
                                         "mean_sq_error double")
    return (days.groupBy("series_id", "day")
            .agg(F.sum("n").alias("n"), F.sum("sum_e").alias("sum_e"))
            .select("series_id", "day", F.col("n").cast("bigint").alias("n"),
                    (F.col("sum_e") / F.col("n")).alias("mean_sq_error")))
