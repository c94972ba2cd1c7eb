"""What happened to each series' relation between features and label over time.

These jobs leave out outliers: clean samples whose label is more than
``OUTLIER_FACTOR`` times the usual size in their series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.factors import matrix_of
from stepwise.operators.groups import in_whole_groups, lists_up_to, starts_of
from stepwise.operators.moments import least_errors, moments
from stepwise.operators.order_statistics import medians
from stepwise.operators.tracking import Summary
from stepwise.plans.common import materialize, write_table
from stepwise.plans.series_jobs import clean, widest_series
from stepwise.session import ship_package
from stepwise.sources import samples as S

OUTLIER_FACTOR = 10
DAY = 86_400_000_000        # microseconds
DRIFT, NOISE = 0.001, 0.1   # variance that a weight gains in a day, and that of a label
#: Samples of a day from which on a task sums them up instead of passing them on.
SUMMED_ROWS = 64
#: Differences of squared errors below this share of the labels' squares are rounding.
ROUNDING = 1e-12


def used_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean samples without outliers, by the median size of a series' labels."""
    samples = materialize(spark, clean(spark, base_dir), "clean-samples")
    usual = medians(samples.withColumn("size", F.abs("label")), "series_id", "size")
    return samples.join(usual, "series_id").where(F.abs("label") <= OUTLIER_FACTOR * F.col("median")).drop("median")


def day_parts(samples: DataFrame, width: int) -> DataFrame:
    """The samples of each series and day in one row, or in some if tasks share
    them: ``first`` and ``last`` time, and ``values``.  These are time, label and
    features of each sample, or their summary if ``summed``.

    Samples are dealt out by range of series and time, so a series with most of
    them spreads over many tasks."""
    ship_package(samples.sparkSession)
    dealt = samples.select("series_id", F.unix_micros("ts").alias("at"), "features", "label", "n_features").repartitionByRange(
        "series_id", "at").sortWithinPartitions("series_id", "at")

    names = ["series_id", "n_features", "day", "first", "last", "summed", "values"]

    def rows(series, d, day, first, last, summed: bool, values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values.ravel()))
        return pa.record_batch([pa.array(series, pa.int64()), pa.array(d, pa.int32()), pa.array(day, pa.int32()), pa.array(first, pa.int64()),
                                pa.array(last, pa.int64()), pa.array(np.full(len(ends), summed)), lists], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None       # the summary of a day that may go on in the next batch

        def done(part: tuple) -> pa.RecordBatch:
            return rows(*([value] for value in part[:5]), True, part[5], np.array([part[5].size]))

        for batch in batches:
            if not batch.num_rows:
                continue
            series, at, lists, y, d = batch.columns
            series, at, y, d = (c.to_numpy(zero_copy_only=False) for c in (series, at, y, d))
            x = np.zeros((len(y), width))
            x[np.arange(width) < d[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            day = at // DAY
            starts = starts_of(series, day)
            ends = np.append(starts[1:], len(y))
            summed = ends - starts >= SUMMED_ROWS
            if held and not summed[0]:
                yield done(held)
                held = None
            for start, end in zip(starts[summed].tolist(), ends[summed].tolist()):
                here = slice(start, end)
                drifted = DRIFT * np.diff(at[here], prepend=at[start]) / DAY
                found = Summary.of_rows(x[here], y[here], drifted, NOISE).total()
                first = at[start]
                if held and held[:3] == (series[start], d[start], day[start]):
                    gap = Summary.of_drift(DRIFT * (first - held[4]) / DAY, width)
                    first, found = held[3], Summary.from_values(held[5], width).then(gap).then(found)
                elif held:
                    yield done(held)
                held = series[start], d[start], day[start], first, at[end - 1], found.values()
            single = np.repeat(~summed, ends - starts)
            if single.any():
                starts, ends = starts[~summed], ends[~summed]
                yield rows(series[starts], d[starts], day[starts], at[starts], at[ends - 1], False,
                           np.column_stack([at, y, x])[single], np.cumsum(ends - starts) * (width + 2))
        if held:
            yield done(held)

    return dealt.mapInArrow(run, "series_id bigint, n_features int, day int, first bigint, last bigint, summed boolean, values array<double>")


def series_tracked_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' weights at the end of each day with samples, as they drift, and
    how uncertain they are.

    A task goes through the days of many series side by side, each in order of time;
    samples of busy days come summed up."""
    width = widest_series(spark, base_dir)

    def follow(parts: pa.RecordBatch) -> pa.RecordBatch:
        series, d, day, first, last, summed = (c.to_numpy(zero_copy_only=False) for c in parts.columns[:6])
        values = parts.column("values")
        begins = values.offsets.to_numpy()[:-1] - values.offsets[0].as_py()
        values = values.flatten().to_numpy(zero_copy_only=False)
        # a step is a sample or a summary
        steps = np.where(summed, 1, np.diff(begins, append=len(values)) // (width + 2))
        part = np.repeat(np.arange(len(series)), steps)
        place = begins[part] + (np.arange(len(part)) - np.repeat(np.cumsum(steps) - steps, steps)) * (width + 2)
        firsts = starts_of(series[part])
        sizes = np.diff(firsts, append=len(part))
        longest = np.argsort(-sizes, kind="stable")
        firsts, sizes = firsts[longest], sizes[longest]

        mean, spread = np.zeros((len(firsts), width)), np.tile(np.eye(width), (len(firsts), 1, 1))
        before = first[part[firsts]].astype(float)
        weight, variance = np.zeros((len(series), width)), np.zeros((len(series), width))
        diagonal = np.arange(width)
        for step in range(sizes[0]):
            going = np.searchsorted(-sizes, -step)      # the series with more steps than that
            at = firsts[:going] + step
            of, row = part[at], values[place[at][:, None] + np.arange(width + 2)]
            whole = np.flatnonzero(summed[of])
            now = row[:, 0]
            now[whole] = first[of[whole]]
            spread[:going, diagonal, diagonal] += (DRIFT * (now - before[:going]) / DAY)[:, None]
            y, x, m, s = row[:, 1], row[:, 2:], mean[:going], spread[:going]
            sx = (s @ x[:, :, None])[:, :, 0]
            gain = sx / ((x * sx).sum(axis=1) + NOISE)[:, None]
            m_after, s_after = m + gain * (y - (x * m).sum(axis=1))[:, None], s - gain[:, :, None] * sx[:, None, :]
            for i in whole.tolist():
                start = place[at[i]]
                after = Summary.of_state(m[i], s[i]).then(Summary.from_values(values[start:start + Summary.size(width)], width))
                m_after[i], s_after[i] = after.mean[0], after.spread[0]
            now[whole] = last[of[whole]]
            mean[:going], spread[:going], before[:going] = m_after, s_after, now
            weight[of], variance[of] = m_after, s_after[:, diagonal, diagonal]
        # tasks that shared a day made several parts of it
        ends = np.append(starts_of(series, day)[1:], len(series)) - 1
        d = d[ends]
        has = diagonal < d[:, None]
        return pa.record_batch([np.repeat(series[ends], d), pa.array(np.repeat(day[ends], d), pa.int32()),
                                pa.array(np.nonzero(has)[1], pa.int32()), weight[ends][has], variance[ends][has]],
                               names=["series_id", "day", "dim", "weight", "variance"])

    found = in_whole_groups(day_parts(used_samples(spark, base_dir), width), "series_id", "first", follow,
                            "series_id bigint, day int, dim int, weight double, variance double")
    path = write_table(spark, found.withColumn("day", F.date_from_unix_date("day")), "series_tracked_weights")
    return spark.read.schema("series_id bigint, day date, dim int, weight double, variance double").parquet(path)


def series_regime_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dates on which each series' relation changed: its days divided into
    regimes, so that the squared errors of one fit for each and a charge for every
    regime are least.  The charge grows with the noise of a single fit.

    A task holds the sums of the days of many series and divides them side by side.  A
    first day of a regime that costs more than the best division up to a later day
    can't become better after it, so it is given up then.  Each regime's weights are
    written to a table."""
    width = widest_series(spark, base_dir)
    days = moments(used_samples(spark, base_dir).withColumn("day", F.floor(F.unix_micros("ts") / DAY).cast("int")),
                   ["series_id", "n_features", "day"], width)

    def regimes(group: pa.RecordBatch) -> pa.RecordBatch:
        series, d, day, n = (group.column(c).to_numpy() for c in ("series_id", "n_features", "day", "n"))
        xtx, xty = (matrix_of(group.column(c)) for c in ("xtx", "xty"))
        firsts = starts_of(series)
        lengths = np.diff(firsts, append=len(series))
        each, d = np.arange(len(firsts)), d[firsts]
        # sums up to each day; those of a series begin with a place for no day
        none = firsts + each
        sums = np.zeros((1 + width * (width + 1) + 1, len(series) + len(firsts)))
        daily = np.column_stack([n, xtx, xty, group.column("yy").to_numpy()]).T
        for start, size, to in zip(firsts.tolist(), lengths.tolist(), none.tolist()):
            np.cumsum(daily[:, start:start + size], axis=1, out=sums[:, to + 1:to + 1 + size])
        # the upper half of the products of features and label
        upper = sums[[1 + i * width + j if j < width else 1 + width * width + i for i in range(width + 1) for j in range(i, width + 1)]]
        last = none + lengths
        total, rounding = sums[0, last], ROUNDING * sums[-1, last]

        def errors(start: np.ndarray, end: np.ndarray, of: np.ndarray) -> np.ndarray:
            found = least_errors(upper[:, end] - upper[:, start], width)
            return np.where(found > rounding[of], found, 0.0)

        charge = (d + 1) * np.log(total) * errors(none, last, each) / total
        # by place: least cost, fewest regimes with it, and where the last one starts
        cost, count, begin = np.zeros(sums.shape[1]), np.zeros(sums.shape[1], int), np.repeat(none, lengths + 1)
        of = each[total > 5 * d]
        start = none[of]
        for passed in range(1, lengths[of].max(initial=0) + 1):
            going = lengths[of] >= passed
            of, start = of[going], start[going]
            end = none[of] + passed
            before = cost[start] + errors(start, end, of)
            heads = starts_of(of)
            sizes = np.diff(heads, append=len(of))
            near = before <= np.repeat(np.minimum.reduceat(before, heads), sizes) + rounding[of]
            regimes_before = np.where(near, count[start], len(count))
            fewest = np.flatnonzero(regimes_before == np.repeat(np.minimum.reduceat(regimes_before, heads), sizes))
            best = fewest[starts_of(of[fewest])]
            here, owners = end[heads], of[heads]
            cost[here], count[here], begin[here] = before[best] + charge[owners], count[start[best]] + 1, start[best]
            kept = before <= cost[end] + rounding[of]
            of, start = np.append(of[kept], owners), np.append(start[kept], here)
            order = np.argsort(of, kind="stable")
            of, start = of[order], start[order]
        found, of, end = [], each, last
        while len(of):
            found.append((of, begin[end], end))
            more = begin[end] > none[of]
            of, end = of[more], begin[end][more]
        of, start, end = map(np.concatenate, zip(*found))
        own = sums[:, end] - sums[:, start]
        inverse = np.linalg.pinv(own[1:1 + width * width].T.reshape(-1, width, width), rcond=1e-12, hermitian=True)
        weights = np.einsum("nij,jn->ni", inverse, own[1 + width * width:-1])
        return pa.record_batch([series[firsts][of], pa.array(day[start - of], pa.int32()), pa.array(np.rint(own[0]).astype(np.int64)),
                                lists_up_to(weights, d[of])], names=["series_id", "day", "n_samples", "weights"])

    found = in_whole_groups(days, "series_id", "day", regimes, "series_id bigint, day int, n_samples bigint, weights array<double>")
    found = found.select("series_id", F.date_from_unix_date("day").alias("start_day"), "n_samples", "weights")
    path = write_table(spark, found, "series_regimes")
    return spark.read.schema(found.schema).parquet(path).drop("weights")


def series_pooled_models(spark: SparkSession, base_dir: str, rounds: int = 20) -> DataFrame:
    """Weights of each series that borrow from the other series of its owner with
    as many features, the more the fewer samples it has.

    The weights of a pool are taken to vary around a common mean, which is
    estimated together with their variance and the labels' noise.  Series keep their
    sums, and each round adds up by pool what they contribute, so no task holds a
    pool.  A series without samples gets the mean, one of a pool without any 0."""
    ship_package(spark)
    width = widest_series(spark, base_dir)
    owner = F.when(F.col("owner").isNotNull(), F.concat(F.lit("="), F.lower(F.trim("owner")))).otherwise("")
    pools = S.read_series(spark, base_dir).select("series_id", F.col("n_features").alias("d"),
                                                  F.concat(F.col("n_features").cast("string"), owner).alias("pool"))
    sums = materialize(spark, moments(used_samples(spark, base_dir), ["series_id"], width).join(pools, "series_id"), "series-sums")
    means = [f"m{i}" for i in range(width)]
    state = pools.select("pool", *[F.lit(0.0).alias(m) for m in means], F.lit(1.0).alias("v"), F.lit(1.0).alias("s")).distinct()

    def estimated(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            xtx, xty = np.stack(group["xtx"]).reshape(-1, width, width), np.stack(group["xty"])
            v, s = group["v"].to_numpy()[:, None], group["s"].to_numpy()[:, None]
            has = np.arange(width) < group[["d"]].to_numpy()
            spread = np.linalg.inv(xtx / s[..., None] + np.eye(width) / v[..., None])
            w = np.einsum("nij,nj->ni", spread, xty / s + group[means].to_numpy() / v) * has
            error = group["yy"] - 2 * (w * xty).sum(axis=1) + np.einsum("ni,nij,nj->n", w, xtx, w)
            yield pd.DataFrame({
                "series_id": group["series_id"], "pool": group["pool"], "d": group["d"], "n": group["n"],
                **{m: w[:, i] for i, m in enumerate(means)},
                "v": ((w ** 2 + np.diagonal(spread, axis1=1, axis2=2)) * has).sum(axis=1),
                "s": error + np.einsum("nij,nji->n", xtx, spread)})

    schema = ", ".join(["series_id bigint, pool string, d int, n double", *[f"{m} double" for m in [*means, "v", "s"]]])
    for _ in range(rounds):
        state = materialize(spark, state, "pools")
        found = sums.join(state, "pool").mapInPandas(estimated, schema).groupBy("pool", "d").agg(
            *[F.avg(m).alias(m) for m in means], F.avg("v").alias("v"), (F.sum("s") / F.sum("n")).alias("s"))
        around = sum((F.col(m) * F.col(m) for m in means), F.lit(0.0))
        found = found.select("pool", *means, ((F.col("v") - around) / F.col("d")).alias("v"), "s")
        # pools without samples keep what they have
        state = found.unionByName(state.join(found.select("pool"), "pool", "left_anti"))
    state = materialize(spark, state, "pools")
    own = sums.join(state, "pool").mapInPandas(estimated, schema).select("series_id", "n", F.array(*means).alias("own"))
    weights = F.slice(F.coalesce("own", F.array(*means)), F.lit(1), F.col("d"))
    return pools.join(state, "pool").join(own, "series_id", "left").select(
        "series_id", F.posexplode(weights).alias("dim", "weight"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_samples"))
