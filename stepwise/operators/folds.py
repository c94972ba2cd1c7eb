"""Ordered folds over groups of rows, run on executors.

``ordered_fold`` hash-partitions rows by group, sorts each partition by
(group, order) and streams the sorted rows through a kernel with
``mapInArrow``: memory per task is one Arrow batch plus the kernel state, so a
group never has to fit in memory, and Spark's sort spills as needed.

``affine_fold`` is the parallel form for affine kernels (SGD, momentum).  Rows are
range-partitioned by (group, order), so partitions are even whatever the groups'
sizes, and a hot group spreads over as many of them as it needs.  Each partition
folds its part of a group into an affine map, and a group's maps are composed in
order, which gives exactly the result of the serial loop.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.operators.kernels import compose
from stepwise.session import ship_package

OUT_BATCH = 4096


def _col_names(cols) -> list[str]:
    return [c for c in cols]


def _features_matrix(a: int, b: int, offsets: np.ndarray, flat: np.ndarray):
    """Rows ``a..b-1`` of a batch's list column as an (m, d) matrix; all rows
    of one run have the same length."""
    d = int(offsets[a + 1] - offsets[a]) if b > a else 0
    X = flat[offsets[a]:offsets[b]]
    return X.reshape(b - a, d), d


def _fold_partition_fn(key_cols, n_group, kernel, init_state, affine, init_col=None):
    """Build the per-partition function for mapInArrow."""

    def run(batches):
        out = {c: [] for c in key_cols}
        out["n_rows"], out["d"], out["state"] = [], [], []
        key_types = None
        cur_key = None
        cur_group = None
        cur_kernel = kernel
        state = None
        run_n = 0
        run_d = None

        def flush_rows():
            arrays = [pa.array(out[c], type=key_types[c]) for c in key_cols]
            arrays.append(pa.array(out["n_rows"], type=pa.int64()))
            arrays.append(pa.array(out["d"], type=pa.int32()))
            arrays.append(pa.array(out["state"], type=pa.list_(pa.float64())))
            names = list(key_cols) + ["n_rows", "d", "state"]
            batch = pa.RecordBatch.from_arrays(arrays, names=names)
            for c in out:
                out[c].clear()
            return batch

        def emit(key, st, n, d):
            for c, v in zip(key_cols, key):
                out[c].append(v)
            out["n_rows"].append(n)
            out["d"].append(d)
            out["state"].append(np.asarray(st, dtype=float).ravel().tolist())

        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            if key_types is None:
                key_types = {c: batch.schema.field(c).type for c in key_cols}
            keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in key_cols]
            change = np.zeros(m, dtype=bool)
            change[0] = True
            for k in keys:
                if m > 1:
                    change[1:] |= k[1:] != k[:-1]
            starts = np.flatnonzero(change).tolist() + [m]
            feats = batch.column("features")
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
            lens = feats.value_lengths().to_numpy(zero_copy_only=False)
            offsets = np.zeros(m + 1, dtype=np.int64)
            np.cumsum(lens, out=offsets[1:])
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(float, copy=False)
            inits = batch.column(init_col).to_pylist() if init_col else None
            for i in range(len(starts) - 1):
                a, b = starts[i], starts[i + 1]
                key = tuple(k[a].item() if hasattr(k[a], "item") else k[a] for k in keys)
                X, d = _features_matrix(a, b, offsets, flat)
                if key != cur_key:
                    if cur_key is not None:
                        emit(cur_key, state, run_n, run_d)
                        if len(out["n_rows"]) >= OUT_BATCH:
                            yield flush_rows()
                    group = key[:n_group]
                    if group == cur_group and state is not None and not affine \
                            and hasattr(cur_kernel, "start_segment"):
                        state = cur_kernel.start_segment(state)
                    if group != cur_group or state is None:
                        cur_kernel = kernel.for_group(group) if hasattr(kernel, "for_group") \
                            else kernel
                        if affine:
                            state = np.eye(cur_kernel.dim(d))
                        elif inits is not None and inits[a] is not None:
                            state = np.array(inits[a], dtype=float)
                        elif init_state is not None:
                            state = np.array(init_state, dtype=float)
                        else:
                            state = cur_kernel.initial_state(d)
                        cur_group = group
                    cur_key = key
                    run_n = 0
                    run_d = d
                state = cur_kernel.fold(state, X, labels[a:b])
                run_n += b - a
        if cur_key is not None:
            emit(cur_key, state, run_n, run_d)
        if key_types is not None and out["n_rows"]:
            yield flush_rows()

    return run


def arrange_for_fold(examples: DataFrame, group_cols, order_cols,
                     num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by group and sort each partition by (group, order):
    the layout :func:`ordered_fold` folds.  Persist the result to fold the
    same rows several times (one pass per epoch) with a single shuffle."""
    group_cols = _col_names(group_cols)
    if group_cols:
        data = (examples.repartition(num_partitions, *group_cols) if num_partitions
                else examples.repartition(*group_cols))
    else:
        data = examples.repartition(1)
    return data.sortWithinPartitions(*group_cols, *order_cols)


def ordered_fold(examples: DataFrame, group_cols, order_cols, kernel, *, seg_cols=(),
                 init_state=None, init_col: str | None = None,
                 num_partitions: int | None = None, arranged: bool = False) -> DataFrame:
    """Fold each group's rows in ``order_cols`` order through ``kernel``.

    ``examples`` needs ``features array<double>`` and ``label double``.
    ``seg_cols`` (a prefix of ``order_cols``) mark points inside a group
    where the state is reported without being reset, e.g. block ends of one
    serial chain.  For affine kernels the state is the flat affine map of the
    rows; for serial kernels it is the state vector after the rows, starting
    from the group's ``init_col`` value when given and not null, else from
    ``init_state`` (zeros when omitted).

    ``arranged=True`` means the rows already come from
    :func:`arrange_for_fold` with the same group and order columns.

    Returns ``group_cols + seg_cols + [n_rows, d, state]``.
    """
    spark = examples.sparkSession
    ship_package(spark)
    group_cols = _col_names(group_cols)
    seg_cols = [c for c in seg_cols if c not in group_cols]
    key_cols = group_cols + seg_cols
    order = [c for c in order_cols if c not in key_cols]
    cols = list(dict.fromkeys(key_cols + order + ["features", "label"]
                              + ([init_col] if init_col else [])))
    data = examples.select(*cols)
    if not arranged:
        data = arrange_for_fold(data, group_cols, order_cols, num_partitions)
    affine = getattr(kernel, "kind", "") == "affine"
    fn = _fold_partition_fn(key_cols, len(group_cols), kernel, init_state, affine, init_col)
    in_schema = {f.name: f.dataType for f in examples.schema.fields}
    out_fields = [T.StructField(c, in_schema[c]) for c in key_cols]
    out_fields += [T.StructField("n_rows", T.LongType()), T.StructField("d", T.IntegerType()),
                   T.StructField("state", T.ArrayType(T.DoubleType()))]
    return data.mapInArrow(fn, T.StructType(out_fields))


def arrange_by_range(examples: DataFrame, group_cols, order_cols, parts: int | None = None) -> DataFrame:
    """Rows in (group, order) order over even partitions, with the partition's
    number as ``chunk``: a group's chunks follow each other in visit order."""
    order = list(dict.fromkeys([*group_cols, *order_cols]))
    dealt = examples.repartitionByRange(*([parts] if parts else []), *order)
    return dealt.sortWithinPartitions(*order).withColumn("chunk", F.spark_partition_id().cast("bigint"))


def _in_chunk_order(maps: DataFrame, group_cols) -> DataFrame:
    dealt = maps.repartition(*group_cols) if group_cols else maps.repartition(1)
    return dealt.sortWithinPartitions(*group_cols, "chunk")


def _as_map(flat) -> np.ndarray:
    side = math.isqrt(len(flat))
    return np.asarray(flat, dtype=float).reshape(side, side)


def _keys(batch: pa.RecordBatch, group_cols) -> list[tuple]:
    return list(zip(*[batch.column(c).to_pylist() for c in group_cols])) if group_cols else [()] * batch.num_rows


def _united(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The consecutive maps of one group as one row."""
    whole = compose([_as_map(m) for m in rows.column("state").to_pylist()]).ravel().tolist()
    new = {"n_rows": sum(rows.column("n_rows").to_pylist()), "state": whole}
    return pa.RecordBatch.from_arrays(
        [pa.array([new[f.name]], f.type) if f.name in new else rows.column(f.name).slice(0, 1)
         for f in rows.schema], schema=rows.schema)


def compose_maps(maps: DataFrame, group_cols) -> DataFrame:
    """One map per group from those of its chunks; groups of one chunk pass."""
    ship_package(maps.sparkSession)

    def run(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            keys = _keys(batch, group_cols)
            first = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]] + [len(keys)]
            runs = list(zip(first, first[1:]))
            alone = np.zeros(len(keys), dtype=bool)
            alone[[a for a, b in runs[:-1] if b == a + 1]] = True
            yield batch.filter(pa.array(alone))
            for a, b in runs[:-1]:
                if b > a + 1:
                    yield _united(batch.slice(a, b - a))
            # The last group may go on in the next batch.
            last = _united(batch.slice(runs[-1][0]))
        if last is not None:
            yield last

    return _in_chunk_order(maps, group_cols).mapInArrow(run, maps.schema).drop("chunk")


def affine_fold(examples: DataFrame, group_cols, order_cols, kernel, *, parts: int | None = None) -> DataFrame:
    """One affine map per group for an affine kernel, exactly equal to
    folding the group's rows serially in ``order_cols`` order.

    ``parts`` is the number of tasks, by default the session's number of shuffle
    partitions.  Returns ``group_cols + [n_rows, d, state]`` where ``state`` is the
    flat map."""
    group_cols = _col_names(group_cols)
    arranged = arrange_by_range(examples, group_cols, order_cols, parts)
    return compose_maps(ordered_fold(arranged, group_cols + ["chunk"], order_cols, kernel, arranged=True), group_cols)


def _apply_fn(group_cols, kernel, state_cols, with_init):
    def run(pdf_iter):
        import pandas as pd
        for pdf in pdf_iter:
            rows = {c: [] for c in group_cols}
            rows["n_rows"], rows["d"] = [], []
            for sc in state_cols:
                rows[sc] = []
            for rec in pdf.itertuples(index=False):
                rec = rec._asdict()
                d = int(rec["d"])
                arr = np.asarray(rec["state"], dtype=float)
                D = int(round(math.sqrt(arr.size)))
                M = arr.reshape(D, D)
                w0 = v0 = None
                if with_init:
                    iw = rec.get("init_weights")
                    iv = rec.get("init_velocity")
                    if iw is not None and not (isinstance(iw, float) and math.isnan(iw)):
                        w0 = np.asarray(iw, dtype=float)
                    if iv is not None and not (isinstance(iv, float) and math.isnan(iv)):
                        v0 = np.asarray(iv, dtype=float)
                s = M @ kernel.initial_state(d, w0, v0)
                parts = kernel.split_state(s, d)
                for c in group_cols:
                    rows[c].append(rec[c])
                rows["n_rows"].append(int(rec["n_rows"]))
                rows["d"].append(d)
                for sc in state_cols:
                    rows[sc].append(parts[sc].tolist())
            yield pd.DataFrame(rows)
    return run


def apply_maps(maps: DataFrame, group_cols, kernel, init: DataFrame | None = None) -> DataFrame:
    """Final state per group: the group's map applied to its initial state.

    ``init`` (optional) holds ``group_cols + [init_weights, init_velocity]``;
    groups without a row there start from zero.  Returns
    ``group_cols + [n_rows, d, weight(, velocity)]`` with array columns."""
    spark = maps.sparkSession
    ship_package(spark)
    group_cols = _col_names(group_cols)
    data = maps
    if init is not None:
        data = maps.join(init, group_cols, "left")
    state_cols = ["weight"] + (["velocity"] if kernel.name == "momentum" else [])
    fields = [maps.schema[c] for c in group_cols] + [
        T.StructField("n_rows", T.LongType()), T.StructField("d", T.IntegerType())]
    fields += [T.StructField(sc, T.ArrayType(T.DoubleType())) for sc in state_cols]
    return data.mapInPandas(_apply_fn(group_cols, kernel, state_cols, init is not None),
                            T.StructType(fields))


def explode_state(df: DataFrame, group_cols, value_cols, dim_name: str = "dim") -> DataFrame:
    """Array state columns to one row per (group, dim)."""
    first = value_cols[0]
    exploded = df.select(*group_cols, *[c for c in df.columns if c not in group_cols
                                        and c not in value_cols],
                         F.posexplode(first).alias(dim_name, f"_{first}"),
                         *[F.col(c).alias(f"_arr_{c}") for c in value_cols[1:]])
    out = exploded.withColumnRenamed(f"_{first}", first)
    for c in value_cols[1:]:
        out = out.withColumn(c, F.col(f"_arr_{c}")[F.col(dim_name)]).drop(f"_arr_{c}")
    return out.withColumn(dim_name, F.col(dim_name).cast("int"))


def chunk_start_states(examples: DataFrame, group_cols, order_cols, kernel, *,
                       parts: int | None = None, init: DataFrame | None = None):
    """Cut groups into chunks of their visit order and compute, for each
    chunk, the SGD weights in force when its first row is reached (the
    composed maps of all earlier chunks applied to the group's start).

    Returns the examples with ``chunk`` and ``start_weights``, and the persisted
    table behind them, for the caller to release.  A per-row scan that needs the
    running weights (e.g. scoring each row before learning from it) can then run on
    every chunk in parallel from its start.
    ``init`` holds ``group_cols + [init_weights]``; other groups start at 0."""
    ship_package(examples.sparkSession)
    group_cols = _col_names(group_cols)
    arranged = arrange_by_range(examples, group_cols, order_cols, parts).persist()
    maps = ordered_fold(arranged, group_cols + ["chunk"], order_cols, kernel, arranged=True)
    if init is None:
        maps = maps.withColumn("init_weights", F.lit(None).cast("array<double>"))
    else:
        maps = maps.join(init.select(*group_cols, "init_weights"), group_cols, "left")
    schema = T.StructType([maps.schema[c] for c in group_cols + ["chunk"]]
                          + [T.StructField("start_weights", T.ArrayType(T.DoubleType()))])

    def run(batches):
        current, state = None, None
        for batch in batches:
            starts = []
            columns = (batch.column(c).to_pylist() for c in ("d", "state", "init_weights"))
            for key, d, flat, begin in zip(_keys(batch, group_cols), *columns):
                if key != current:
                    current, state = key, kernel.initial_state(d, begin)
                starts.append(kernel.split_state(state, d)["weight"].tolist())
                state = _as_map(flat) @ state
            yield pa.record_batch([*[batch.column(c) for c in group_cols + ["chunk"]],
                                   pa.array(starts, pa.list_(pa.float64()))], names=schema.names)

    starts = _in_chunk_order(maps, group_cols).mapInArrow(run, schema)
    return arranged.join(starts, group_cols + ["chunk"], "left"), arranged
