"""Jobs over the raw flat points ``(row_id, x1, x2, y)``.

Valid points: x1, x2 and y non-null and finite, one row per ``row_id``;
x = (x1, x2) with no intercept.  Blocks: ``ord = h(seed:row_id)``,
``block_id = ord mod n_blocks`` (seed 42 and 10 blocks unless a run says
otherwise); rows are visited by ``(block_id, ord, row_id)``.

Every trainer job quarantines invalid rows and writes its model and trace
when the session names an output folder (``stepwise.output.dir``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.blocks import preview as top_rows
from stepwise.operators.folds import arrange_by_range, arrange_for_fold, compose_maps, ordered_fold
from stepwise.functions.hashing import poisson_multiplicity, seeded_hash
from stepwise.operators.blocks import resample_uniform
from stepwise.operators.kernels import JointKernel, KernelByGroup, MomentumKernel, NormalizedKernel, SGDKernel
from stepwise.operators.trainers import (Fit, batch_from_moments, block_maps, collected_maps, refine_divergence,
                                         blocks_from_moments, collect_moments, fit_batch,
                                         fit_minibatch, fit_minibatch_resampled, fit_momentum,
                                         fit_normalized_averaged, fit_sgd, mse_of_models,
                                         run_affine_epochs, trace_frame, weights_frame)
from stepwise.plans.common import write_table
from stepwise.session import scratch_path
from stepwise.sources import points as P
from stepwise.sources.runs import read_runs, validate_runs
from stepwise.sources.tables import read_if_written

D = 2
SEED = 42
N_BLOCKS = 10


def _points(spark, base_dir):
    return P.read_points(spark, base_dir)


def clean_examples(spark: SparkSession, base_dir: str, seed=SEED, n_blocks=N_BLOCKS) -> DataFrame:
    return P.points_examples(_points(spark, base_dir), seed, n_blocks)


def _quarantine(spark, base_dir, job):
    write_table(spark, P.points_quarantine(_points(spark, base_dir)), f"{job}_quarantine")


def points_ingest_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical example table of valid points with hash block and order."""
    ex = clean_examples(spark, base_dir)
    _quarantine(spark, base_dir, "points_ingest_clean")
    path = write_table(spark, ex, "points_examples")
    return spark.read.parquet(path)


def points_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows per validation status."""
    return P.points_quality_report(_points(spark, base_dir))


def least_squares(ex: DataFrame, d: int = D):
    """Exact least-squares weights from one moments pass (normal equations
    solved on the driver; d x d)."""
    mom = collect_moments(ex, d)
    if not mom:
        return None
    n, xtx, xty, _ = mom[()]
    w, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return w


def points_least_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """w* minimising the squared error on valid points, and its MSE."""
    ex = clean_examples(spark, base_dir).persist()
    try:
        w = least_squares(ex)
        mse = mse_of_models(ex, {"ls": w})["ls"]
    finally:
        ex.unpersist()
    return spark.createDataFrame([(i, float(v), mse) for i, v in enumerate(w.tolist())],
                                 "dim int, weight double, mse double")


def points_learned_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """A model judged only by its training error: the exact least-squares fit."""
    w = least_squares(clean_examples(spark, base_dir))
    return weights_frame(spark, w)


def _finish(spark, base_dir, job, fit: Fit, velocity=False, with_block=True):
    _quarantine(spark, base_dir, job)
    model = weights_frame(spark, fit.weights, fit.velocity if velocity else None)
    write_table(spark, model, f"{job}_model")
    write_table(spark, trace_frame(spark, fit, with_block=with_block), f"{job}_trace")
    return model


def points_batch_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten full-batch steps of 0.1 from zero."""
    fit = fit_batch(clean_examples(spark, base_dir), D, 0.1, 10)
    return _finish(spark, base_dir, "points_batch_gd", fit, with_block=False)


def points_sgd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-wise SGD, step 0.01, three epochs over the hash blocks."""
    fit = fit_sgd(clean_examples(spark, base_dir), D, 0.01, 3, N_BLOCKS)
    return _finish(spark, base_dir, "points_sgd", fit)


def points_minibatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mean-gradient step of 0.1 per hash block, three epochs."""
    fit = fit_minibatch(clean_examples(spark, base_dir), D, 0.1, 3, N_BLOCKS)
    return _finish(spark, base_dir, "points_minibatch", fit)


def points_minibatch_resampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """One step of 0.1 per block visit on a fresh Poisson(30) resample."""
    fit = fit_minibatch_resampled(clean_examples(spark, base_dir), D, 0.1, 3, N_BLOCKS,
                                  rate=30.0, seed=SEED)
    return _finish(spark, base_dir, "points_minibatch_resampled", fit)


def points_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-wise momentum, step 0.001, beta 0.9, three epochs."""
    fit = fit_momentum(clean_examples(spark, base_dir), D, 0.001, 0.9, 3, N_BLOCKS)
    return _finish(spark, base_dir, "points_momentum", fit, velocity=True)


def points_normalized_averaged(spark: SparkSession, base_dir: str, n_blocks: int = N_BLOCKS) -> DataFrame:
    """The normalised step 0.0025 with blocks trained side by side and averaged
    after each of three epochs."""
    fit = fit_normalized_averaged(clean_examples(spark, base_dir, n_blocks=n_blocks), D, 0.0025, 3, n_blocks)
    return _finish(spark, base_dir, "points_normalized_averaged", fit, with_block=False)


# --- optimiser runs -------------------------------------------------------

def _per_run(examples: DataFrame, runs: list[dict], with_epochs: bool = False) -> DataFrame:
    """Each example once per run (the run list is a small validated config
    list expanded with a generator, no join), with that run's hash block,
    order and, optionally, one copy per epoch."""
    cfg = F.array(*[F.struct(F.lit(int(r["run_id"])).alias("run_id"),
                             F.lit(int(r["seed"])).alias("seed"),
                             F.lit(int(r["n_blocks"])).alias("n_blocks"),
                             F.lit(int(r["epochs"])).alias("epochs")) for r in runs])
    x = examples.select("row_id", "features", "label", F.explode(cfg).alias("cfg"))
    ordc = seeded_hash(F.col("cfg.seed"), F.col("row_id"))
    out = x.select("row_id", "features", "label", F.col("cfg.run_id").alias("run_id"),
                   ordc.alias("ord"), F.col("cfg.n_blocks").alias("_nb"),
                   F.col("cfg.seed").alias("_seed"), F.col("cfg.epochs").alias("_epochs"))
    out = out.withColumn("block_id", F.pmod(F.col("ord"), F.col("_nb").cast("bigint")).cast("int"))
    if with_epochs:
        out = out.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_epochs"))))
    return out


def _by_layout(runs: list[dict]) -> tuple[list[dict], dict[int, list[dict]]]:
    """The distinct ways in which runs lay rows out in blocks, each as a run of
    its own, and the runs that share it."""
    members: dict[tuple, list[dict]] = {}
    for r in runs:
        members.setdefault((int(r["seed"]), int(r["n_blocks"])), []).append(r)
    layouts = [{"run_id": i, "seed": seed, "n_blocks": n, "epochs": 1} for i, (seed, n) in enumerate(members)]
    return layouts, dict(enumerate(members.values()))


FAMILY_JOBS = 3


def fit_runs(valid_points: DataFrame, runs: list[dict], locate_divergence: bool = False,
             parts: int | None = None) -> dict:
    """Fit validated run configurations on valid points, one pass per method
    family rather than one per run: batch runs share one moments aggregate;
    mini-batch runs one aggregate keyed by (run, block); resampled runs one
    keyed by (run, epoch, block); SGD and momentum runs one affine fold, and
    normalised runs one serial fold per epoch whose end weights are averaged,
    over one copy of the rows for each distinct seed and number of blocks.  With
    ``locate_divergence`` a diverged SGD or momentum run is replayed to find
    the first block in which a single row update left the bound.  The family
    jobs are independent and are submitted a few at a time."""
    ex = valid_points.select("row_id", F.array("x1", "x2").alias("features"),
                             F.col("y").alias("label"))
    fam = {}
    for r in runs:
        fam.setdefault(r["method_norm"], []).append(r)
    affine = [r for m in ("sgd", "momentum") for r in fam.get(m, [])]

    def batch_runs():
        fits = {}
        mom = collect_moments(ex, D)
        for r in fam["batch"]:
            fits[r["run_id"]] = batch_from_moments(
                mom, D, float(r["alpha"]), int(r["epochs"]),
                carry_gradient=bool(r["carry_gradient"]), float32_scale=bool(r["float32_scale"]))
        return fits

    def minibatch_runs():
        fits = {}
        rs = fam["minibatch"]
        mom = collect_moments(_per_run(ex, rs), D, ["run_id", "block_id"])
        for r in rs:
            sub = {(b,): v for (rid, b), v in mom.items() if rid == r["run_id"]}
            fits[r["run_id"]] = blocks_from_moments(sub, D, float(r["alpha"]), int(r["epochs"]),
                                                    int(r["n_blocks"]))
        return fits

    def resampled_runs():
        fits = {}
        rs = fam["minibatch_resampled"]
        per = _per_run(ex, rs, with_epochs=True)
        per = per.withColumn("_u", resample_uniform(F.col("row_id"), F.col("_seed"),
                                                    F.col("epoch")))
        mult = None
        for r in rs:
            m = poisson_multiplicity(F.col("_u"), float(r["rate"]))
            mult = (F.when(F.col("run_id") == int(r["run_id"]), m) if mult is None
                    else mult.when(F.col("run_id") == int(r["run_id"]), m))
        per = per.withColumn("multiplicity", mult).where(F.col("multiplicity") > 0)
        mom = collect_moments(per, D, ["run_id", "epoch", "block_id"], weight_col="multiplicity")
        for r in rs:
            sub = {(e, b): v for (rid, e, b), v in mom.items() if rid == r["run_id"]}
            fits[r["run_id"]] = blocks_from_moments(
                sub, D, float(r["alpha"]), int(r["epochs"]), int(r["n_blocks"]),
                keyed_by_epoch=True, method="minibatch_resampled")
        return fits

    def affine_runs():
        fits = {}
        kernels = {int(r["run_id"]): (SGDKernel(float(r["alpha"])) if r["method_norm"] == "sgd"
                                      else MomentumKernel(float(r["alpha"]), float(r["beta"])))
                   for r in affine}
        layouts, members = _by_layout(affine)
        joint = {i: JointKernel([kernels[int(r["run_id"])] for r in rs]) for i, rs in members.items()}
        group, order = ["run_id", "block_id"], ["ord", "row_id"]
        folded = ordered_fold(arrange_by_range(_per_run(ex, layouts), group, order, parts), [*group, "chunk"], order,
                              KernelByGroup(joint), arranged=True)
        own_maps = F.coalesce(*[F.when(F.col("run_id") == i, F.array(*[
            F.struct(F.lit(int(r["run_id"])).alias("run_id"),
                     F.slice("state", own.start + 1, own.stop - own.start).alias("state"))
            for r, own in zip(rs, joint[i].slices(D))])) for i, rs in members.items()])
        maps = collected_maps(compose_maps(
            folded.select("block_id", "chunk", "n_rows", "d", F.explode(own_maps).alias("own"))
            .select("own.run_id", "block_id", "chunk", "n_rows", "d", "own.state"), group), group)
        for r in affine:
            kernel = kernels[int(r["run_id"])]
            sub = {b: v for (k, b), v in maps.items() if k == int(r["run_id"])}
            epoch_range = range(1, int(r["epochs"]) + 1)
            fit = run_affine_epochs(sub, kernel, D, epoch_range, int(r["n_blocks"]), method=r["method_norm"])
            if fit.diverged and locate_divergence:
                blocked = _per_run(ex, [r]).drop("run_id")
                fit = refine_divergence(fit, blocked, kernel, sub, D, epoch_range, int(r["n_blocks"]))
            fits[r["run_id"]] = fit
        return fits

    def normalized_runs():
        fits = {r["run_id"]: Fit("normalized", np.zeros(D)) for r in fam["normalized"]}
        layouts, members = _by_layout(fam["normalized"])
        group, order = ["run_id", "block_id"], ["ord", "row_id"]
        arranged = arrange_for_fold(_per_run(ex, layouts), group, order).persist()
        try:
            for e in range(1, max(int(r["epochs"]) for r in fam["normalized"]) + 1):
                training = {i: [r for r in rs if int(r["epochs"]) >= e] for i, rs in members.items()}
                training = {i: rs for i, rs in training.items() if rs}
                joint = {i: JointKernel([NormalizedKernel(float(r["alpha"])) for r in rs]) for i, rs in training.items()}
                start = F.create_map(*[F.lit(v) for i, rs in training.items() for v in (
                    i, np.concatenate([fits[r["run_id"]].weights for r in rs]).tolist())])
                rows = arranged.where(F.col("run_id").isin(list(training))).withColumn("start", start[F.col("run_id")])
                ends = ordered_fold(rows, group, order, KernelByGroup(joint), init_col="start", arranged=True).collect()
                for i, rs in training.items():
                    blocks = sorted((b["block_id"], b["n_rows"], b["state"]) for b in ends if b["run_id"] == i)
                    for r, own in zip(rs, joint[i].slices(D)):
                        fit = fits[r["run_id"]]
                        if blocks:
                            fit.weights = (sum(n * np.array(state[own]) for _, n, state in blocks)
                                           / sum(n for _, n, _ in blocks))
                        fit.record(e, None, fit.weights)
        finally:
            arranged.unpersist()
        return fits

    jobs = []
    if "batch" in fam:
        jobs.append(batch_runs)
    if "minibatch" in fam:
        jobs.append(minibatch_runs)
    if "minibatch_resampled" in fam:
        jobs.append(resampled_runs)
    if affine:
        jobs.append(affine_runs)
    if "normalized" in fam:
        jobs.append(normalized_runs)
    fits = {}
    with ThreadPoolExecutor(max_workers=FAMILY_JOBS) as pool:
        for part in pool.map(lambda job: job(), jobs):
            fits.update(part)
    return fits


def _valid_runs(spark, base_dir):
    runs = validate_runs(read_runs(spark, base_dir))
    return runs, [r.asDict() for r in runs.where("valid").orderBy("run_id").collect()]


def run_all(spark: SparkSession, base_dir: str, locate_divergence: bool = False):
    """Fit every valid run; returns (runs frame, [(run, fit)], valid points)."""
    runs, valid = _valid_runs(spark, base_dir)
    vp = P.valid_points(_points(spark, base_dir)).persist()
    try:
        fits = fit_runs(vp, valid, locate_divergence)
    except BaseException:
        vp.unpersist()
        raise
    return runs, [(r, fits[r["run_id"]]) for r in valid], vp


def points_compare_runs_averaged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final weights, training MSE and divergence of every valid run."""
    runs, fits, vp = run_all(spark, base_dir)
    try:
        ex = vp.select(F.array("x1", "x2").alias("features"), F.col("y").alias("label"))
        mse = mse_of_models(ex, {r["run_id"]: f.final_weights() for r, f in fits})
    finally:
        vp.unpersist()
    rows = []
    for r, f in fits:
        w = f.final_weights()
        rows.append((int(r["run_id"]), r["method_norm"],
                     None if w is None else float(w[0]), None if w is None else float(w[1]),
                     None if w is None else mse[r["run_id"]], bool(f.diverged)))
    out = spark.createDataFrame(
        rows, "run_id bigint, method string, w1 double, w2 double, mse double, diverged boolean")
    write_table(spark, runs.where(~F.col("valid")).select("run_id", "method", "reason"),
                "points_compare_runs_quarantine")
    write_table(spark, out, "points_compare_runs_models")
    trace_rows = [(int(r["run_id"]), int(ep), None if b is None else int(b), i, float(v))
                  for r, f in fits for ep, b, w in f.trace for i, v in enumerate(w.tolist())]
    write_table(spark, spark.createDataFrame(
        trace_rows, "run_id bigint, epoch int, block_id int, dim int, weight double"),
        "points_compare_runs_trace")
    return out


def divergence_report_averaged(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every diverging run, the first epoch and block after which a
    weight was non-finite or above 1e6 in magnitude."""
    _, fits, vp = run_all(spark, base_dir, locate_divergence=True)
    vp.unpersist()
    rows = [(int(r["run_id"]), int(f.diverged_at[0]),
             None if f.diverged_at[1] is None else int(f.diverged_at[1]))
            for r, f in fits if f.diverged]
    return spark.createDataFrame(rows, "run_id bigint, epoch int, block_id int")


SWEEP_METHODS = ("batch", "sgd", "minibatch", "momentum", "normalized")
SWEEP_ALPHAS = (0.0001, 0.001, 0.01, 0.1, 1.0)


def alpha_sweep_points_averaged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every method at every step size: final training MSE and divergence.
    The 25 configurations run as one job per method family (see
    :func:`fit_runs`) and share one scoring pass."""
    configs = []
    for m in SWEEP_METHODS:
        for a in SWEEP_ALPHAS:
            configs.append({"run_id": len(configs), "method_norm": m, "alpha": a,
                            "beta": 0.9 if m == "momentum" else None,
                            "epochs": 10 if m == "batch" else 3, "n_blocks": N_BLOCKS,
                            "seed": SEED, "rate": None, "carry_gradient": False,
                            "float32_scale": False})
    vp = P.valid_points(_points(spark, base_dir)).persist()
    try:
        fits = fit_runs(vp, configs)
        ex = vp.select(F.array("x1", "x2").alias("features"), F.col("y").alias("label"))
        mse = mse_of_models(ex, {c["run_id"]: fits[c["run_id"]].final_weights() for c in configs})
    finally:
        vp.unpersist()
    rows = [(c["method_norm"], float(c["alpha"]),
             None if fits[c["run_id"]].diverged else mse[c["run_id"]],
             bool(fits[c["run_id"]].diverged)) for c in configs]
    return spark.createDataFrame(rows, "method string, alpha double, mse double, diverged boolean")


def training_loss_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training MSE of the points SGD job at w = 0 and after each epoch."""
    ex = clean_examples(spark, base_dir).persist()
    try:
        fit = fit_sgd(ex, D, 0.01, 3, N_BLOCKS)
        per_epoch = {0: np.zeros(D)}
        for ep, b, w in fit.trace:
            if b == N_BLOCKS - 1:
                per_epoch[int(ep)] = w
        mse = mse_of_models(ex, per_epoch)
    finally:
        ex.unpersist()
    return spark.createDataFrame([(e, mse[e]) for e in sorted(per_epoch)], "epoch int, mse double")


# the points jobs' own settings, as run configurations
STANDARD_RUNS = [
    {"method_norm": "batch", "alpha": 0.1, "epochs": 10},
    {"method_norm": "sgd", "alpha": 0.01, "epochs": 3},
    {"method_norm": "minibatch", "alpha": 0.1, "epochs": 3},
    {"method_norm": "minibatch_resampled", "alpha": 0.1, "epochs": 3, "rate": 30.0},
    {"method_norm": "momentum", "alpha": 0.001, "epochs": 3, "beta": 0.9},
    {"method_norm": "normalized", "alpha": 0.0025, "epochs": 3},
]


def standard_runs() -> list[dict]:
    """The six points trainers with their own step sizes, seed 42, 10 blocks."""
    out = []
    for i, r in enumerate(STANDARD_RUNS):
        cfg = {"run_id": i, "beta": None, "rate": None, "n_blocks": N_BLOCKS, "seed": SEED,
               "carry_gradient": False, "float32_scale": False}
        cfg.update(r)
        out.append(cfg)
    return out


def convergence_gap_averaged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each trainer's final weights from the least-squares
    optimum, and its excess training MSE.  The six trainers run as one job
    per method family and share one scoring pass with the optimum."""
    vp = P.valid_points(_points(spark, base_dir)).persist()
    try:
        ex = vp.select(F.array("x1", "x2").alias("features"), F.col("y").alias("label"))
        w_star = least_squares(ex)
        runs = standard_runs()
        fits = fit_runs(vp, runs)
        models = {r["method_norm"]: fits[r["run_id"]].weights for r in runs}
        models["_star"] = w_star
        mse = mse_of_models(ex, models)
    finally:
        vp.unpersist()
    rows = []
    for r in runs:
        k = r["method_norm"]
        gap = float(np.linalg.norm(np.asarray(models[k]) - w_star))
        excess = None if mse[k] is None else mse[k] - mse["_star"]
        rows.append((k, gap, excess))
    return spark.createDataFrame(rows, "method string, gap double, excess_mse double")


# --- checkpointed runs ----------------------------------------------------

def resumable_affine_run(spark: SparkSession, ex: DataFrame, kernel, d: int, epochs: int,
                         n_blocks: int, ckpt_dir: str, stop_after: int | None = None) -> dict:
    """Run an affine trainer epoch by epoch, checkpointing after each epoch.

    After epoch ``e`` the trace rows of that epoch are written to
    ``trace/epoch=e`` (overwriting any partial attempt) and then the state
    table ``state/epoch=e`` with the weights, velocity and epoch number.  A
    restart resumes after the last committed state, so no trace row is
    written twice or skipped.  The block maps are saved once and reused.
    All paths live under ``ckpt_dir``, a folder shared by the cluster."""
    maps_path = f"{ckpt_dir}/maps"
    state_dir = f"{ckpt_dir}/state"
    saved = read_if_written(spark, maps_path)
    if saved is None:
        maps_df = spark.createDataFrame(
            [(b, n, M.ravel().tolist()) for b, (n, M) in block_maps(ex, kernel).items()],
            "block_id int, n_rows bigint, state array<double>")
        maps_df.write.mode("overwrite").parquet(maps_path)
        saved = spark.read.parquet(maps_path)
    maps = {}
    for r in saved.collect():
        arr = np.asarray(r["state"], dtype=float)
        Dm = int(round(np.sqrt(arr.size)))
        maps[int(r["block_id"])] = (int(r["n_rows"]), arr.reshape(Dm, Dm))
    done = 0
    w = v = None
    states = read_if_written(spark, state_dir)
    if states is not None:
        last = states.orderBy(F.col("epoch").desc()).limit(1).collect()
        if last:
            done = int(last[0]["epoch"])
            w, v = list(last[0]["weights"]), last[0]["velocity"]
            v = None if v is None else list(v)
    for e in range(done + 1, epochs + 1):
        fit = run_affine_epochs(maps, kernel, d, [e], n_blocks, w, v)
        trace_frame(spark, fit).write.mode("overwrite").parquet(f"{ckpt_dir}/trace/epoch={e}")
        w = fit.weights.tolist()
        v = None if fit.velocity is None else fit.velocity.tolist()
        spark.createDataFrame([(w, v)], "weights array<double>, velocity array<double>") \
            .write.mode("overwrite").parquet(f"{state_dir}/epoch={e}")
        if stop_after is not None and e >= stop_after:
            return {"stopped_after": e, "weights": w, "velocity": v}
    return {"stopped_after": None, "weights": w, "velocity": v}


def read_resumed_trace(spark: SparkSession, ckpt_dir: str) -> DataFrame:
    """The trace written by :func:`resumable_affine_run`."""
    return spark.read.parquet(f"{ckpt_dir}/trace").select("epoch", "block_id", "dim", "weight")


def _resume_job(spark, base_dir, kernel, name, velocity):
    ex = clean_examples(spark, base_dir)
    ckpt = scratch_path(spark, name)
    resumable_affine_run(spark, ex, kernel, D, 3, N_BLOCKS, ckpt, stop_after=1)
    final = resumable_affine_run(spark, ex, kernel, D, 3, N_BLOCKS, ckpt)
    return weights_frame(spark, final["weights"], final["velocity"] if velocity else None)


def resume_sgd_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points SGD job stopped after epoch 1 and resumed from its checkpoint."""
    return _resume_job(spark, base_dir, SGDKernel(0.01), "resume_sgd", False)


def resume_momentum_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points momentum job stopped after epoch 1 and resumed; the
    checkpoint holds the velocity too."""
    return _resume_job(spark, base_dir, MomentumKernel(0.001, 0.9), "resume_momentum", True)


def fit_over_physical_partitions(spark: SparkSession, base_dir: str, n_blocks: int = N_BLOCKS,
                                 alpha: float = 0.01, epochs: int = 3) -> DataFrame:
    """SGD the way the notebooks literally block: a round-robin repartition
    into ``n_blocks`` partitions, each partition a block in whatever order its
    rows arrive, blocks trained one after another.  Each partition's affine
    map is built in its own task and the maps are applied in partition order,
    which equals training the partitions serially.  The result depends on
    the physical layout by design."""
    vp = P.valid_points(_points(spark, base_dir)).select(
        F.array("x1", "x2").alias("features"), F.col("y").alias("label"))
    parts = (vp.repartition(n_blocks)
             .withColumn("block_id", F.spark_partition_id())
             .withColumn("pos", F.monotonically_increasing_id()))
    kernel = SGDKernel(alpha)
    maps_df = ordered_fold(parts, ["block_id"], ["pos"], kernel)
    maps = {}
    for r in maps_df.collect():
        arr = np.asarray(r["state"], dtype=float)
        Dm = int(round(np.sqrt(arr.size)))
        maps[int(r["block_id"])] = (int(r["n_rows"]), arr.reshape(Dm, Dm))
    fit = run_affine_epochs(maps, kernel, D, range(1, epochs + 1), n_blocks)
    return trace_frame(spark, fit)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 smallest distinct row ids of points with values as stored."""
    return top_rows(_points(spark, base_dir).where(F.col("row_id").isNotNull()), "row_id", 20) \
        .select("row_id", "x1", "x2", "y")


def runs_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run configuration with its normalised method, verdict and reason."""
    return validate_runs(read_runs(spark, base_dir)).select("run_id", "method_norm", "valid",
                                                           "reason")



# Reference SQL (DuckDB) for the relational jobs, over views ``points`` and ``runs``.

POINT_STATUS_COUNTS_SQL = """
WITH per AS (
  SELECT row_id, count(*) AS c,
         any_value(CASE WHEN x1 IS NULL OR x2 IS NULL OR y IS NULL THEN 'null_value'
                        WHEN NOT (isfinite(x1) AND isfinite(x2) AND isfinite(y)) THEN 'non_finite'
                        ELSE 'valid' END) AS status
  FROM points GROUP BY row_id),
counts AS (
  SELECT status, count(*) AS n FROM per GROUP BY status
  UNION ALL SELECT 'repeated', sum(c - 1) FROM per)
SELECT s.status, coalesce(sum(counts.n), 0)::BIGINT AS n_rows
FROM (VALUES ('repeated'), ('null_value'), ('non_finite'), ('valid')) s(status)
LEFT JOIN counts ON counts.status = s.status
GROUP BY s.status
"""

CANONICAL_POINT_EXAMPLES_SQL = """
SELECT DISTINCT row_id, [x1, x2] AS features, y AS label,
       (('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT % 10)::INTEGER AS block_id,
       ('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT AS ord
FROM points
WHERE isfinite(x1) AND isfinite(x2) AND isfinite(y)
"""

FIRST_TWENTY_POINTS_SQL = """
SELECT row_id, any_value(x1) AS x1, any_value(x2) AS x2, any_value(y) AS y
FROM points WHERE row_id IS NOT NULL
GROUP BY row_id ORDER BY row_id LIMIT 20
"""

RUN_VERDICTS_SQL = """
WITH r AS (SELECT *, lower(trim(method)) AS method_norm FROM runs),
t AS (
  SELECT run_id, method_norm,
    CASE WHEN method_norm IS NULL OR method_norm NOT IN
              ('batch', 'sgd', 'minibatch', 'minibatch_resampled', 'momentum', 'normalized')
           THEN 'unknown_method'
         WHEN alpha IS NULL OR NOT (alpha > 0) THEN 'bad_alpha'
         WHEN epochs IS NULL OR epochs < 1 THEN 'bad_epochs'
         WHEN n_blocks IS NULL OR n_blocks < 1 THEN 'bad_blocks'
         WHEN method_norm = 'momentum' AND beta IS NULL THEN 'missing_beta'
         WHEN method_norm = 'minibatch_resampled' AND NOT coalesce(rate > 0, false) THEN 'bad_rate'
    END AS reason
  FROM r)
SELECT run_id, method_norm, reason IS NULL AS valid, reason FROM t
"""
