"""Session helpers: local sessions, the shared checkpoint folder and shipping
this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIP_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "stepwise") -> SparkSession:
    """A local session configured the way the library expects: AQE on, UTC,
    Arrow transfer, no web UI."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a directory already given to
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    private folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stepwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession) -> str | None:
    """Where jobs write their model, trace and quarantine tables, if anywhere.

    Set ``stepwise.output.dir`` on the session to have jobs write them."""
    value = spark.conf.get("stepwise.output.dir", None)
    return value or None


def ship_package(spark: SparkSession) -> None:
    """Make ``stepwise`` importable on Python workers (once per context)."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        zip_dir = tempfile.mkdtemp(prefix="stepwise-pkg-")
        zip_path = os.path.join(zip_dir, "stepwise.zip")
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, dirs, files in os.walk(pkg_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for fname in files:
                    if fname.endswith(".py"):
                        full = os.path.join(base, fname)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(zip_path)
        _SHIPPED.add(key)
