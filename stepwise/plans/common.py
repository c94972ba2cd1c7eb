"""Small helpers shared by the jobs: writing model, trace and quarantine
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepwise.session import output_dir, scratch_path
from stepwise.sources.tables import read_if_written


def table_location(spark: SparkSession, name: str) -> str:
    """Where the side table ``name`` of a job goes: ``<stepwise.output.dir>/name``
    when the session names an output folder (tables persist across runs, so
    appends and merges see earlier runs), else a fresh folder under the shared
    checkpoint folder for this run only."""
    base = output_dir(spark)
    if base:
        return f"{base.rstrip('/')}/{name}"
    return scratch_path(spark, f"out-{name}")


def write_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite",
                partition_by=None) -> str:
    """Write ``df`` as Parquet to the table location of ``name``; returns the
    path written."""
    path = table_location(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_previous(spark: SparkSession, name: str) -> DataFrame | None:
    """The side table ``name`` written by earlier runs, when the session names
    a persistent output folder and the table exists."""
    base = output_dir(spark)
    if not base:
        return None
    return read_if_written(spark, f"{base.rstrip('/')}/{name}")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and read it back, so several consumers (a snapshot append and the job's
    result) share one computation and the lineage is cut."""
    path = scratch_path(spark, f"stage-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
