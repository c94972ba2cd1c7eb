"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps the column
types stable across files and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "points": "row_id bigint, x1 double, x2 double, y double",
    "samples": ("sample_id bigint, series_id bigint, ts timestamp, ingest_ts timestamp, "
                "features array<double>, label double"),
    "series": ("series_id bigint, series_name string, n_features int, owner string, "
               "created_ts timestamp"),
    "models": ("snapshot_id bigint, series_id bigint, method string, version int, "
               "weights array<double>, velocity array<double>, trained_through timestamp, "
               "saved_ts timestamp"),
    "packed_blocks": ("block_id bigint, series_id bigint, sent_ts timestamp, "
                      "rows array<struct<row_id:bigint,features:array<double>,label:double>>"),
    "runs": ("run_id bigint, method string, alpha double, beta double, epochs int, "
             "n_blocks int, rate double, seed bigint, carry_gradient boolean, "
             "float32_scale boolean"),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": ("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
               "value double, props string"),
    "lineitem": ("l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                 "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                 "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
               "o_orderdate timestamp_ntz, o_orderpriority string"),
    "customer": ("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                 "c_mktsegment string"),
    "part": ("p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
             "p_retailprice double"),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet.

    Any other error, such as a storage failure or a damaged file, is raised: a
    table that can't be read must not be taken for one that doesn't exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
