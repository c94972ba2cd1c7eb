"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.session import checkpoint_root, scratch_path, ship_package

#: Maps A-Z to a-z and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_bytes(column: str = "text") -> Column:
    """The whole text as UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def in_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str | T.StructType) -> DataFrame:
    """Apply ``work`` to each Arrow batch of ``df``; batches are independent."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it
    back, so that later steps neither recompute it nor depend on an executor."""
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def annotated(df: DataFrame, value: Column, work: Callable[[list], pa.StructArray], result: str,
              keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` as struct ``row``, and beside it what
    ``work`` makes of each batch of ``value`` as struct ``result``.

    The struct keeps columns of any name apart from those of the result."""
    ship_package(df.sparkSession)
    source = df.select(F.struct(*[df[f"`{c}`"] for c in keep]).alias("row"), value.alias("value"))
    schema = T.StructType([source.schema["row"],
                           T.StructField("result", T.StructType.fromDDL(result))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column(0), work(batch.column(1).to_pylist())],
                                      names=["row", "result"])

    return source.mapInArrow(run, schema)
