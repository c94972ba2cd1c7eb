"""Exact medians per group, also of groups that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.plans.common import materialize


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: of an even count the mean of the middle two.

    All rows are brought in order by range, so a large group spreads over many
    tasks.  Counts per group and task then tell where the middle values stand, and
    only these are read."""
    in_order = rows.select(key, value).where(F.col(value).isNotNull()).repartitionByRange(key, value).sortWithinPartitions(key, value)
    in_order = materialize(rows.sparkSession, in_order.withColumn("at", F.monotonically_increasing_id()), "in-order")
    runs = in_order.groupBy(key, F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy(key)
    before = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = runs.select("first", "n", before.alias("before"), F.sum("n").over(group).alias("total"))
    middle = placed.select("*", F.explode(F.array(F.expr("(total - 1) div 2"), F.expr("total div 2"))).alias("rank"))
    at = (F.col("first") + F.col("rank") - F.col("before")).alias("at")
    wanted = middle.where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n"))).select(at)
    return in_order.join(wanted, "at").groupBy(key).agg(F.avg(value).alias("median"))
