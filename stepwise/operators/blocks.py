"""Blocking, packing, selection and resampling of example tables.

A *block* is a reproducible slice of the table: ``ord = h(seed:id)`` and
``block_id = ord mod n_blocks``.  Rows are visited in ``(block_id, ord, id)``
order, so results never depend on how the cluster splits the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.functions.hashing import block_of, poisson_multiplicity, seeded_hash, uniform_from_hash


def assign_blocks(df: DataFrame, id_col: str, seed=42, n_blocks=10) -> DataFrame:
    """Adds ``ord`` (bigint) and ``block_id`` (int); a per-row expression, so
    no shuffle and no dependence on partitioning."""
    ord_col = seeded_hash(seed, F.col(id_col))
    return df.withColumn("ord", ord_col).withColumn("block_id", block_of(F.col("ord"), n_blocks))


def pack_block_pages(examples: DataFrame, id_col: str = "row_id", page_bits: int = 8) -> DataFrame:
    """One record per page of a block, holding its rows sorted by ``(ord, row_id)``.

    A page is a range of ``ord``: its top ``page_bits`` of 32 bits.  Pages in order
    give the block in visit order, and hashing fills them evenly, so ``page_bits``
    sets how many rows a record holds: one bit more for twice the table."""
    page = F.shiftright("ord", 32 - page_bits).cast("int").alias("page")
    rows = F.struct(F.col("ord"), F.col(id_col).alias("row_id"), F.col("features"), F.col("label"))
    return examples.groupBy("block_id", page).agg(F.array_sort(F.collect_list(rows)).alias("rows"))


def select_block(examples: DataFrame, block_id: int) -> DataFrame:
    """The rows of one block: a filter on a deterministic column, so it runs
    before any shuffle."""
    return examples.where(F.col("block_id") == F.lit(int(block_id)))


def resample_uniform(id_col: F.Column, seed=42, epoch=1) -> F.Column:
    """``u = (h(seed:epoch:id) + 0.5) / 2^32`` of a row for one epoch."""
    epoch_part = epoch if isinstance(epoch, F.Column) else F.lit(str(epoch))
    return uniform_from_hash(seeded_hash(seed, epoch_part, id_col))


def resample(examples: DataFrame, id_col: str, rate: float, seed=42, epoch=1) -> DataFrame:
    """Adds ``multiplicity``: a reproducible sample with replacement in which
    each row appears Poisson(rate) times (zeros kept).  The uniform draw is
    bound to a column first so the CDF search reads it once."""
    with_u = examples.withColumn("_u", resample_uniform(F.col(id_col), seed, epoch))
    return with_u.withColumn("multiplicity", poisson_multiplicity(F.col("_u"), rate)).drop("_u")


def block_counts(examples: DataFrame, n_blocks: int) -> DataFrame:
    """Rows per block for every block id ``0..n_blocks-1``, zeros included.

    The aggregate runs map-side; the block list is a generated range of
    ``n_blocks`` rows joined on the block id."""
    spark = examples.sparkSession
    counts = examples.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = spark.range(n_blocks).select(F.col("id").cast("int").alias("block_id"))
    return ids.join(counts, "block_id", "left").select(
        "block_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def preview(df: DataFrame, order_col: str, k: int = 20) -> DataFrame:
    """The first ``k`` distinct rows by ``order_col`` (copies of a key are
    identical).

    Planned as top-``m`` queries (a per-partition top-m and a small merge),
    never a full sort or shuffle; ``m`` doubles only while copies crowd out
    distinct keys."""
    m = 2 * k
    while True:
        cand = df.orderBy(order_col).limit(m)
        cached = cand.select(order_col).collect()
        n_distinct = len({r[0] for r in cached})
        if n_distinct >= k or len(cached) < m:
            break
        m *= 2
    return cand.dropDuplicates([order_col]).orderBy(order_col).limit(k)
