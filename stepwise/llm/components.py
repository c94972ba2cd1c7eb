"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import checkpoint_root


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_side(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def component_of(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the least of each
    component, which is the component's id.

    ``links`` has long columns ``a`` and ``b``.  Each turn halves the paths
    (alternating star contraction), so long chains need few turns.  Turns end
    in a checkpoint in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        stars = _smaller_side(_toward_minimum(stars)).checkpoint()
