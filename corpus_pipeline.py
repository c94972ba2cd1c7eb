"""Turning raw documents into training sequences.

``STAGES`` run in order, each on what its predecessor kept: documents of poor
quality go, one document of each group of near duplicates stays, documents with
benchmark passages go, personal data is replaced, and the rest is packed.

Null texts count as empty and are near duplicates of one another.  Rows without a
``doc_id`` are never dropped as copies.  Columns of any other name pass through, and
without documents every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import decontamination, packing, pii, quality, simhash
from stepwise.llm.common import stored
from stepwise.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    scored = quality.scored(docs, read_table(spark, sf_dir, "labels"), keep=docs.columns)
    return scored.where(quality.is_good()).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and of rows that are
    repeated with their ``doc_id`` one."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    others = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    repeated = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated-documents")
    kept = docs.join(others, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages are a good part."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return hits.where(~decontamination.is_contaminated()).select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    found = pii.personal_data(docs)
    clean = found.select("row", F.when(F.col("row.text").isNotNull(), pii.sanitised(
        F.col("text"), F.col("spans"))).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean")}
    return clean.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(docs, packing.default_ranks_file())


STAGES = [
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is a table of its own."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
