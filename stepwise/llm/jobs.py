"""The text operators applied to the tables of a folder.

Each job takes ``(spark, base_dir)`` and covers every row and the whole of each
text.  Where an operator returns texts, spans or token ids, the job condenses
them to counts and digests that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import (decontamination, html_text, infilling, language, likelihood, packing, pii, quality,
                          repeats, simhash, sketches, spelling)
from stepwise.sources.tables import read_table


def _held_out(parts: int = 5) -> Column:
    """Documents that no model learns from: one part of ``parts``, by a checksum
    of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality, learned from the labelled documents that are
    not held out."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    scores = quality.scored(docs, labels.where(~_held_out()), keep=["doc_id"])
    return scores.select("row.doc_id", "score").select(
        "doc_id", _held_out().alias("held_out"), "score", quality.is_good().cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.main_texts(read_table(spark, base_dir, "pages"), keep=["page_id", "url"])
    return found.select("row.*", "result.text", F.length("result.text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    found = language.identified(docs, docs.where(~_held_out()), language.default_pieces_file(),
                                keep=["doc_id"])
    return found.select("row.doc_id", "result.*").select(
        "doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    docs = read_table(spark, base_dir, "documents")
    return simhash.near_duplicates(docs, shingle=4, max_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat benchmark items, and how much of each they are."""
    hits = decontamination.benchmark_hits(read_table(spark, base_dir, "documents"),
                                          read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return hits.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), packing.default_ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's sketch, and how it tells the text from an edited copy
    and from the next document."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = sketches.edited_likeness(read_table(spark, base_dir, "documents"), ranges)
    return found.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and all places."""
    found = pii.personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    counts = [pii.count_of("base", kind).alias(f"n_{kind}") for kind in pii.PATTERNS]
    return found.select("row.doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that occurred before."""
    left = repeats.without_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document rearranged for learning to fill in the middle, with proof
    that the original can be rebuilt."""
    made = infilling.with_middles_last(read_table(spark, base_dir, "documents"), keep=["doc_id"]).select("row.doc_id", "result.*")
    back = infilling.restored(F.col("text"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is, learned from nine tenths of them."""
    found = likelihood.log_likelihoods(read_table(spark, base_dir, "documents"), ~_held_out(10), keep=["doc_id"])
    return found.select("row.doc_id", *found.columns[1:]).select(
        "doc_id", _held_out(10).alias("held_out"), *found.columns[1:])


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words are misspelt or rare forms of others."""
    return spelling.variants(spelling.words_of(read_table(spark, base_dir, "documents")))
