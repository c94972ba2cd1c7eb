"""Bottom-k sketches of documents, as column expressions.

A sketch is the ascending array of the ``SKETCH_SIZE`` smallest distinct hashes
of a text's word shingles.  The sketch of two parts together is the bottom-k of
their sketches' union, so sketches merge in any order.  Two sketches estimate
how much their texts resemble or contain each other, and one sketch how many
distinct shingles its text has.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_HASHES = 2.0 ** 64


def word_hashes(text: Column) -> Column:
    """One hash per word; words are separated by ASCII white space."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_sketch(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of a text from its ``word_hashes``.  A text shorter than a
    shingle is one shingle; without words its sketch is empty.

    ``hashes`` should be a column of its own, as each shingle reads it."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))
    shingles = F.transform(starts, lambda word, i: F.xxhash64(
        word, *[F.get(hashes, i + n) for n in range(1, SHINGLE_WORDS)]))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together, from theirs."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two
    texts without words."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    width = F.element_at(sketch, -1).cast("double") + F.lit(_HASHES / 2)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(
        (size - 1) * F.lit(_HASHES) / width)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """A sketch as a string: its hashes in base64."""
    digits = F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def with_next(docs: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>``: the value of the document next in descending
    ``doc_id``; after the last comes the first.

    The ids are cut into ``ranges`` of about equally many rows.  Within one, a
    window finds the next row; the first row of each range also visits the
    range before it, to follow that range's last row.  Equal ids are ordered by
    the columns' values, and rows without an id come last.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(1, ranges + 1)]
    tops = docs.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0]
    tops = sorted(set(tops or []))
    if not tops:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = F.array(*[F.lit(t).cast("bigint") for t in tops])
    steps = [1 << n for n in reversed(range(len(tops).bit_length()))]
    own = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) < key, at + step).otherwise(at))
    placed = docs.withColumn("_range", own).withColumn("_visits", F.when(
        F.get(bounds, F.col("_range")) == key,
        F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")),
                F.struct(((F.col("_range") + 1) % len(tops)).alias("at"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")))))
    rows = placed.withColumn("_visit", F.explode("_visits"))
    order = Window.partitionBy("_visit.at").orderBy(
        "_visit.guest", F.desc(key), F.xxhash64(*columns))
    led = rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return led.where(~F.col("_visit.guest")).drop("_range", "_visits", "_visit")


def edited_likeness(docs: DataFrame, ranges: int) -> DataFrame:
    """Sketch each text and an edited copy of it, whose last half is replaced by
    the beginning of the next document's text (descending ``doc_id``).

    Returns ``doc_id, text, edited_text, sketch, edited_sketch, next_sketch``.
    A null text is an empty one."""
    texts = docs.select(F.col("doc_id").cast("bigint"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = (texts.withColumn("_hashes", word_hashes(F.col("text")))
           .select("doc_id", "text", shingle_sketch(F.col("_hashes")).alias("sketch")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = with_next(own, ["text", "sketch"], ranges).select(
        "doc_id", "text", "sketch", "next_sketch",
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring("next_text", F.lit(1), half)).alias("edited_text"))
    return edited.withColumn("_hashes", word_hashes(F.col("edited_text"))).select(
        "doc_id", "text", "edited_text", "sketch",
        shingle_sketch(F.col("_hashes")).alias("edited_sketch"), "next_sketch")
