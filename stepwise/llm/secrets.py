"""Finding secrets in texts, with a random forest to drop false findings.

Every long run of key characters is a candidate, and so is a short one that is
assigned to a name.  Most are not secrets but words, numbers, addresses or
checksums.  A random forest tells them apart by the candidate's length, how its characters follow each other, how much
of it dictionary words cover, the path it comes from and the words beside it.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import annotated

LEAST_CHARS, LEAST_ASSIGNED_CHARS = 12, 4
BESIDE_CHARS = 40
_CHARS = "[A-Za-z0-9_+/.@-]"
#: An equals sign parts a name from its value, unless it ends the run as padding.
_CANDIDATE = re.compile(
    rf"""(?<!{_CHARS})(?:{_CHARS}{{{LEAST_CHARS},}}+"""
    rf"""|(?:(?<=[=:])|(?<=[=:][\s"'])|(?<=[=:]\s["'])){_CHARS}{{{LEAST_ASSIGNED_CHARS},}}+)(?:={{1,2}}(?![\w+/=.@-]|["'][\w+/.@-]))?""")
_LETTERS = re.compile("[a-z]{4,}")
_WORD = re.compile(r"\w+|[=:]")
#: Hashed places for the two words before, the word after, and the path.
_BUCKETS = (24, 12, 8)
FINDING = "first bigint, end bigint, value string, before string, after string"


def candidates(text: str) -> Iterator[dict]:
    """The candidates of a text with their places and what stands beside them."""
    for found in _CANDIDATE.finditer(text):
        a, b = found.span()
        yield {"first": a, "end": b, "value": found.group(), "before": text[max(0, a - BESIDE_CHARS):a],
               "after": text[b:b + BESIDE_CHARS]}


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def _place(word: str, places: int) -> list[float]:
    held = [0.0] * places
    if word:
        held[zlib.crc32(word.lower().encode()) % places] = 1.0
    return held


def covered(value: str, dictionary: frozenset[str]) -> float:
    """The share of a candidate's characters that dictionary words cover, taking
    the longest word at each place."""
    chars = 0
    for run in _LETTERS.findall(value.lower()):
        at = 0
        while at <= len(run) - 4:
            size = next((n for n in range(min(16, len(run) - at), 3, -1) if run[at:at + n] in dictionary), 0)
            chars += size
            at += size or 1
    return chars / len(value)


def features(value: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    kinds = [_kind(c) for c in value]
    steps = Counter(pairwise(kinds))
    n = len(value)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(value).values())
    earlier, later = _WORD.findall(before)[-2:], _WORD.findall(after)[:1]
    sides = [max(p) for p in zip(*(_place(w, _BUCKETS[0]) for w in earlier or [""]))]
    return [float(n), entropy, *(steps[a, b] / max(1, n - 1) for a in range(4) for b in range(4)),
            covered(value, dictionary), *sides, *_place("".join(later), _BUCKETS[1]), *_place(path, _BUCKETS[2])]


def read_dictionary(pieces_file: str) -> frozenset[str]:
    """Words of a public vocabulary: its pieces that begin a word."""
    with open(pieces_file, "rb") as lines:
        pieces = (base64.b64decode(line.split()[0]) for line in lines)
        return frozenset(p[1:].decode().lower() for p in pieces if re.fullmatch(rb" [A-Za-z]{4,16}", p))


def findings(docs: DataFrame, path: Column, keep: list[str]) -> DataFrame:
    """One row per candidate: struct ``row`` with the columns ``keep``, ``path``
    and the fields of ``FINDING``.  Null and empty texts have none."""

    def work(values: list[str]) -> pa.StructArray:
        kind = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                          ("before", pa.string()), ("after", pa.string())])
        return pa.StructArray.from_arrays([pa.array([list(candidates(v)) for v in values], pa.list_(kind))], ["found"])

    named = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"),
                        F.coalesce(path.cast("string"), F.lit("")).alias("path"), docs["text"].alias("text"))
    found = annotated(named, F.coalesce(named["text"].cast("string"), F.lit("")), work,
                      f"found array<struct<{FINDING.replace(' ', ':').replace(',:', ',')}>>", ["row", "path"])
    return found.select("row.row", "row.path", F.explode("result.found").alias("found")).select("row", "path", "found.*")


def _with_features(found: DataFrame, dictionary_file: str) -> DataFrame:
    dictionary = found.sparkSession.sparkContext.broadcast(read_dictionary(dictionary_file))

    def work(values: list[dict]) -> pa.StructArray:
        rows = [features(v["value"], v["before"], v["after"], v["path"], dictionary.value) for v in values]
        return pa.StructArray.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["features"])

    value = F.struct(*[F.coalesce(found[c], F.lit("")).alias(c) for c in ("value", "before", "after", "path")])
    made = annotated(found, value, work, "features array<double>", found.columns)
    return made.select("row.*", array_to_vector("result.features").alias("features"))


def trained(labelled: DataFrame, dictionary_file: str, most_rows: int = 50_000) -> RandomForestClassificationModel | None:
    """Learn from ``labelled``: findings with ``is_secret``.  Of more than
    ``most_rows`` false ones about that many are taken, by a hash of the finding;
    without both kinds there is nothing to learn."""
    known = labelled.where("is_secret is not null")
    sizes = {r["is_secret"]: r["count"] for r in known.groupBy("is_secret").count().collect()}
    if len(sizes) < 2:
        return None
    per_million = {kind: int(1e6 * min(1.0, most_rows / n)) for kind, n in sizes.items()}
    chosen = known.where(F.pmod(F.xxhash64("value", "before"), F.lit(1_000_000)) < F.when(
        F.col("is_secret"), per_million[True]).otherwise(per_million[False]))
    rows = _with_features(chosen, dictionary_file).select("features", F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=7, featureSubsetStrategy="sqrt").fit(rows)


def judged(found: DataFrame, model: RandomForestClassificationModel | None, dictionary_file: str) -> DataFrame:
    """Add ``score``, the forest's share of votes for a secret, to findings.
    Without a model every finding stays, with score 1."""
    if model is None:
        return found.withColumn("score", F.lit(1.0))
    scored = model.transform(_with_features(found, dictionary_file))
    return scored.select(*found.columns, F.get(vector_to_array("probability"), 1).alias("score"))


def default_dictionary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
