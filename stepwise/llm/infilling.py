"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two random places between words.  Its parts are then put in an
order in which the middle comes last, with a marker before each part, so that
an ordinary left-to-right model sees what stands on both sides of it.

The cuts are ranks of words, while strings are cut at code points.  A skip list
over the words translates one to the other: every link knows how many words and
how many code points it passes, and a descent adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the next lane passes.
STRIDE = 16
ROWS_AT_ONCE = 500
RESULT = "text string, form string, n bigint, prefix_chars bigint, middle_chars bigint"


def word_widths(text: str) -> np.ndarray:
    """Code points of each word with the white space before it; white space at
    the end of the text is one more word."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (points == 32) | ((points >= 9) & (points <= 13))
    last = np.ones(len(points), bool)
    last[:-1] = ~space[:-1] & space[1:]
    return np.diff(np.flatnonzero(last) + 1, prepend=0)


@dataclass
class Lane:
    """Links that each pass some words (``units``) of some code points."""

    units: np.ndarray
    chars: np.ndarray


class SkipList:
    """Words by rank: lane 0 links every word to the next, and each lane above
    links every ``STRIDE``-th node of the one below."""

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        self.lanes = [Lane(np.ones(len(widths), np.int64), widths.astype(np.int64))]
        while len(self.lanes[-1].units) > STRIDE:
            below = self.lanes[-1]
            nodes = np.arange(0, len(below.units), STRIDE)
            self.lanes.append(Lane(np.add.reduceat(below.units, nodes), np.add.reduceat(below.chars, nodes)))

    def chars_before(self, rank: int) -> int:
        """Code points before the word of this rank: take links while they don't
        pass it, then go down a lane."""
        node = units = chars = 0
        for lane in reversed(self.lanes):
            node *= STRIDE
            while node < len(lane.units) and units + lane.units[node] <= rank:
                units += int(lane.units[node])
                chars += int(lane.chars[node])
                node += 1
        return chars


def draws(seed: int, key: Column) -> Column:
    """Four numbers below 2**32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])


def rearranged(text: str, h: list[int], share: int, suffix_first: int) -> tuple[str, str, int, int | None, int | None]:
    """The text for training, its form, its words, and the code points of its
    prefix and middle."""
    words = SkipList(word_widths(text))
    n = words.size
    if not text or h[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    start, end = (words.chars_before(rank) for rank in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h[3] % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, start, end - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, start, end - start


def with_middles_last(docs: DataFrame, keep: list[str], share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Struct ``row`` with the columns ``keep`` of ``docs``, and ``result``:
    ``text`` for training, its ``form``, the number ``n`` of words, and the code
    points of its prefix and middle.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of
    these with the suffix before the prefix (``spm``), the others in order
    (``psm``).  The rest is ``plain``: unchanged, without lengths of parts.  So
    are empty texts, nulls (taken as empty) and texts that hold a marker.  The
    choice depends on ``doc_id`` and ``seed``: rows that repeat an id get the
    same draws, and a null id counts as an empty one."""
    ship_package(docs.sparkSession)
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"),
                         F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"),
                         draws(seed, docs["doc_id"]).alias("draws"))
    result = T.StructType.fromDDL(RESULT)
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                made = [rearranged(text, h, share, suffix_first)
                        for text, h in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*made), types)]
                yield pa.record_batch([rows.column(0), pa.StructArray.from_arrays(columns, result.names)],
                                      names=["row", "result"])

    return source.mapInArrow(run, T.StructType([source.schema["row"], T.StructField("result", result)]))


def restored(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
