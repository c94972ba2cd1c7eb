"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into segments of two bits.  Sorting the bits inside each
segment gives its bit count in unary, so the number of differing bits of two
sorted fingerprints is the Manhattan distance of their segment counts, and
that distance never exceeds the number of differing bits of the fingerprints
themselves.  The segments form the axes of a grid.  Two fingerprints within
``max_bits`` agree on all but ``max_bits`` of ``max_bits + EQUAL_BLOCKS``
blocks of axes, so they meet in a grid cell that fixes some ``EQUAL_BLOCKS``
blocks.  Pairs that meet are tested by the Manhattan bound and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import ASCII_LOWER, in_batches, stored, text_bytes
from stepwise.llm.components import component_of
from stepwise.session import ship_package

EQUAL_BLOCKS = 3
HASH_SEED = 42
_LOW_BITS = 0x5555555555555555
_TILE = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half
    of the XXH64 values of its word shingles; 0 without words."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    if n <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, n)
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:n - shingle + 1].tolist()
        hashes = [xxhash.xxh64_intdigest(joined[i:j], HASH_SEED)
                  for i, j in zip(starts, ends[shingle - 1:].tolist())]
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    counts = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint bigint)`` of every row; a null text has no words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                               names=["doc_id", "fingerprint"])

    return in_batches(docs.select(F.col("doc_id").cast("bigint"), text_bytes()), work,
                      "doc_id bigint, fingerprint bigint")


def grid_masks(max_bits: int) -> list[int]:
    """Bit masks of the grid's cells: every choice of ``EQUAL_BLOCKS`` blocks."""
    blocks = np.array_split(np.arange(32), max_bits + EQUAL_BLOCKS)
    bits = [sum(3 << (2 * int(i)) for i in block) for block in blocks]
    return [sum(chosen) for chosen in combinations(bits, EQUAL_BLOCKS)]


def _links_in_cells(cell: np.ndarray, sorted_bits: np.ndarray, prints: np.ndarray, docs: np.ndarray,
                    max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the least linked document of the rows in its cell, where
    that is smaller than its own.  Cells are runs of equal ``cell``; within one,
    rows ascend by document.  A link to the least neighbour within each tile
    keeps all links' connectivity."""
    found_a, found_b = [], []

    def test(i: np.ndarray, j: np.ndarray) -> None:
        near = np.bitwise_count(sorted_bits[i] ^ sorted_bits[j]) <= max_bits
        i, j = i[near], j[near]
        same = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        found_a.append(docs[i[same]])
        found_b.append(docs[j[same]])

    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[first, len(cell)])
    small = sizes <= 32
    rows = np.flatnonzero(np.repeat(small, sizes))
    last = np.repeat(first + sizes, sizes)
    for step in range(1, int(sizes[small].max(initial=1))):
        rows = rows[rows + step < last[rows]]
        test(rows + step, rows)
    for start, size in zip(first[~small], sizes[~small]):
        _links_in_large_cell(sorted_bits[start:start + size], prints[start:start + size],
                             docs[start:start + size], max_bits, found_a, found_b)
    return np.concatenate(found_a or [docs[:0]]), np.concatenate(found_b or [docs[:0]])


def _links_in_large_cell(sorted_bits: np.ndarray, prints: np.ndarray, docs: np.ndarray,
                         max_bits: int, found_a: list, found_b: list) -> None:
    """Spanning links of one cell: rows are compared tile by tile; each tile of
    columns gives a row one link, and two of its rows that share a neighbour
    only there are linked through that neighbour."""
    for i in range(0, len(docs), _TILE):
        for j in range(0, i + 1, _TILE):
            rows, cols = slice(i, i + _TILE), slice(j, j + _TILE)
            near = np.bitwise_count(sorted_bits[rows, None] ^ sorted_bits[None, cols]) <= max_bits
            near &= np.bitwise_count(prints[rows, None] ^ prints[None, cols]) <= max_bits
            a, b = _spanning(near, docs[rows], docs[cols])
            found_a.append(a)
            found_b.append(b)


def _spanning(near: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``near`` connects: fewer than rows plus columns."""
    left = np.arange(len(rows))
    right = np.full(len(cols), len(rows))
    while True:
        r = np.where(near, left[:, None], len(rows)).min(axis=0)
        new_right = np.minimum(right, r)
        l = np.where(near, new_right[None, :], len(rows)).min(axis=1)
        new_left = np.minimum(left, l)
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    hit = right < len(rows)
    a = np.concatenate([rows, cols[hit]])
    b = np.concatenate([rows[left], rows[right[hit]]])
    return a[a != b], b[a != b]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` document pairs that connect all of ``prints`` (distinct
    ``fingerprint`` with one ``doc_id`` each) within ``max_bits`` of each other.
    """
    ship_package(prints.sparkSession)
    ordered = (F.col("fingerprint").bitwiseOR(F.shiftrightunsigned("fingerprint", 1))
               .bitwiseAND(F.lit(_LOW_BITS)))
    both = (F.col("fingerprint").bitwiseAND(F.shiftrightunsigned("fingerprint", 1))
            .bitwiseAND(F.lit(_LOW_BITS)))
    signed = [m - (1 << 64) if m >> 63 else m for m in grid_masks(max_bits)]
    cells = (prints.withColumn("sorted_bits", F.shiftleft(both, 1).bitwiseOR(ordered))
             .select("doc_id", "fingerprint", "sorted_bits",
                     F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in signed]))
                     .alias("grid", "mask"))
             .select(F.xxhash64("grid", F.col("sorted_bits").bitwiseAND(F.col("mask"))).alias("cell"),
                     "doc_id", "fingerprint", "sorted_bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            cell, docs, exact, bits = columns
            a, b = _links_in_cells(cell, bits.view(np.uint64), exact.view(np.uint64), docs, max_bits)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            parts = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(parts[0]):
                continue
            held = [np.concatenate(x) for x in zip(held, parts)] if held else parts
            cut = int(np.searchsorted(held[0], held[0][-1]))
            if cut:
                yield links([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held:
            yield links(held)

    return (cells.repartition("cell").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint bigint, component_id)`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are compared once, whatever the number of copies.  Null
    and empty texts have fingerprint 0 and are linked like others.  A row
    without ``doc_id`` keeps its row and joins its fingerprint's component.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
                      .where("doc_id is not null"), "distinct-fingerprints")
    moved = component_of(near_links(distinct, max_bits))
    groups = (distinct.join(moved, distinct.doc_id == moved.node, "left")
              .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
