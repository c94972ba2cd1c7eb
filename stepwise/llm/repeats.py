"""Removing passages that occurred before, by a distributed merge sort of
suffixes.

Whether a string of ``length`` bytes occurs twice shows when the suffixes that
start with it stand side by side in sorted order.  Neighbouring suffixes are
sorted as one: each document is cut where another short string comes to have the
least hash in a ``length``-byte window, and a *segment* holds all windows in which
the same one does.  Equal windows have equal least hashes wherever they stand,
so only segments whose hash occurs twice can hold a repeated string.

Those segments are sorted in runs, front-coded (each string without the prefix
it shares with the one before it) and exchanged by hash.  Every receiving task
merges its runs with a loser tree that knows how much each candidate shares with
the last string taken and compares only what follows.  Equal segments then
follow each other; where segments of one hash differ, their windows are compared.
Segments of a very common hash don't meet: their single windows are dealt out by
what they hold, the earliest of each batch only.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import in_batches, stored, text_bytes
from stepwise.session import ship_package

SHORT_BYTES = 24
RUN_SEGMENTS = 30_000
#: So many segments of one hash are compared in memory at most.
GROUP_SEGMENTS = 5_000
#: Segments whose windows are taken apart at a time.
_BATCH_SEGMENTS = 2_000
_WINDOW = np.dtype([("high", "u8"), ("low", "u8"), ("doc", "i8"), ("start", "i8"), ("key", "i8")])
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))

Span = tuple[int, int]
#: A sorted string with the document and the byte where it starts.
Entry = tuple[bytes, int, int, int]


def short_hashes(octets: np.ndarray) -> np.ndarray:
    """A hash of the ``SHORT_BYTES`` (8 + 16) bytes from each position on."""
    hashes, size = (octets.astype(np.uint64) + np.uint64(1)) * _MIX[0], 1
    eight = hashes
    while size < 16:
        hashes = hashes[:-size] * _MIX[1] + hashes[size:]
        hashes ^= hashes >> np.uint64(31)
        size *= 2
        eight = hashes if size == 8 else eight
    return eight[:len(hashes) - 8] * _MIX[0] + hashes[8:]


def spread(hashes: np.ndarray) -> np.ndarray:
    """Other hashes, one for each, that equal ranges hold equal shares of: the
    hash of a segment is the least of many and so lies near zero."""
    hashes = hashes * _MIX[0]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX[1]


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window and number of windows of each segment of a text."""
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    short, width, size = short_hashes(np.frombuffer(text, np.uint8)), length - SHORT_BYTES + 1, 1
    least = short
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    moved = (least[1:] != least[:-1]) | (short[:len(least) - 1] == least[1:])
    first = np.flatnonzero(np.r_[True, moved])
    return least[first], first, np.diff(np.r_[first, len(least)])


def _copies_in(hashes: np.ndarray) -> np.ndarray:
    """For each hash 0 if it occurs once, 1 at its first place and 2 at later ones."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    copies = np.zeros(len(hashes), np.int8)
    copies[order] = np.where(np.r_[False, same], 2, np.r_[same, False][:len(hashes)])
    return copies


def _repeated_segments(texts: DataFrame, length: int) -> DataFrame:
    """Per document the segments whose hash occurs elsewhere too, as packed
    rows of hash, start and number of windows.

    Rows meet by hash.  Where a batch holds a hash more than once, only its first
    row goes there, to vouch for those of other batches; the rest are known to be
    repeated and are dealt out evenly, so a very common passage is no hot key."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [segments(t, length) for t in batch.column(1).to_pylist()]
        sizes = [len(f[0]) for f in found]
        hashes, start, n = (np.concatenate(x) for x in zip(*found))
        keys = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes)
        return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(keys), pa.array(start << 8 | n),
                                pa.array(_copies_in(hashes))], names=["hash", "key", "place", "copies"])

    every = in_batches(texts.select("key", "text"), cut, "hash bigint, key bigint, place bigint, copies tinyint")

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            hashes, copies = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            same = hashes[1:] == hashes[:-1]
            twice = np.r_[False, same] | np.r_[same, False] | (copies > 0)
            yield batch.slice(0, len(twice) - 1).filter(pa.array(twice[:-1]))
            # The last row waits for the next batch and remembers what is known of it.
            last = pa.record_batch([*batch.slice(len(twice) - 1).columns[:3], pa.array(twice[-1:].astype(np.int8))],
                                   schema=batch.schema)
        if last is not None and last.column(3)[0].as_py():
            yield last

    place = F.when(F.col("copies") == 2, F.xxhash64("key", "place")).otherwise(F.col("hash"))
    found = every.repartition(place).sortWithinPartitions("hash").mapInArrow(repeated, every.schema)
    return found.groupBy("key").agg(F.collect_list(F.struct("hash", "place")).alias("segments"))


def front_coded(rows: np.ndarray, *columns: np.ndarray) -> bytes:
    """Sorted strings of equal width, each without the prefix that it shares
    with the one before it, and the columns that go with them."""
    n, width = rows.shape
    differs = rows[1:] != rows[:-1]
    shared = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), width)].astype(np.uint16)
    rest = rows[np.arange(width) >= shared[:, None]]
    head = np.array([n, width], np.int64)
    return zlib.compress(b"".join(x.tobytes() for x in (head, shared, *columns, rest)), 1)


def decoded(block: bytes) -> Iterator[tuple[int, Entry]]:
    """The strings of a front-coded block, with how much each shares with the
    one before it."""
    raw = zlib.decompress(block)
    n, width = np.frombuffer(raw, np.int64, 2).tolist()
    at = 16
    shared = np.frombuffer(raw, np.uint16, n, at)
    at += 2 * n
    columns = np.frombuffer(raw, np.int64, 3 * n, at).reshape(3, n)
    at += 24 * n
    text = b""
    for first in range(0, n, 256):
        some = slice(first, first + 256)
        for common, doc, key, place in zip(shared[some].tolist(), *columns[:, some].tolist()):
            end = at + width - common
            text = text[:common] + raw[at:end]
            at = end
            yield common, (text, doc, key, place)


def _compare(a: bytes, b: bytes, known: int) -> tuple[bool, int]:
    """Whether ``a`` comes first, and the length of the common prefix, of which
    ``known`` bytes are known to be equal."""
    x, y = a[known:], b[known:]
    if x == y:
        return True, len(a)
    bits = (int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length()
    return x < y, known + len(x) - (bits + 7) // 8


def merged_runs(runs: list[Iterator[tuple[int, Entry]]]) -> Iterator[tuple[int, Entry]]:
    """Merge sorted runs of strings of equal width with a loser tree.

    Yields every entry with the length of the prefix it shares with the entry
    before it.  Each loser keeps the prefix it shares with the string it lost
    to; of two candidates, the one that shares more with the last string taken
    is the smaller, and only equals are compared, beyond that prefix."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [iter(())] * (size - len(runs))
    losers: list[tuple[int, Entry | None, int]] = [(0, None, 0)] * size

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; a loser's prefix is the one shared with the winner."""
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        first, common = _compare(a[1][0], b[1][0], a[0])
        return (a, (common, b[1], b[2])) if first else (b, (common, a[1], a[2]))

    def take(run: int) -> tuple[int, Entry | None, int]:
        common, entry = next(runs[run], (0, None))
        return common, entry, run

    def build(node: int) -> tuple:
        if node >= size:
            return take(node - size)
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner[1] is not None:
        yield winner[0], winner[1]
        node = (winner[2] + size) // 2
        winner = take(winner[2])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _common_hashes(found: DataFrame) -> tuple[np.ndarray, int]:
    """The hashes of more than ``GROUP_SEGMENTS`` segments, and how many segments
    have one of them."""
    counts = found.select(F.explode("segments.hash").alias("hash")).groupBy("hash").count()
    common = counts.where(F.col("count") > GROUP_SEGMENTS).toPandas()
    return common["hash"].to_numpy(np.int64).view(np.uint64), int(common["count"].sum())


def _windows_of(rows: np.ndarray, docs: np.ndarray, keys: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Each window of some segments, known by a digest of its bytes."""
    n = places & 255
    owner = np.repeat(np.arange(len(rows)), n)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    texts = [row.tobytes() for row in rows[:, 9:]]
    digests = b"".join(hashlib.blake2b(texts[i][at:at + length], digest_size=16).digest()
                       for i, at in zip(owner.tolist(), offset.tolist()))
    windows = np.empty(len(owner), _WINDOW)
    windows["high"], windows["low"] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    windows["doc"], windows["start"], windows["key"] = docs[owner], (places >> 8)[owner] + offset, keys[owner]
    return windows


def _earliest(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The earliest of equal windows, and keys and spans of the later ones."""
    windows = windows[np.lexsort([windows[c] for c in ("start", "doc", "low", "high")])]
    new = np.r_[True, (windows["high"][1:] != windows["high"][:-1]) | (windows["low"][1:] != windows["low"][:-1])]
    first = windows[new]
    lead = first[np.cumsum(new) - 1]
    later = windows[(windows["doc"] != lead["doc"]) | (windows["start"] != lead["start"])]
    return first, later["key"], later["start"] << 32 | later["start"] + length


def _sorted_runs(joined: DataFrame, length: int, parts: int, common: np.ndarray) -> DataFrame:
    """Sort segments in runs and deal the runs' pieces out by hash.

    Of equal segments in a run only the first is sent (``part``, ``block``); the
    others have an earlier copy and go as finished spans (``keys``, ``spans``).
    Segments with a ``common`` hash go as single windows (``windows``)."""
    width = 9 + 2 * length - SHORT_BYTES
    schema = "part int, block binary, windows binary, keys array<bigint>, spans array<bigint>"
    shared = joined.sparkSession.sparkContext.broadcast(spread(common))

    def dealt_windows(*columns: np.ndarray) -> Iterator[dict]:
        for first in range(0, len(columns[0]), _BATCH_SEGMENTS):
            windows, later, spans = _earliest(_windows_of(*(c[first:first + _BATCH_SEGMENTS] for c in columns), length), length)
            to = ((windows["high"] >> np.uint64(32)).astype(np.int64) * parts) >> 32
            cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1], True])
            for a, b in zip(cuts, cuts[1:]):
                yield {"part": int(to[a]), "windows": windows[a:b].tobytes()}
            yield {"part": TaskContext.get().partitionId() % parts, "keys": later.tolist(), "spans": spans.tolist()}

    def run_of(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((sum(len(h[2][0]) for h in held), width), np.uint8)
        at, columns = 0, []
        for doc, key, found, text in held:
            hashes, places = found
            n = len(hashes)
            start, windows = places >> 8, places & 255
            octets = np.frombuffer(text + bytes(width), np.uint8)
            part = rows[at:at + n]
            part[:, :8] = spread(hashes).astype(">u8").view(np.uint8).reshape(-1, 8)
            part[:, 8] = windows
            body = np.arange(width - 9)
            part[:, 9:] = np.where(body < (windows + length - 1)[:, None], octets[start[:, None] + body], 0)
            columns.append((np.full(n, doc), np.full(n, key), places))
            at += n
        docs, keys, places = (np.concatenate(x) for x in zip(*columns))
        order = np.lexsort((places, docs))
        order = order[np.argsort(rows[order].view(f"V{width}").ravel(), kind="stable")]
        rows, docs, keys, places = rows[order], docs[order], keys[order], places[order]
        again = np.r_[False, (rows[1:] == rows[:-1]).all(axis=1)]
        lead = np.flatnonzero(~again)[np.cumsum(~again) - 1]
        later = again & ((docs != docs[lead]) | (places != places[lead]))
        start = places[later] >> 8
        ends = start + (places[later] & 255) + length - 1
        rows, docs, keys_left, places = rows[~again], docs[~again], keys[~again], places[~again]
        apart = np.isin(rows[:, :8].copy().view(">u8").ravel(), shared.value)
        out = list(dealt_windows(rows[apart], docs[apart], keys_left[apart], places[apart]))
        rows, docs, keys_left, places = rows[~apart], docs[~apart], keys_left[~apart], places[~apart]
        to = (rows[:, :4].copy().view(">u4").ravel().astype(np.int64) * parts) >> 32
        cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1], True]) if len(to) else []
        out += [{"part": int(to[a]), "block": front_coded(rows[a:b], docs[a:b], keys_left[a:b], places[a:b])}
                for a, b in zip(cuts, cuts[1:])]
        out.append({"part": TaskContext.get().partitionId() % parts,
                    "keys": keys[later].tolist(), "spans": (start << 32 | ends).tolist()})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("part", pa.int32()), ("block", pa.binary()), ("windows", pa.binary()),
            ("keys", pa.list_(pa.int64())), ("spans", pa.list_(pa.int64()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        count = 0
        for batch in batches:
            for key, doc, text, found in zip(*batch.columns):
                values = found.values
                hashes, places = (values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                for first in range(0, len(hashes), RUN_SEGMENTS):
                    part = (hashes[first:first + RUN_SEGMENTS].view(np.uint64), places[first:first + RUN_SEGMENTS])
                    held.append((doc.as_py(), key.as_py(), part, text.as_py()))
                    count += len(part[0])
                    if count >= RUN_SEGMENTS:
                        yield from run_of(held)
                        held, count = [], 0
        if held:
            yield from run_of(held)

    return joined.select("key", "doc", "text", "segments").mapInArrow(run, schema)


def _repeats_in_group(group: list[Entry], length: int) -> Iterator[tuple[int, int]]:
    """``(key, span)`` of each repeated string of segments with one hash, which
    come sorted.  Copies of a segment follow the earliest of them."""
    firsts: list[Entry] = []
    for entry in group:
        _, doc, key, place = entry
        held = firsts[-1] if firsts and firsts[-1][0] == entry[0] else None
        if held is None:
            firsts.append(entry)
            continue
        if (doc, place) < (held[1], held[3]):
            firsts[-1], entry = entry, held
        if (entry[1], entry[3]) != (firsts[-1][1], firsts[-1][3]):
            start = entry[3] >> 8
            yield entry[2], start << 32 | start + (entry[3] & 255) + length - 1
    if len(firsts) == 1:
        return
    earliest: dict[bytes, tuple[int, int]] = {}
    ordered = sorted(firsts, key=lambda e: (e[1], e[3]))
    for text, doc, key, place in ordered:
        start = place >> 8
        for i in range(place & 255):
            if earliest.setdefault(text[9 + i:9 + i + length], (doc, start + i)) != (doc, start + i):
                yield key, start + i << 32 | start + i + length


def _merged_spans(spans: np.ndarray) -> np.ndarray:
    """Unite overlapping and touching spans, packed as ``first << 32 | end``."""
    spans = np.sort(spans)
    first, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.r_[True, first[1:] > end[:-1]]
    return first[new] << 32 | end[np.r_[new[1:], True]]


def _repeated_spans(runs: DataFrame, length: int) -> DataFrame:
    """Merge the runs of each part and find the spans with an earlier copy."""

    def spans_of(blocks: list[bytes]) -> Iterator[tuple[int, int]]:
        group: list[Entry] = []
        for common, entry in merged_runs([decoded(b) for b in blocks]):
            if common < 8 and group:
                yield from _repeats_in_group(group, length)
                group = []
            group.append(entry)
        yield from _repeats_in_group(group, length)

    def packed(blocks: list[bytes], windows: list[bytes]) -> Iterator[pa.RecordBatch]:
        for found in batched(spans_of(blocks), 50_000) if blocks else ():
            keys, spans = np.array(found, np.int64).T
            yield pa.record_batch([pa.array(keys), pa.array(spans)], names=["key", "span"])
        if windows:
            _, keys, spans = _earliest(np.frombuffer(b"".join(windows), _WINDOW), length)
            yield pa.record_batch([pa.array(keys), pa.array(spans)], names=["key", "span"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, windows = None, [], []
        for batch in batches:
            for at, block, some, keys, spans in zip(*batch.columns):
                if keys.is_valid:
                    yield pa.record_batch([keys.values, spans.values], names=["key", "span"])
                    continue
                if at.as_py() != part:
                    yield from packed(blocks, windows)
                    part, blocks, windows = at.as_py(), [], []
                if block.is_valid:
                    blocks.append(block.as_py())
                else:
                    windows.append(some.as_py())
        yield from packed(blocks, windows)

    def unite(batch: pa.RecordBatch) -> pa.RecordBatch:
        united = [_merged_spans(s.values.to_numpy(zero_copy_only=False)) for s in batch.column(1)]
        return pa.record_batch([batch.column(0), pa.array(united, pa.list_(pa.int64()))], names=["key", "spans"])

    found = runs.repartition("part").sortWithinPartitions("part").mapInArrow(run, "key bigint, span bigint")
    lists = found.groupBy("key").agg(F.collect_list("span").alias("spans"))
    return in_batches(lists, unite, "key bigint, spans array<bigint>")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also
    starts earlier: in a document with a smaller ``doc_id``, or before it in the
    same one.

    Returns ``doc_id, kept`` (the remaining bytes), ``n_bytes`` and ``spans``
    (the removed runs, ``[first, end)``).  Strings are judged on the texts as
    they come and never cross documents.  A null text is empty; rows without an
    id come last; rows with equal id and text are one document.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc"),
                        text_bytes().alias("text"))
    found = stored(_repeated_segments(texts, length), "repeated-segments")
    total = found.agg(F.sum(F.size("segments"))).first()[0] or 0
    common, apart = _common_hashes(found)
    # The windows of a segment take about twelve times its room.
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total + 12 * apart) // RUN_SEGMENTS)
    runs = _sorted_runs(texts.join(found, "key"), length, parts, common)
    spans = stored(_repeated_spans(runs, length), "repeated-spans")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, text, spans = batch.columns
        kept, sizes, removed = [], [], []
        for raw, packed in zip(text.to_pylist(), spans.to_pylist()):
            runs = [(s >> 32, s & 0xFFFFFFFF) for s in packed or []]
            edges = [0, *(x for run in runs for x in run), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(raw))
            removed.append(runs)
        return pa.record_batch([doc, pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                                pa.array(removed, pa.list_(pa.list_(pa.int64())))],
                               names=["doc_id", "kept", "n_bytes", "spans"])

    return in_batches(texts.join(spans, "key", "left").select("doc_id", "text", "spans"), work,
                      "doc_id bigint, kept binary, n_bytes bigint, spans array<array<bigint>>")
