"""Finding passages of benchmark items in documents by a prefix-filtered join.

Every item is cut into windows of consecutive words.  A document contains a
window only if it contains all of the window's words, so it is enough to look
up one: the window's rarest word in the documents at hand.  Where a document
has that word, the word's place in the window says where the window would have
to start; windows that would pass an end of the document are ruled out, and the
others are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import in_batches, stored, text_bytes

#: Letters and digits, A-Z as a-z, and all bytes of non-ASCII characters; the
#: other characters separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

Window = tuple[bytes, ...]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _item_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[dict[Window, set[str]]]:
    """The items' windows, with the items that have them, in blocks that hold
    about ``block_words`` words of items each."""
    block: dict[Window, set[str]] = defaultdict(set)
    held = 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), text_bytes())
    for item, text in rows.toLocalIterator():
        words = words_of(bytes(text))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            block[tuple(words[i:i + window])].add(item)
        held += len(words)
        if held >= block_words:
            yield block
            block, held = defaultdict(set), 0
    yield block


def _word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a block occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter = Counter()
        for text in batch.column(0).to_pylist():
            found.update(filter(known.value.__contains__, words_of(text)))
        return pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                               names=["word", "n"])

    counts = in_batches(docs.select(text_bytes()), work, "word binary, n bigint")
    out = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    known.unpersist()
    return out


def find_items(words: list[bytes], by_word: dict[bytes, list[tuple[int, Window]]]
               ) -> tuple[list[tuple[int, int]], set[Window]]:
    """The word spans of a document that windows cover, and those windows."""
    spans, found, n = [], set(), len(words)
    for i in [i for i, word in enumerate(words) if word in by_word]:
        for place, window in by_word[words[i]]:
            start, end = i - place, i - place + len(window)
            if start >= 0 and end <= n and tuple(words[start:end]) == window:
                spans.append((start, end))
                found.add(window)
    return spans, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _with_block(found: DataFrame, block: dict[Window, set[str]], counts: dict[bytes, int],
                last: bool) -> DataFrame:
    """Add one block's hits to each row; after the last, the text is left out."""
    by_word: dict[bytes, list[tuple[int, Window]]] = defaultdict(list)
    for one in block:
        place = min(range(len(one)), key=lambda i: (counts.get(one[i], 0), one[i]))
        if counts.get(one[place]):
            by_word[one[place]].append((place, one))
    index = found.sparkSession.sparkContext.broadcast((dict(by_word), dict(block)))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lookup, items_of = index.value
        row, texts, n_words, spans, items = batch.columns
        sizes, all_spans, all_items = [], [], []
        for text, old_spans, old_items in zip(texts.to_pylist(), spans.to_pylist(), items.to_pylist()):
            words = words_of(text)
            new, windows = find_items(words, lookup)
            sizes.append(len(words))
            all_spans.append(merged(new + [tuple(s) for s in old_spans]))
            all_items.append(sorted({i for w in windows for i in items_of[w]}.union(old_items)))
        return pa.record_batch(
            [row, pa.array([b""] * len(sizes), pa.binary()) if last else texts, pa.array(sizes, pa.int64()),
             pa.array(all_spans, spans.type), pa.array(all_items, items.type)], names=batch.schema.names)

    return in_batches(found, work, found.schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                   block_words: int = 2_000_000, keep: list[str] | None = None) -> DataFrame:
    """What each document shares with benchmark items.

    Struct ``row`` has the columns ``keep`` of ``docs`` (all by default); beside
    it stand ``n_words``, ``spans`` (runs of words inside any occurrence of a
    window, as ``[first, end)`` word positions), ``n_hit`` (words in them) and
    ``items`` (sorted ids of the items with windows there).  An item shorter
    than ``window`` words is one window; texts without words match nothing, and
    a null text has none.  Items without an id count as one with an empty id.

    The benchmark is joined block by block, so that what a worker holds of it
    stays bounded by ``block_words`` (or one item); the rows carry their hits
    from block to block.
    """
    row = F.struct(*[docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)])
    found = docs.select(row.alias("row"), text_bytes().alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<array<bigint>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    blocks = _item_blocks(benchmark, window, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        counts = _word_counts(docs, {word for one in block for word in one})
        found = _with_block(found, block, counts, last=following is None)
        if following is not None:
            found = stored(found, "benchmark-hits")
        block = following
    return found.select("row", "n_words", "spans", "items", F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0]).alias("n_hit"))


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether benchmark windows cover at least ``least_share`` of the words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share))
