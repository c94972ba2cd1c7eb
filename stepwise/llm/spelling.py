"""Which words are rare spellings of commoner ones.

Two words are near if one edit turns one into the other: a letter inserted,
deleted or replaced.  The near words of a vocabulary are what its acceptor,
composed with a transducer that makes one edit, composed with the acceptor
again, accepts as pairs.  Both tapes are in one state until the edit and read
the same letters after it, so pairs are enumerated state by state.

The vocabulary is cut into blocks by initial states.  An edit leaves the first
half of the letters alone or the last, so each word goes to the block of words
that start like it and to that of words that end like it; every pair is
enumerated in just one.  Blocks that are still large are cut again in the same
way, down to a letter if need be, and so none outgrows a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import stored
from stepwise.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Blocks of more words or more letters between the given ones are cut further.
#: One letter allows fewer words, so the cuts come to an end.
BLOCK_WORDS, BLOCK_LETTERS = 20_000, 200
ROWS_AT_ONCE = 10_000
BLOCK = ["shorter", "before", "after"]


def words_of(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, word, n``: how often each run of at least ``min_length`` letters
    occurs in a text, A to Z taken as lower case.  A null text has none."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")
    source = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                counts = [Counter(runs.findall(text.translate(LOWER))) for text in rows.column(1).to_pylist()]
                owner = [i for i, found in enumerate(counts) for _ in found]
                yield pa.record_batch(
                    [rows.column(0).take(pa.array(owner, pa.int64())), pa.array(chain.from_iterable(counts), pa.string()),
                     pa.array(chain.from_iterable(found.values() for found in counts), pa.int64())], names=["doc_id", "word", "n"])

    return source.mapInArrow(run, source.select("doc_id", F.lit("").alias("word"), F.lit(0).cast("bigint").alias("n")).schema)


def _halved(blocks: DataFrame) -> DataFrame:
    """Each word once among those that agree with it in the first half of the
    middle's letters too, and once among those that do in the last half."""
    size = F.col("shorter") - F.length("before") - F.length("after")
    first = F.floor(size / 2).cast("int")
    last = (size - first).cast("int")
    middle, rest = F.col("middle"), F.length("middle") - last
    ways = F.array(
        F.struct(F.concat("before", F.substring(middle, F.lit(1), first)).alias("before"), F.col("after"),
                 F.substring(middle, first + 1, F.length(middle)).alias("middle")),
        F.struct(F.col("before"), F.concat(F.substring(middle, rest + 1, last), F.col("after")).alias("after"),
                 F.substring(middle, F.lit(1), rest).alias("middle")))
    return blocks.select("shorter", "n", F.inline(ways))


def blocks_of(words: DataFrame, most: int = BLOCK_WORDS) -> DataFrame:
    """Words as ``before``, ``middle`` and ``after`` in blocks that agree in all
    but the middle, with the length of the ``shorter`` words of a pair."""
    size = F.length("word")
    blocks = _halved(words.select(F.explode(F.array(size, size - 1)).alias("shorter"), F.lit("").alias("before"),
                                  F.lit("").alias("after"), F.col("word").alias("middle"), "n"))
    letters = F.col("shorter") - F.length("before") - F.length("after")
    is_large = (F.col("count") > most) | (F.col("count") > 1) & (letters > BLOCK_LETTERS)
    done: DataFrame | None = None
    while True:
        blocks = stored(blocks, "word-blocks")
        large = stored(blocks.where(letters > 1).groupBy(*BLOCK).count().where(is_large).select(*BLOCK), "large-blocks")
        # a word alone in its block has no partner there, however long it is
        small = blocks.where(letters <= BLOCK_LETTERS).join(large, BLOCK, "left_anti").select(blocks.columns)
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        blocks = _halved(blocks.join(large, BLOCK, "left_semi"))


class Acceptor:
    """Minimal acceptors of word lists.  They share their states: one for each set
    of endings, told by whether a word may end there and by its arcs."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.nothing = self.state([])

    def state(self, endings: list[str]) -> int:
        """The state from which just these endings are accepted; they are sorted
        and distinct."""
        final = endings[:1] == [""]
        arcs = {letter: self.state([e[1:] for e in group]) for letter, group in groupby(endings[final:], key=lambda e: e[0])}
        number = self.numbers.setdefault((final, *arcs.items()), len(self.arcs))
        if number == len(self.arcs):
            self.arcs.append(arcs)
            self.final.append(final)
        return number

    def common(self, a: int, b: int) -> list[str]:
        """The endings that two states both accept."""
        key = (a, b) if a <= b else (b, a)
        found = self.shared.get(key)
        if found is None:
            left, right = self.arcs[a], self.arcs[b]
            found = [""] if self.final[a] and self.final[b] else []
            for letter in left.keys() & right.keys():
                found += [letter + rest for rest in self.common(left[letter], right[letter])]
            self.shared[key] = found
        return found


def near_pairs(words: list[str], longer: list[str], at_end: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs of ``words``, all of one length, that differ in one letter, and
    pairs of them with ``longer`` ones that have a letter more; each once.
    ``at_end``: also those in which that letter comes after all others.  Both
    lists are sorted."""
    made = Acceptor()
    #: Where both tapes are before the edit, in either list, and what they have read.
    places = [(made.state(words), made.state(longer), "")]
    while places:
        state, other, read = places.pop()
        arcs, other_arcs = made.arcs[state], made.arcs[other]
        letters = list(arcs)
        for i, x in enumerate(letters):
            for y in letters[:i]:
                for rest in made.common(arcs[x], arcs[y]):
                    yield read + x + rest, read + y + rest
        for x, after in other_arcs.items():
            for rest in made.common(state, after):
                if rest[:1] != x and (rest or at_end):
                    yield read + rest, read + x + rest
        places += [(after, other_arcs.get(x, made.nothing), read + x) for x, after in arcs.items()]


def _near_words(blocks: DataFrame) -> DataFrame:
    """``word, n_near, best``: per block how many near words a word has there, and
    the most frequent of them."""
    ship_package(blocks.sparkSession)

    def tallied(rows: Iterator[tuple]) -> Iterator[tuple[str, int, int, str]]:
        for (shorter, before, after), group in groupby(rows, key=lambda row: row[:3]):
            counts = {row[3]: row[4] for row in group}
            if len(counts) < 2:
                continue
            size = shorter - len(before) - len(after)
            found: dict[str, tuple[int, int, str]] = {}
            for pair in near_pairs([w for w in counts if len(w) == size], [w for w in counts if len(w) > size], not after):
                for word, near in (pair, pair[::-1]):
                    number, less, best = found.get(word, (0, 0, ""))
                    found[word] = (number + 1, *min((less, best), (-counts[near], near + after)))
            for word, (number, less, best) in found.items():
                yield before + word + after, number, less, before + best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        kinds = {"word": pa.string(), "n_near": pa.int64(), "less": pa.int64(), "best": pa.string()}
        held: list[tuple] = []
        for row in tallied(rows):
            held.append(row)
            if len(held) == ROWS_AT_ONCE:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds.values())], names=list(kinds))
                held = []
        if held:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds.values())], names=list(kinds))

    dealt = blocks.select(*BLOCK, "middle", "n").repartition(*BLOCK).sortWithinPartitions(*BLOCK, "middle")
    found = dealt.mapInArrow(run, "word string, n_near bigint, less bigint, best string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "best")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of forms end.  Each turn doubles the steps
    taken; a form is much more frequent than its word, so there are few."""
    while True:
        forms = stored(forms, "word-roots")
        next_forms = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if forms.join(next_forms, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(next_forms, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the ``form`` it is a variant of: its most frequent near word
    (of equals the first in code-point order), if that occurs at least ``ratio``
    times as often; and with the ``root`` that forms of forms lead to.

    ``words``: ``word`` and ``n``; rows of one word are added up, nulls left out.
    Words of fewer than ``min_length`` letters or ``min_count`` occurrences take
    no part.  Also returns ``n``, ``n_near`` (near words) and ``form_n``."""
    counts = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                    .where(F.col("n") >= min_count), "vocabulary")
    near = _near_words(blocks_of(counts))
    is_form: Column = -F.col("best.less") >= ratio * F.col("n")
    found = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.best")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
