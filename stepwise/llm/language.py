"""Language identification with unigrams over a fixed vocabulary of pieces.

Each language has a probability for every piece of a public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, which the
forward algorithm gives position by position, here for many words at a time.
A text's language is the one that gives its words the highest probability.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import annotated, in_batches
from stepwise.llm.packing import byte_tokenizer

UNKNOWN = "und"
#: After so many bytes probabilities are scaled to 1, as long products would underflow.
SCALED_BYTES = 8
CACHED_WORDS = 1_000_000
#: Words whose lengths differ by less are scored together, so many at a time.
LENGTH_RATIO, WORDS_AT_ONCE = 1.25, 20_000
_WORD = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters in lower case."""
    words = _WORD.findall((text or "").lower())
    return words if any(map(str.isalpha, chain.from_iterable(words))) else []


def read_pieces(file: str) -> dict[bytes, int]:
    with open(file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _piece_counts(labelled: DataFrame, pieces_file: str) -> DataFrame:
    """``(language, piece, n)``: how often the vocabulary's own segmentation of
    the labelled texts uses each piece."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = byte_tokenizer(pieces_file)
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids = tokenizer.encode_to_numpy("".join(" " + w for w in words_of(text)), disallowed_special=())
            held = counts.setdefault(lang, np.zeros(tokenizer.n_vocab, np.int64))
            held += np.bincount(ids, minlength=tokenizer.n_vocab)
        rows = [(lang, int(p), int(n[p])) for lang, n in counts.items() for p in np.flatnonzero(n)]
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in
                                enumerate((pa.string(), pa.int32(), pa.int64()))], names=["language", "piece", "n"])

    return in_batches(labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")), work,
                      "language string, piece int, n bigint").groupBy("language", "piece").agg(F.sum("n").alias("n"))


class PieceModel:
    """Piece probabilities of each language, with the forward algorithm."""

    def __init__(self, pieces: list[bytes], probabilities: np.ndarray):
        """``probabilities``: a row per piece and a column per language."""
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.probabilities = keys[order], probabilities[order]
        self.sizes = sorted({len(p) for p in pieces})
        self.likely = np.zeros(1 << _FILTER_BITS, bool)
        self.likely[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key + byte + 1) * int(_BASE) & (1 << 64) - 1
        return key

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are pieces, and which pieces those are."""
        maybe = np.flatnonzero(self.likely[keys >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        sure = self.keys[at] == keys[maybe]
        return maybe[sure], at[sure]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Each word's log probability in each language, over all its cuts."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes)
        out = np.empty((len(words), self.probabilities.shape[1]))
        first = 0
        while first < len(words):
            most = LENGTH_RATIO * sizes[order[first]] + 1
            part = order[first:min(np.searchsorted(sizes[order], most), first + WORDS_AT_ONCE)]
            out[part] = self._forward([words[i] for i in part.tolist()], sizes[part])
            first += len(part)
        return out

    def _forward(self, words: list[bytes], sizes: np.ndarray) -> np.ndarray:
        n, size = len(words), int(sizes.max())
        values = np.zeros((size, n), np.uint64)         # no piece has a 0, which stands after a word's end
        row = np.repeat(np.arange(n), sizes)
        values[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = (
            np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1))
        alpha = np.zeros((size + 1, n, self.probabilities.shape[1]))
        alpha[0] = 1
        scales = np.zeros(alpha.shape[1:])
        for start in range(size):
            if start and start % SCALED_BYTES == 0:
                scale = np.where(alpha[start] > 0, alpha[start], 1)
                alpha[start:start + self.sizes[-1]] /= scale
                scales += np.log(scale)
            key, end = np.zeros(n, np.uint64), start
            for length in self.sizes:
                if start + length > size:
                    break
                while end < start + length:
                    key = (key + values[end]) * _BASE
                    end += 1
                found, pieces = self._find(key)
                alpha[end][found] += alpha[start][found] * self.probabilities[pieces]
        return np.log(alpha[sizes, np.arange(n)]) + scales


def trained(labelled: DataFrame, pieces_file: str, most_documents: int) -> tuple[list[str], np.ndarray, PieceModel]:
    """Languages, their log shares of documents and the model, from ``lang`` and
    ``text`` of about ``most_documents`` rows of each language, taken by a hash of
    their ids; of a rarer language all rows are taken."""
    labelled = labelled.where("lang is not null and text is not null")
    lang = F.col("lang").cast("string")
    shares = {r["lang"]: r["count"] for r in labelled.groupBy(lang.alias("lang")).count().collect()}
    taken = {x: int(1_000_000 * most_documents / n) for x, n in shares.items() if n > most_documents}
    limit = F.coalesce(*[F.when(lang == x, n) for x, n in taken.items()], F.lit(1_000_000))
    counts = _piece_counts(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit), pieces_file).toPandas()
    languages = sorted(set(counts["language"]))
    pieces = {rank: piece for piece, rank in read_pieces(pieces_file).items()}
    used = sorted(set(counts["piece"]) | {rank for rank, piece in pieces.items() if len(piece) == 1})
    place = {rank: i for i, rank in enumerate(used)}
    table = np.full((len(used), len(languages)), 0.5)
    for lang, piece, n in counts.itertuples(index=False):
        table[place[piece], languages.index(lang)] += n
    prior = np.log(np.array([shares[x] for x in languages], float) / max(sum(shares.values()), 1))
    return languages, prior, PieceModel([pieces[r] for r in used], table / table.sum(axis=0))


def identified(docs: DataFrame, labelled: DataFrame, pieces_file: str, keep: list[str],
               most_documents: int = 20_000) -> DataFrame:
    """Struct ``row`` with the columns ``keep`` of ``docs``, and ``result`` with
    ``language`` and ``score``, its probability given the whole text.

    A text that is null or has no letter is ``UNKNOWN`` with score 0, and so is
    every text if nothing is labelled."""
    languages, prior, model = trained(labelled, pieces_file, most_documents)
    shared = docs.sparkSession.sparkContext.broadcast((languages, prior, model))
    cache: dict[str, int] = {}
    scores: list[np.ndarray] = []

    def word_rows(words: list[str], model: PieceModel) -> np.ndarray:
        if len(cache) > CACHED_WORDS:
            cache.clear()
            scores.clear()
        new = list(dict.fromkeys(w for w in words if w not in cache))
        if new:
            found = model.log_probabilities([b" " + word.encode() for word in new])
            cache.update(zip(new, range(len(cache), len(cache) + len(new))))
            scores[:] = [np.concatenate([*scores, found])]
        return scores[0][np.fromiter(map(cache.__getitem__, words), np.int64, len(words))]

    def work(values: list[str | None]) -> pa.StructArray:
        languages, prior, model = shared.value
        names, sure = [], []
        for first in range(0, len(values), 500):
            texts = [words_of(v) for v in values[first:first + 500]]
            rows = word_rows(list(chain.from_iterable(texts)), model) if languages else None
            at = 0
            for words in texts:
                if not words or not languages:
                    names.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = prior + rows[at:at + len(words)].sum(axis=0)
                at += len(words)
                best = int(total.argmax())
                names.append(languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                                          ["language", "score"])

    return annotated(docs, docs["text"].cast("string"), work, "language string, score double", keep)


def default_pieces_file() -> str:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
