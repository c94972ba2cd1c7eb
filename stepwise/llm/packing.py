"""Packing documents into fixed-length token sequences by concatenate and cut.

The first pass tokenizes every document once, writes its ids and notes how many
tokens stand before it in its partition.  Prefix sums of the partition totals
then give each document its place in the concatenation of all of them, and the
second pass cuts that concatenation into windows.  No document moves between
partitions, and only the last sequence is shorter than the others.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.common import stored
from stepwise.session import ship_package

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of ranks; ``END_OF_TEXT`` in a
    text is the one special token, with the first free id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(docs: DataFrame, ranks_file: str, end_id: int) -> DataFrame:
    """Per document its ids and ``end_id`` (``ids``: unsigned 16-bit, or 32-bit
    for a large vocabulary), with its partition and the tokens before it there."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = byte_tokenizer(ranks_file), TaskContext.get().partitionId(), 0
        width = np.uint16 if tokenizer.n_vocab <= 1 << 16 else np.uint32
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                ids = [np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), end_id)
                       .astype(width) for text in rows.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.record_batch(
                    [rows.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(sizes),
                     pa.array(starts), pa.array(np.full(len(ids), part, np.int32))],
                    names=["doc_id", "ids", "doc_tokens", "before", "part"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids binary, doc_tokens bigint, before bigint, part int")


def pack(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens.

    One row per piece of a document: ``doc_id, start`` (its document's tokens
    before it), ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset`` (its place in the sequence).  A null or empty text is
    the end token alone.  Repeated rows are packed as often as they occur.
    """
    tokens = stored(token_ids(docs, ranks_file, end_id), "token-ids")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", "ids", "doc_tokens", (F.col("base") + F.col("before")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                sizes, at = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
                pieces = (at + sizes - 1) // length - at // length + 1
                row = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = at[row] // length + nth
                begin = np.maximum(at[row], sequence * length)
                end = np.minimum((at + sizes)[row], (sequence + 1) * length)
                raw = batch.column(1).to_pylist()
                ids = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32).astype("<u4")
                       for x, n in zip(raw, sizes.tolist())]
                start = begin - at[row]
                cut = [ids[r][s:e].tobytes()
                       for r, s, e in zip(row.tolist(), start.tolist(), (end - at[row]).tolist())]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(end - begin),
                     pa.array(cut, pa.binary()), pa.array(sizes[row]), pa.array(sequence),
                     pa.array(begin - sequence * length)],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(run, "doc_id bigint, start bigint, length bigint, ids binary, "
                                  "doc_tokens bigint, sequence_id bigint, offset bigint")


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
