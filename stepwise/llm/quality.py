"""A quality classifier over document statistics.

Random Fourier features turn statistics of a text into coordinates whose inner
products approximate a Gaussian kernel.  A ridge regression on them needs only
sums over the labelled rows, which every partition adds up for itself.  The sums
are kept by fold, so that each row is also scored by a model that has not seen
it; isotonic regression on those scores turns scores into probabilities.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.common import annotated, stored, text_bytes
from stepwise.session import ship_package

STATISTICS = ("bytes", "words", "lower", "upper", "digits", "spaces", "marks", "beyond_ascii", "word_length",
              "distinct_words", "commonest_word", "repeated_next", "long_words", "marked_words", "distinct_lines",
              "line_words", "compressed")
FEATURES, FOLDS, RIDGE, SEED = 256, 4, 1e-3, 17
SCORE_STEPS = 1000
_IS = {name: np.array([test(bytes([b])) for b in range(256)]) for name, test in {
    "lower": bytes.islower, "upper": bytes.isupper, "digits": bytes.isdigit, "spaces": bytes.isspace}.items()}


def statistics(text: bytes) -> list[float]:
    """The ``STATISTICS`` of a whole text; an empty one has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, n = len(text), len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = {name: counts[chosen].sum() / size for name, chosen in _IS.items()}
    beyond = counts[128:].sum() / size
    seen = Counter(words)
    lines = text.splitlines()
    return [math.log1p(size), math.log1p(n), *shares.values(), 1 - beyond - sum(shares.values()), beyond,
            math.log(size / n), len(seen) / n, max(seen.values()) / n,
            sum(a == b for a, b in pairwise(words)) / n, sum(len(w) > 20 for w in words) / n,
            sum(w[-1] in b"!#$%&*|=~^" for w in words) / n, len(set(lines)) / max(1, len(lines)),
            math.log(n / max(1, len(lines))), len(zlib.compress(text, 1)) / size]


@dataclass
class QualityModel:
    """What turns statistics into a score between 0 and 1."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        raw = fourier_features(rows, self.centre, self.spread) @ self.weights
        return np.interp(raw, self.scores, self.probabilities)


def fourier_features(rows: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    chance = np.random.default_rng(SEED)
    width = math.sqrt(len(centre))
    directions = chance.normal(0, 1 / width, (len(centre), FEATURES))
    phases = chance.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - centre) / spread, -6, 6)
    waves = math.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases)
    return np.hstack([waves, np.ones((len(rows), 1))])


def rising(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the rising step function nearest to ``labels``, as
    the mean score and the value of each step.  ``scores`` ascend."""
    steps: list[list[float]] = []
    for score, label, weight in zip(scores, labels, weights):
        steps.append([score * weight, label * weight, weight])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    table = np.array(steps)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _summed(parts: DataFrame) -> dict[int, np.ndarray]:
    """Add up matrices by fold: a few tasks stream over all, the driver adds
    what they leave."""
    side = FEATURES + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, matrix in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(matrix.as_buffer(), np.float64)
                sums[fold] = sums[fold] + values if fold in sums else values
        yield pa.record_batch([pa.array(sums.keys(), pa.int32()), pa.array(
            [v.tobytes() for v in sums.values()], pa.binary())], names=["fold", "sums"])

    total = {fold: np.zeros((side, side)) for fold in range(FOLDS)}
    for fold, matrix in parts.repartition(4).mapInArrow(run, parts.schema).toLocalIterator():
        total[fold] += np.frombuffer(bytes(matrix), np.float64).reshape(side, side)
    return total


def _ridge(sums: np.ndarray) -> np.ndarray:
    """Weights from the products of features and label, constant included."""
    gram, right = sums[:-1, :-1], sums[:-1, -1]
    penalty = np.diag(np.r_[np.full(FEATURES, RIDGE * max(gram[-1, -1], 1)), 1e-9])
    return np.linalg.solve(gram + penalty, right)


def fitted(rows: DataFrame) -> QualityModel | None:
    """Fit on ``rows`` with ``numbers`` (statistics), ``label`` (0 or 1) and
    ``fold``; nothing can be learned from no rows."""
    ship_package(rows.sparkSession)
    values = [F.get("numbers", i) for i in range(len(STATISTICS))]
    basis = rows.agg(F.count("*"), *[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    if not basis[0]:
        return None
    centre, spread = np.array(basis[1:], float).reshape(2, -1)
    spread = np.where(spread > 1e-9, spread, 1.0)

    def table(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers = np.array(batch.column(0).to_pylist(), float).reshape(-1, len(STATISTICS))
        return (fourier_features(numbers, centre, spread), *(batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2)))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            features, label, fold = table(batch)
            both = np.hstack([features, label[:, None]])
            for f in range(FOLDS):
                sums[f] += both[fold == f].T @ both[fold == f]
        yield pa.record_batch([pa.array(range(FOLDS), pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())],
                              names=["fold", "sums"])

    sums = _summed(rows.mapInArrow(products, "fold int, sums binary"))
    whole = sum(sums.values())
    unseen = np.stack([_ridge(whole - sums[f]) for f in range(FOLDS)])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, label, fold = table(batch)
            score = np.clip((features * unseen[fold]).sum(axis=1), -1, 2)
            yield pa.record_batch([pa.array(np.rint(score * SCORE_STEPS).astype(np.int32)), pa.array(label.astype(float))],
                                  names=["step", "label"])

    seen = rows.mapInArrow(steps, "step int, label double").groupBy("step").agg(
        F.avg("label"), F.count("*")).orderBy("step").collect()
    scores, labels, weights = np.array([tuple(r) for r in seen], float).T
    return QualityModel(centre, spread, _ridge(whole), *rising(scores / SCORE_STEPS, labels, weights))


def scored(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Struct ``row`` with the columns ``keep`` of ``docs``, and ``score``: the
    probability that ``labels.quality`` is 1, from the text alone.

    All rows of ``labels`` (``doc_id, quality``) with both values are learned
    from.  A null text counts as empty; if nothing is labelled, scores are 0.5.
    """

    def work(values: list[bytes]) -> pa.StructArray:
        return pa.StructArray.from_arrays([pa.array([statistics(v) for v in values], pa.list_(pa.float64()))], ["numbers"])

    found = stored(annotated(docs, text_bytes(), work, "numbers array<double>", list(dict.fromkeys([*keep, "doc_id"]))),
                   "text-statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    model = fitted(found.select(F.col("row.doc_id").alias("doc_id"), "result.numbers").join(known, "doc_id").select(
        "numbers", "label", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")))

    def score(values: list[list[float]]) -> pa.StructArray:
        rows = np.array(values, float)
        return pa.StructArray.from_arrays([pa.array(model(rows) if model else np.full(len(rows), 0.5))], ["score"])

    flat = annotated(found, F.col("result.numbers"), score, "score double", ["row"])
    return flat.select("row.row", "result.score")


def is_good(least_score: float = 0.3) -> Column:
    return F.col("score") >= least_score
