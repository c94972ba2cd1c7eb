"""Regression sums over joined tables, without building the joined rows.

Over any rows the sums of products of all pairs of values (with 1 as one of the
values, so that counts and plain sums are among them) are all that squared-error
regression needs.  If a joined table adds values ``u`` to every row of a key, the
new sums follow from those of the key: ``sum(x * u) = sum(x) * u``.  So each table
is added up by the key of the next join first, and only sums are joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE = "1"


def _product(a: str, b: str) -> str:
    return f"{a}*{b}"


@dataclass(frozen=True)
class JoinedMoments:
    """Sums of products of ``names`` for each value of a key."""

    sums: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame, key: str, values: Mapping[str, Column]) -> "JoinedMoments":
        """The sums of ``rows`` by ``key``; rows without one join nothing."""
        named = {ONE: F.lit(1.0), **values}
        products = {_product(a, b): named[a] * named[b] for i, a in enumerate(named) for b in list(named)[i:]}
        sums = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
            *[F.sum(p).alias(name) for name, p in products.items()])
        return cls(sums, tuple(named))

    def joined(self, table: DataFrame, on: str, values: Mapping[str, Column], then: str | None = None) -> "JoinedMoments":
        """The sums after an inner join with ``table`` whose column ``on`` is the
        key, which adds ``values``; by its column ``then``, or over all rows."""
        right = table.select(F.col(on).alias("key"), (F.col(then) if then else F.lit(0)).alias("next"),
                             *[v.alias(name) for name, v in values.items()])
        products = [F.sum(_quoted(a, b)).alias(_product(a, b)) for a, b in _pairs(self.names)]
        products += [F.sum(_quoted(ONE, a) * F.col(u)).alias(_product(a, u)) for u in values for a in self.names]
        products += [F.sum(_quoted(ONE, ONE) * F.col(u) * F.col(v)).alias(_product(u, v)) for u, v in _pairs(tuple(values))]
        sums = self.sums.join(right, "key").where(F.col("next").isNotNull()).groupBy(F.col("next").alias("key")).agg(*products)
        return JoinedMoments(sums, (*self.names, *values))

    def matrix(self) -> np.ndarray:
        """The sums over all keys, one row and column for each name."""
        pairs = _pairs(self.names)
        found = self.sums.agg(*[F.sum(_quoted(a, b)) for a, b in pairs]).first()
        out = np.zeros((len(self.names),) * 2)
        for (a, b), value in zip(pairs, found):
            i, j = self.names.index(a), self.names.index(b)
            out[i, j] = out[j, i] = value or 0.0
        return out


def _pairs(names: tuple[str, ...]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(names) for b in names[i:]]


def _quoted(a: str, b: str) -> Column:
    return F.col(f"`{_product(a, b)}`")
