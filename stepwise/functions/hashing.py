"""Seeded hashes that make blocking and resampling reproducible.

Block membership and visit order are data, not an accident of the cluster:
``h(s)`` is the first 8 hex digits of ``md5(s)`` read as an unsigned 32-bit
integer, and every row's block and order come from ``h(seed:id)``.  The same
value is easy to state in plain SQL, so results do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def md5_prefix_hash(text: Column) -> Column:
    """First 8 hex digits of md5(text) as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed, *parts) -> Column:
    """h(seed || ':' || part1 || ':' || part2 ...)."""
    pieces = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")]
    for p in parts:
        pieces.append(p.cast("string") if isinstance(p, Column) else F.lit(str(p)))
    return md5_prefix_hash(F.concat_ws(":", *pieces))


def block_of(ord_col: Column, n_blocks) -> Column:
    """Block id from a row's order hash."""
    nb = n_blocks if isinstance(n_blocks, Column) else F.lit(int(n_blocks))
    return F.pmod(ord_col, nb.cast("bigint")).cast("int")


def poisson_cdf(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable of mean ``rate``,
    until the CDF stops growing in double precision."""
    if rate <= 0:
        raise ValueError("Poisson rate must be positive")
    pmf = math.exp(-rate)
    cdf = pmf
    values = [cdf]
    k = 0
    limit = int(rate + 60 * math.sqrt(rate) + 100)
    while k < limit:
        k += 1
        pmf *= rate / k
        nxt = cdf + pmf
        if nxt == cdf and k > rate:
            break
        cdf = nxt
        values.append(cdf)
    return values


def poisson_multiplicity(u: Column, rate: float) -> Column:
    """Least k >= 0 with P(X <= k) > u, for X Poisson of mean ``rate``.

    A binary search over the CDF written as nested CASE expressions (depth
    log2 of the table size), so it compiles with whole-stage code generation."""
    cdf = poisson_cdf(rate)

    def search(lo: int, hi: int) -> Column:
        # the answer lies in [lo, hi]; hi == len(cdf) means u is above every entry
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(u < F.lit(cdf[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(cdf)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def uniform_from_hash(h: Column) -> Column:
    """(h + 0.5) / 2^32, a uniform value strictly inside (0, 1)."""
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_32)
