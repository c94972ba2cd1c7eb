"""Dense-vector column functions on ``array<double>`` columns.

Every function is a built-in Spark expression (no UDF).  Either operand may be a
column or a literal vector (a Python sequence of numbers).  Unequal lengths
raise an error instead of truncating or padding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VectorLike = Column | Sequence[float]


def as_vector(v: VectorLike) -> Column:
    """A column, or a literal ``array<double>`` built from a sequence."""
    if isinstance(v, Column):
        return v
    return F.array(*[F.lit(float(x)) for x in v]).cast("array<double>")


def _literal(v: VectorLike) -> list[float] | None:
    return None if isinstance(v, Column) else [float(x) for x in v]


def _scalar(s) -> Column:
    return s if isinstance(s, Column) else F.lit(float(s))


def _same_length(x: Column, y: Column, result: Column, what: str) -> Column:
    return F.when(
        F.size(x) != F.size(y),
        F.raise_error(F.lit(f"{what}: vectors of unequal length")),
    ).otherwise(result)


def vec_scale(x: VectorLike, s) -> Column:
    """x * s element by element."""
    sc = _scalar(s)
    return F.transform(as_vector(x), lambda v: v * sc)


def vec_add(x: VectorLike, y: VectorLike) -> Column:
    """x + y element by element; unequal lengths are an error."""
    xc, yc = as_vector(x), as_vector(y)
    return _same_length(xc, yc, F.zip_with(xc, yc, lambda a, b: a + b), "vec_add")


def vec_sub(x: VectorLike, y: VectorLike) -> Column:
    """x - y element by element; unequal lengths are an error."""
    xc, yc = as_vector(x), as_vector(y)
    return _same_length(xc, yc, F.zip_with(xc, yc, lambda a, b: a - b), "vec_sub")


def vec_dot(x: VectorLike, y: VectorLike) -> Column:
    """Sum of x_i * y_i, added left to right; unequal lengths are an error.

    With a literal operand the product is unrolled into scalar arithmetic,
    which Spark compiles with whole-stage code generation."""
    lit_y, lit_x = _literal(y), _literal(x)
    if lit_x is not None and lit_y is None:
        x, y, lit_x, lit_y = y, x, lit_y, lit_x
    xc = as_vector(x)
    if lit_y is not None:
        n = len(lit_y)
        total = F.lit(0.0)
        for i, w in enumerate(lit_y):
            total = total + xc[i] * F.lit(w)
        return F.when(
            F.size(xc) != F.lit(n),
            F.raise_error(F.lit("vec_dot: vectors of unequal length")),
        ).otherwise(total)
    yc = as_vector(y)
    prod = F.zip_with(xc, yc, lambda a, b: a * b)
    total = F.aggregate(prod, F.lit(0.0), lambda acc, v: acc + v)
    return _same_length(xc, yc, total, "vec_dot")


def sq_norm(x: VectorLike) -> Column:
    """Sum of x_i squared."""
    xc = as_vector(x)
    return F.aggregate(xc, F.lit(0.0), lambda acc, v: acc + v * v)


def residual(features: VectorLike, label, weights: VectorLike) -> Column:
    """w . x - y."""
    return vec_dot(features, weights) - _scalar(label)


def row_gradient(features: VectorLike, label, weights: VectorLike) -> Column:
    """Squared-error gradient of one row: 2 (w . x - y) x."""
    r2 = F.lit(2.0) * residual(features, label, weights)
    return vec_scale(features, r2)


def gradient_from_residual(features: VectorLike, res: Column) -> Column:
    """2 * res * x, for a residual already bound to a column."""
    return vec_scale(features, F.lit(2.0) * res)


def normalized_step(gradient: Column, alpha: float, eps: float = 1e-8) -> Column:
    """g * alpha / sqrt(g . g + eps): a step of length just under alpha."""
    root = F.sqrt(sq_norm(gradient) + F.lit(float(eps)))
    a = F.lit(float(alpha))
    return F.transform(gradient, lambda v: v * a / root)


def all_finite(x: Column) -> Column:
    """True when every element is non-null and finite (false, never null)."""
    return F.coalesce(
        F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf")))),
        F.lit(False),
    )


def is_finite(c: Column) -> Column:
    """True for a non-null finite double (false, never null).  Written with an
    explicit null test so a filter on it pushes ``IsNotNull`` into the scan."""
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))


def vector_report(cases: DataFrame) -> DataFrame:
    """For rows ``(case_id, x, y)`` of vectors: x*10, x.y, x+y, x+x and x-y."""
    x, y = F.col("x"), F.col("y")
    return cases.select(
        F.col("case_id").cast("int").alias("case_id"),
        vec_scale(x, 10.0).alias("scaled"), vec_dot(x, y).alias("dot"),
        vec_add(x, y).alias("added"), vec_add(x, x).alias("doubled"),
        vec_sub(x, y).alias("diff"))
