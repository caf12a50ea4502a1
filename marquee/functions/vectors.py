"""Vector expressions on ``array<double>`` columns.

All sums run left to right from 0.0 in double precision, so the same pair
gives the same bits in every plan, in the blocked NumPy scorer
(:mod:`marquee.operators.scoring`) and in SQL engines that fold lists in
order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_array(col: Column | str) -> Column:
    """Cast a float or double array to ``array<double>`` exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("array<double>")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long double arrays, summed in order."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, x: acc + x)


def norm(a: Column | str) -> Column:
    """Euclidean length of a double array."""
    return F.sqrt(dot(a, a))


def is_zero_vector(a: Column | str) -> Column:
    """True when every element is zero."""
    a = F.col(a) if isinstance(a, str) else a
    return F.forall(a, lambda x: x == 0.0)


def scale(a: Column | str, factor: Column) -> Column:
    """Multiply every element by ``factor``."""
    a = F.col(a) if isinstance(a, str) else a
    return F.transform(a, lambda x: x * factor)


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two non-zero vectors: ``dot(a, b) / (|a| * |b|)``."""
    return dot(a, b) / (norm(a) * norm(b))
