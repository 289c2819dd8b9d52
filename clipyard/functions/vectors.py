"""Dense-vector expressions over ``array<float>`` columns, computed in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_of_squares(v: Column) -> Column:
    """Sum of squared components, accumulated in double."""
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(v: Column) -> Column:
    return F.sqrt(sum_of_squares(v))


def scale(v: Column, factor: Column) -> Column:
    """Multiply every component by ``factor`` (double), storing floats."""
    return F.transform(v, lambda x: (x.cast("double") * factor).cast("float"))


def divide(v: Column, divisor: Column) -> Column:
    """Divide every component by ``divisor`` in double, storing floats."""
    return F.transform(v, lambda x: (x.cast("double") / divisor).cast("float"))


def with_norm(v: Column, fn) -> Column:
    """Apply ``fn(vector, norm)`` with the norm computed once per row.

    A norm used inside a ``transform`` lambda would otherwise be re-evaluated for every
    component; binding it through a one-element array keeps the cost linear.
    """
    bound = F.array(F.struct(v.alias("v"), l2_norm(v).alias("n")))
    return F.transform(bound, lambda p: fn(p["v"], p["n"]))[0]


def l2_normalize(v: Column) -> Column:
    """Unit vector of ``v`` (floats, divided in double); a zero or null norm gives null."""
    return with_norm(v, lambda vec, n: F.when(n > 0, divide(vec, n)))


def unit_double(v: Column) -> Column:
    """Unit vector of ``v`` kept in double; a zero or null norm gives null."""
    return with_norm(v, lambda vec, n: F.when(n > 0, F.transform(vec, lambda x: x.cast("double") / n)))


def dot(a: Column, b: Column) -> Column:
    """Inner product in double; null when lengths differ."""
    return F.when(F.size(a) == F.size(b), F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"),
        lambda acc, x: acc + x))
