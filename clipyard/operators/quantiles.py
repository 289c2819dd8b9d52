"""Exact quantiles of a numeric column, or of all components of a vector column, from mergeable histograms.

A sort of all values, or a row per vector component, would shuffle the whole column. Here the values are
read as numbers whose order is that of their bits, and found 16 bits at a time: every task counts how often
each of the 65,536 next digits follows the digits known so far, and only these counts are added up. A column
of floats takes two passes, any other four, whatever the number or spread of the values.

Quantile ``q`` of ``n`` values is the value at 0-based position ``q * (n - 1)`` of the sorted values,
interpolated linearly between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from clipyard.session import ship_package

DIGIT = 16


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the floating-point ``values``; both zeros are equal."""
    unsigned = np.dtype(f"u{values.itemsize}").type
    bits = (values + values.dtype.type(0)).view(unsigned)
    sign = unsigned(1 << (8 * values.itemsize - 1))
    return np.where(bits & sign, ~bits, bits | sign)


def value_of(bits: int, size: int) -> float:
    """The value with the given :func:`ordered_bits`, of a type with ``size`` bytes."""
    sign = 1 << (8 * size - 1)
    plain = bits ^ sign if bits & sign else ~bits & (2 * sign - 1)
    return float(np.array(plain, f"u{size}").view(f"f{size}"))


def _digit_counts(df: DataFrame, size: int, shift: int, known: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each group of ``known`` leading digits, the digits that follow at ``shift`` in order, and their counts."""
    top = shift + DIGIT == 8 * size

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {lead: np.zeros(1 << DIGIT, np.int64) for lead in known}
        for batch in batches:
            column = batch.column(0)
            values = column.flatten() if pa.types.is_list(column.type) else column
            bits = ordered_bits(values.drop_null().to_numpy(zero_copy_only=False)) >> shift
            for lead, total in totals.items():
                following = bits if top else bits[bits >> DIGIT == lead]
                total += np.bincount((following & ((1 << DIGIT) - 1)).astype(np.int64), minlength=1 << DIGIT)
        for lead, total in totals.items():
            digits = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(digits), lead, np.int64)), pa.array(digits),
                                              pa.array(total[digits])], ["lead", "digit", "n"])

    counts = (df.mapInArrow(count, "lead long, digit long, n long").groupBy("lead", "digit")
              .agg(F.sum("n").alias("n")).toArrow())
    lead, digit, n = (counts[c].to_numpy() for c in ("lead", "digit", "n"))
    order = np.lexsort((digit, lead))
    return {k: (digit[order][lead[order] == k], n[order][lead[order] == k]) for k in known}


def exact_quantiles(df: DataFrame, col: str, qs: list[float]) -> list[float | None]:
    """Exact linear-interpolated quantiles ``qs`` of the non-null values of ``col``, or of all its components.

    Without any value every quantile is null. NaN sorts last.
    """
    ship_package(df.sparkSession)
    kind = df.schema[col].dataType
    element = kind.elementType if isinstance(kind, ArrayType) else kind
    size = 4 if isinstance(element, FloatType) else 8
    wanted = "float" if size == 4 else "double"
    values = df.select(F.col(col).cast(f"array<{wanted}>" if isinstance(kind, ArrayType) else wanted).alias("x"))
    shifts = range(8 * size - DIGIT, -1, -DIGIT)
    counts = _digit_counts(values, size, shifts[0], [0])
    n = int(counts[0][1].sum())
    if not n:
        return [None for _ in qs]
    positions = [q * (n - 1) for q in qs]
    found = {r: (0, r) for p in positions for r in (int(p), min(int(p) + 1, n - 1))}  # rank: leading digits, rank among them
    for shift in shifts:
        if shift != shifts[0]:
            counts = _digit_counts(values, size, shift, sorted({lead for lead, _ in found.values()}))
        for rank, (lead, within) in found.items():
            digits, times = counts[lead]
            up_to = np.cumsum(times)
            at = int(np.searchsorted(up_to, within, side="right"))
            found[rank] = (lead << DIGIT | int(digits[at]), within - int(up_to[at] - times[at]))
    out = []
    for p in positions:
        low, high = (value_of(found[r][0], size) for r in (int(p), min(int(p) + 1, n - 1)))
        out.append(low + (high - low) * (p - int(p)) if high != low else low)
    return out
