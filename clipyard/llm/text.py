"""Helpers shared by the text operators: Arrow batches of texts in, words and spans out."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

#: Byte table for words of ASCII letters, digits and any non-ASCII character: A-Z fold to a-z, other bytes part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def strings(column: pa.Array) -> Iterator[str]:
    """Each text of a batch, one at a time; null reads as empty."""
    for value in column:
        yield value.as_py() or ""


def utf8(column: pa.Array) -> Iterator[bytes]:
    """Each text of a batch as UTF-8 bytes; null reads as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text, in order."""
    return text.translate(WORD_BYTES).split()


def span_lists(documents: Iterable[list[tuple[str, int, int]]]) -> pa.Array:
    """Arrow array with one list of ``(kind, start, end)`` per document."""
    offsets, kinds, starts, ends = [0], [], [], []
    for spans in documents:
        for kind, start, end in spans:
            kinds.append(kind)
            starts.append(start)
            ends.append(end)
        offsets.append(len(kinds))
    struct = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.asarray(offsets, dtype=np.int32)), struct)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in list order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
