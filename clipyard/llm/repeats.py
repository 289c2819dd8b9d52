"""Remove text that an earlier document already has, by the byte and across the whole corpus.

Texts are cut into blocks where their content says so, and a block equal to one of an earlier document
is removed at once: whatever it could tell later documents, the earlier block does.

In the rest, every string of ``length`` bytes holds an anchor, a short substring picked by its hash
alone, so equal strings hold equal anchors. The surroundings of an anchor are the strings it is picked
in. Those of anchors that several documents have meet in one task, which sorts their suffixes and finds
common prefixes on the Burrows-Wheeler transform: intervals of suffixes are extended backward
breadth-first, so prefixes come by increasing length, and the search stops at ``length``. Suffixes still
in one interval then start with the same string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from clipyard.llm.components import saved

#: Bytes of an anchor.
ANCHOR = 20
#: Bytes of surroundings indexed at once, and of texts searched for anchors at once: few enough for a processor's cache.
BLOCK_BYTES = 1 << 17
CHUNK_BYTES = 1 << 17
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
NONE = np.iinfo(np.int64).max
#: Bits of the table that tells which texts may have covered blocks; its size does not grow with the corpus.
SLOTS = 1 << 24


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (a ufunc such as minimum) over every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def anchors(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(stretch, hash, first, last)`` of the anchors of stretches that follow one another in ``text``.

    ``ends`` says where the stretches end; each has ``length`` bytes or more. The anchor of a string of
    ``length`` bytes is the leftmost least hash in it. The strings that share an anchor start at ``first`` and
    up to ``last``, exclusive.
    """
    eight = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    n = len(text) - ANCHOR + 1
    hashes = eight[:n] * ODD[0] ^ eight[8:n + 8] * ODD[1] ^ eight[ANCHOR - 8:] * ODD[2]
    hashes ^= hashes >> np.uint64(31)
    hashes *= ODD[3]
    hashes ^= hashes >> np.uint64(32)
    hashes |= np.uint64(1)
    width = length - ANCHOR + 1
    edge = np.zeros(width - 1, np.uint64)
    least = sliding(hashes, width, np.minimum)
    # strings that cross the end of a stretch have no anchor; no hash is zero
    least[(ends[:-1, None] - np.arange(1, length)).ravel()] = 0
    place = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    found, stretch = hashes[place], np.searchsorted(ends, place, "right")
    # an anchor takes over where it enters with a smaller hash, or where the one before it leaves
    first = np.zeros(len(place), np.int64)
    first[1:] = np.where(found[1:] < found[:-1], place[1:] - width + 1, place[:-1] + 1)
    head = np.flatnonzero(np.diff(stretch)) + 1
    first[head] = ends[stretch[head] - 1]
    last = np.append(first[1:], ends[-1] - length + 1)
    last[head - 1] = ends[stretch[head - 1]] - length + 1
    last = np.minimum.accumulate(last[::-1])[::-1]
    used = first < last
    return stretch[used], found[used].view(np.int64), first[used], last[used]


def blocks(text: bytes, length: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the blocks of a text, about 512 bytes each.

    A block runs ``length - 1`` bytes into the next one, so every string of ``length`` bytes is in the
    block in which it starts.
    """
    if len(text) < length:
        return []
    hashes = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,)) * ODD[0]
    cuts = np.flatnonzero(hashes >> np.uint64(55) == 0)
    # long runs of one character must not be cut at every byte
    cuts = cuts[(np.diff(cuts, prepend=0) > 64) & (cuts <= len(text) - length)].tolist()
    return list(zip([0, *cuts], [*(c + length - 1 for c in cuts), len(text)]))


def open_slices(text: bytes, covered: pa.ListScalar, length: int) -> Iterator[tuple[int, bytes]]:
    """``(start, bytes)`` of the stretches of a text outside its ``covered`` blocks, given by their starts."""
    gone = set(covered.as_py() or ())
    if not gone:
        if len(text) >= length:
            yield 0, text
        return
    begin = None
    for start, end in blocks(text, length):
        if start in gone:
            if begin is not None:
                yield begin, text[begin:start + length - 1]
            begin = None
        elif begin is None:
            begin = start
    if begin is not None:
        yield begin, text[begin:]


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of the cyclic ``text`` sorted by at least ``depth`` bytes, and the rank of each; equal ones share it."""
    padded = np.concatenate([text, text[:8]]) if len(text) >= 8 else np.resize(text, len(text) + 8)
    keys = np.ndarray((len(text),), ">u8", padded.tobytes(), 0, (1,)).astype(np.uint64)
    known = 8
    # as many ranks as fit into 63 bits make the next key
    joined = max(2, 63 // len(text).bit_length())
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if known >= depth:
            return order, rank
        keys = rank
        for i in range(1, joined):
            keys = keys * len(text) + np.roll(rank, -i * known)
        known *= joined


def common_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of the cyclic ``text``, and a flag where the first ``length`` bytes differ from the one before.

    Letters of the transform are blocks of bytes. A level extends every interval backward by one
    block: two neighbours part there if the suffixes one block on lie in different intervals.
    """
    block = max(b for b in range(1, 17) if length % b == 0)
    order, _ = suffix_order(text, length + block)
    row = np.empty(len(text), np.int64)
    row[order] = np.arange(len(text))
    parted = np.ones(len(text), bool)
    parted[1:] = False
    for i in range(block):
        letter = text[(order + i) % len(text)]
        parted[1:] |= letter[1:] != letter[:-1]
    following = row[(order + block) % len(text)]
    low, high = np.minimum(following[:-1], following[1:]), np.maximum(following[:-1], following[1:])
    for _ in range(length // block - 1):
        interval = np.cumsum(parted)
        parted[1:] |= interval[low] != interval[high]
    return order, parted


def open_anchors(texts: pa.Array, covered: pa.Array, length: int) -> Iterator[tuple]:
    """``(row, anchor, start, joined, low, high)`` of all anchors outside covered blocks, for some texts at a time.

    ``start`` is where the surroundings of an anchor begin in the text of its row: all open strings of ``length``
    bytes it is picked in. Their bytes are ``joined[low:high]``.
    """
    def search() -> tuple:
        joined, ends = b"".join(parts), np.cumsum([len(part) for part in parts])
        stretch, hashes, low, last = anchors(joined, ends, length)
        shift = np.array(begins) - np.append(0, ends[:-1])
        return np.array(rows)[stretch], hashes, low + shift[stretch], joined, low, last + length - 1

    rows, begins, parts, size = [], [], [], 0
    for row, (value, gone) in enumerate(zip(texts, covered)):
        for begin, part in open_slices(value.as_py() or b"", gone, length):
            rows.append(row)
            begins.append(begin)
            parts.append(part)
            size += len(part)
        if size >= CHUNK_BYTES:
            yield search()
            rows, begins, parts, size = [], [], [], 0
    if parts:
        yield search()


def digest(part: bytes) -> int:
    return xxh3_64_intdigest(part) - (1 << 63)


def first_owners(parts: list[bytes], first: np.ndarray, last: np.ndarray,
                 length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(part, start, end, owner)``: stretches of the parts that several ids have, with the smallest of these.

    A part stands for all texts that hold it; ``first`` and ``last`` are their smallest and largest id.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    begin = np.cumsum(sizes) - sizes
    order, parted = common_prefix_classes(np.frombuffer(b"".join(parts), np.uint8), length)
    part = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(part)) - begin[part]
    whole = offset + length <= sizes[part]
    heads, interval = np.flatnonzero(parted), np.empty(len(part), np.int64)
    interval[order] = np.cumsum(parted) - 1
    owner = np.minimum.reduceat(np.where(whole, first[part], NONE)[order], heads)[interval]
    shared = whole & (owner < np.maximum.reduceat(np.where(whole, last[part], -NONE)[order], heads)[interval])
    part, offset, owner = part[shared], offset[shared], owner[shared]
    head = np.ones(len(part), bool)
    head[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    head = np.flatnonzero(head)
    tail = np.append(head[1:], len(part))[:len(head)] - 1
    return zip(part[head].tolist(), offset[head].tolist(), (offset[tail] + length).tolist(), owner[head].tolist())


def _removed(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans, joined where they touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def maybe_listed(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """``texts`` with a column ``maybe``: true for every ``id`` of ``listed`` and, by chance, for a few others."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot % 64)
    bits = listed.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (texts.withColumn("word", F.shiftright(slot, 6)).join(F.broadcast(bits), "word", "left")
            .select(*texts.columns, F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)).alias("maybe")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``key``, ``kept`` (bytes), ``spans`` and ``n_bytes`` for every row of ``docs``.

    Removes each UTF-8 byte inside a string of ``length`` bytes that also starts in a document with a
    smaller key. Strings are judged on the input texts and do not cross documents. ``spans`` lists the
    removed runs as byte offsets, end exclusive. Null texts are empty. Keys are whole numbers and
    name one text each; repeated rows get the same result. Rows with a null key are left whole, and
    nothing is removed on their account.
    """
    texts = docs.select(F.coalesce(key, F.lit(-NONE)).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    named = texts.where(F.col("id") > -NONE).select("id", "text")
    owned_type = pa.schema([(name, pa.int64()) for name in ("anchor", "part", "start", "end", "owner")])
    out = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("known", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(xxh3_128_digest(value[a:b]), id_, a)
                    for id_, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for a, b in blocks(value or b"", length)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["digest", "id", "at"])

    cuts = named.mapInArrow(cut, "digest binary, id long, at long")
    first = cuts.groupBy("digest").agg(F.min("id").alias("first"))
    covered = saved(cuts.join(first, "digest").where("first < id").groupBy("id").agg(F.collect_list("at").alias("covered")),
                    "covered_blocks")
    # texts without covered blocks are marked where they are read, and only the others exchanged
    sifted = maybe_listed(texts, covered)
    unmarked = (sifted.where("maybe").drop("maybe").join(covered, "id", "left")
                .union(sifted.where("not maybe").select("id", "text", F.lit(None).cast(covered.schema["covered"].dataType))))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros(0, np.int64)
            found = [(hashes, row) for row, hashes, *_ in open_anchors(*batch.columns[1:], length)]
            hashes, row = (np.concatenate(column) for column in zip((none, none), *found))
            order = np.argsort(hashes, kind="stable")
            hashes, row = hashes[order], row[order]
            owner = batch.column(0).to_numpy()[row]
            once = owner > -NONE
            once[1:] &= (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            hashes, owner = hashes[once], owner[once]
            head = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
            shared = ~(head & np.concatenate([head[1:], [True]])[:len(hashes)])
            # an anchor that several of these documents have needs no answer, but tells the other tasks once
            tell = shared & head
            yield pa.record_batch([pa.array(np.concatenate([hashes, hashes[tell]])),
                                   pa.array(np.concatenate([owner, np.full(tell.sum(), -NONE)])),
                                   pa.array(np.concatenate([shared, np.zeros(tell.sum(), bool)]))], schema=out)

    marked = unmarked.mapInArrow(mark, "anchor long, id long, known boolean")
    own = F.when(F.col("known"), F.col("id")).otherwise(F.lit(-NONE))
    shared = saved(marked.withColumn("n", F.count("*").over(Window.partitionBy("anchor", own)))
                   .where((F.col("known") | (F.col("n") > 1)) & (F.col("id") > -NONE))
                   .groupBy("id").agg(F.collect_list("anchor").alias("anchors")), "shared_anchors")
    # one exchange of the texts by key serves all joins from here on
    rest = texts.join(covered, "id", "left")
    candidates = rest.join(shared, "id").select("id", "text", "covered", "anchors")

    def surround(batches: Iterator[pa.RecordBatch], occurrences: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, bytes], tuple[int, int]] = {}
            rows = []
            ids, (texts_, gone, wanted) = batch.column(0).to_numpy(), batch.columns[1:]
            offsets, wanted = wanted.offsets.to_numpy(), wanted.values.to_numpy()
            for row, hashes, start, joined, low, high in open_anchors(texts_, gone, length):
                # an anchor that one of these texts shares is shared by all that have it
                kept = np.isin(hashes, wanted[offsets[row[0]]:offsets[row[-1] + 1]])
                parts = [joined[a:b] for a, b in zip(low[kept].tolist(), high[kept].tolist())]
                names = hashes[kept].tolist(), ids[row[kept]].tolist()
                if occurrences:
                    rows += zip(names[0], map(digest, parts), names[1], start[kept].tolist())
                else:
                    for anchor, id_, part in zip(*names, parts):
                        first, last = found.get((anchor, part), (id_, id_))
                        found[anchor, part] = min(first, id_), max(last, id_)
            rows = rows if occurrences else [(*name, *ids) for name, ids in found.items()]
            names = ["anchor", "part", "id", "at"] if occurrences else ["anchor", "part", "first", "last"]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def owners(group: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
            found: dict[tuple[int, bytes], tuple[int, int]] = {}
            for anchor, part, first, last in group:
                low, high = found.get((anchor, part), (first, last))
                found[anchor, part] = min(low, first), max(high, last)
            # surroundings that are the only ones of their anchor have nothing to be compared with
            several = Counter(anchor for anchor, _ in found)
            rows = [(a, digest(p), 0, len(p), ids[0]) for (a, p), ids in found.items() if several[a] == 1 and ids[0] < ids[1]]
            compared = [(a, p, *ids) for (a, p), ids in found.items() if several[a] > 1]
            if compared:
                anchor, parts, first, last = zip(*compared)
                runs = first_owners(list(parts), np.array(first), np.array(last), length)
                rows += [(anchor[i], digest(parts[i]), start, end, owner) for i, start, end, owner in runs]
            return pa.record_batch([pa.array(c, kind.type) for c, kind in zip(zip(*rows), owned_type)] if rows else
                                   [pa.array([], kind.type) for kind in owned_type], schema=owned_type)

        group, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= BLOCK_BYTES and row[0] != group[-1][0]:
                    yield owners(group)
                    group, size = [], 0
                group.append(row)
                size += len(row[1])
        if group:
            yield owners(group)

    owned = (candidates.mapInArrow(lambda b: surround(b, False), "anchor long, part binary, first long, last long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(index, "anchor long, part long, start long, end long, owner long"))
    spans = (candidates.mapInArrow(lambda b: surround(b, True), "anchor long, part long, id long, at long")
             .join(owned, ["anchor", "part"]).where("owner < id")
             .groupBy("id").agg(F.collect_list(F.struct((F.col("at") + F.col("start")).alias("start"),
                                                        (F.col("at") + F.col("end")).alias("end"))).alias("spans")))

    def keep(value: pa.Array, covered: pa.Array, found: pa.Array) -> pa.Array:
        bounds, all_spans = found.offsets.to_pylist(), found.values
        pairs = list(zip(all_spans.field("start").to_pylist(), all_spans.field("end").to_pylist()))
        kept, spans, sizes = [], [], []
        for text_, gone, low, high in zip(value, covered, bounds, bounds[1:]):
            whole, starts = text_.as_py() or b"", set(gone.as_py() or ())
            own = [(a, b) for a, b in blocks(whole, length) if a in starts] if starts else []
            removed = _removed(own + pairs[low:high])
            cuts = [0, *(at for span in removed for at in span), len(whole)]
            kept.append(b"".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            spans.append(removed)
            sizes.append(len(whole))
        ends = pa.array(np.cumsum([0, *map(len, spans)]), pa.int32())
        flat = [pa.array([span[i] for removed in spans for span in removed], pa.int64()) for i in (0, 1)]
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["start", "end"])),
             pa.array(sizes, pa.int64())], ["kept", "spans", "n_bytes"])

    result = F.arrow_udf(keep, "struct<kept:binary,spans:array<struct<start:long,end:long>>,n_bytes:long>")
    return (rest.join(spans, "id", "left").select("id", result.asNondeterministic()("text", "covered", "spans").alias("result"))
            .select(F.when(F.col("id") > -NONE, F.col("id")).cast(docs.schema[key].dataType).alias(key), "result.*"))
