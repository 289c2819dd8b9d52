"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together.

Both token sequences spell the text, so byte offsets where tokens of both end cut it into groups, and
the tokens of a group are linked. Neither tokenizer joins a word with the space behind it, so texts are
cut into units there and every distinct unit is tokenized and aligned once per chunk of documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from clipyard.llm.components import saved
from clipyard.llm.text import strings

#: Bytes of text that share one numbering of units.
CHUNK_BYTES = 1 << 24
SPACE = "▁"
#: A space starts a unit, unless it follows other white space or ends the text.
UNIT_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
WIDE_GAPS = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE tokenizer from the text of its JSON file."""

    def __init__(self, spec: str):
        self.model = Tokenizer.from_str(spec)
        self.model.encode_special_tokens = True
        alphabet, vocabulary = byte_alphabet(), self.model.get_vocab(with_added_tokens=False)
        self.spelling = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.spelling[i] = bytes(alphabet[c] for c in entry) if alphabet.keys() >= set(entry) else entry.encode()

    def encode(self, units: list[str]) -> list[list[int]]:
        return [found.ids for found in self.model.encode_batch_fast(units, add_special_tokens=False)]


class PieceTokenizer:
    """A SentencePiece tokenizer, which puts a space before a text, from the bytes of its model file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
                         for i, piece in pieces]
        if any(SPACE in piece.lstrip(SPACE) for _, piece in pieces):
            raise ValueError("a piece joins a word with the space behind it, so texts cannot be cut there")

    def encode(self, units: list[str]) -> list[list[int]]:
        return self.model.encode([unit[1:] for unit in units], num_threads=1)


@cache
def tokenizers(spec: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, loaded once per Python worker, which has one core to itself."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteTokenizer(spec), PieceTokenizer(model)


def units_of(text: str) -> list[str]:
    """Parts of a space and ``text`` that no token of either tokenizer crosses, each without its first space."""
    if not text:
        return []
    spaced = " " + text
    if text[-1] == " " or any(gap in spaced for gap in WIDE_GAPS):
        return [unit[1:] for unit in UNIT_START.split(spaced)]
    return text.split(" ")


def token_table(units: list[str], ids: list[list[int]], spelling: list[bytes]) -> pa.Table:
    """One row per token: the number of its unit, its id, and the key of the byte offset where it ends."""
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()),
                                     pa.array(list(chain.from_iterable(ids)), pa.int32()))
    tokens, parents = lists.flatten(), pc.list_parent_indices(lists)
    ends = pc.cumulative_sum(pa.array(np.fromiter(map(len, spelling), np.int64, len(spelling))).take(tokens)).to_numpy()
    before = np.concatenate([[0], ends])[lists.offsets.to_numpy()[:-1]]
    return pa.table({"unit": parents, "token": tokens, "row": np.arange(len(tokens)),
                     "end": (parents.to_numpy().astype(np.int64) << 32) | (ends - before[parents.to_numpy()])})


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``values`` between ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def joined(values: pa.Array, keys: np.ndarray, separator: str) -> pa.Array:
    """The texts of every run of equal ``keys``, joined."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), values), separator)


def misspelled(units: list[str], ids: list[list[int]], spelling: list[bytes]) -> list[int]:
    """Places of the units that their tokens do not spell."""
    spelled = b"".join(map(spelling.__getitem__, chain.from_iterable(ids)))
    if spelled == "".join(units).encode():
        return []
    return [i for i, unit in enumerate(units) if b"".join(map(spelling.__getitem__, ids[i])) != unit.encode()]


def align(units: list[str], byte_bpe: ByteTokenizer, piece_bpe: PieceTokenizer) -> tuple[dict[str, np.ndarray], pa.Table]:
    """What each unit has, and its links ``unit, pair, n`` with ``pair`` made of both ids.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` and is None for a unit that a tokenizer does not spell exactly.
    """
    sides, ids = (byte_bpe, piece_bpe), [byte_bpe.encode(units), piece_bpe.encode(units)]
    for i in {i for side, found in zip(sides, ids) for i in misspelled(units, found, side.spelling)}:
        ids[0][i] = ids[1][i] = []
    a, b = (token_table(units, found, side.spelling) for side, found in zip(sides, ids))

    closes = a.select(["end", "row"]).join(b.select(["end", "row"]), "end", join_type="inner", right_suffix="_b",
                                           use_threads=False)
    groups = []
    for table, column in ((a, "row"), (b, "row_b")):
        closed = np.zeros(len(table) + 1, np.int64)
        closed[closes[column].to_numpy() + 1] = 1
        groups.append(np.cumsum(closed[:-1]))
    a, b = (table.append_column("group", pa.array(group)) for table, group in zip((a, b), groups))

    texts = pc.binary_join_element_wise(*(joined(pc.cast(table["token"], pa.string()).combine_chunks(), group, ",")
                                          for table, group in zip((a, b), groups)), "|")
    unit_of_group = a["unit"].to_numpy()[np.flatnonzero(np.diff(groups[0], prepend=-1))]
    spelled = np.full(len(units), None, object)
    spelled[np.unique(unit_of_group)] = joined(texts, unit_of_group, ";").to_numpy(zero_copy_only=False)

    left, right = (table.group_by(["group", "token"], use_threads=False).aggregate([("unit", "min"), ([], "count_all")])
                   for table in (a, b))
    links = left.join(right, "group", join_type="inner", right_suffix="_b", use_threads=False)
    n = pc.multiply(links["count_all"], links["count_all_b"])
    pair = (links["token"].to_numpy().astype(np.int64) << 32) | links["token_b"].to_numpy()
    counted = {"n_a": np.bincount(a["unit"], minlength=len(units)), "n_b": np.bincount(b["unit"], minlength=len(units)),
               "n_groups": np.bincount(unit_of_group, minlength=len(units)),
               "n_links": np.bincount(links["unit_min"], n, len(units)).astype(np.int64)}
    return {"groups": spelled, **counted}, pa.table({"unit": links["unit_min"], "pair": pair, "n": n}).sort_by("unit")


class Chunk(dict):
    """Numbers of the distinct units of some documents, and what is known about each."""

    def __init__(self, number: int):
        self.number, self.size, self.new = number, 0, []
        self.units = {"groups": np.zeros(0, object)} | dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), np.zeros(0, np.int64))
        self.pairs = np.zeros(0, np.int64)
        self.links = pa.array([], pa.list_(pa.int32()))

    def __missing__(self, unit: str) -> int:
        self.new.append(" " + unit)
        self[unit] = number = len(self)
        return number

    def align_new(self, *tokenizers) -> tuple[pa.Table, pa.Table]:
        """Align the units not seen before; one row of their links, and the pairs of ids not seen before, with their numbers."""
        first = len(self) - len(self.new)
        described, links = align(self.new, *tokenizers)
        self.units = {name: np.concatenate([known, described[name]]) for name, known in self.units.items()}
        fresh = np.setdiff1d(links["pair"].to_numpy(), self.pairs)
        pairs = pa.table({"pair": pa.array(np.arange(len(fresh)) + len(self.pairs), pa.int32()),
                          "a": pa.array(fresh >> 32, pa.int32()), "b": pa.array(fresh & 0xFFFFFFFF, pa.int32())})
        self.pairs = np.concatenate([self.pairs, fresh])
        offsets = pa.array(np.searchsorted(links["unit"].to_numpy(), np.arange(len(self.new) + 1)), pa.int32())
        numbers = pc.index_in(links["pair"].combine_chunks(), pa.array(self.pairs))
        lists = pa.ListArray.from_arrays(offsets, numbers)
        self.links = pa.concat_arrays([self.links, lists])
        self.new = []
        return pa.table({"unit": [first], **{name: pa.array([column]) for name, column in (
            ("sizes", np.diff(offsets)), ("links", numbers.to_numpy()), ("times", links["n"].to_numpy()))}}), pairs

    def holders(self, units: pa.ListArray) -> pa.Table:
        """How many of the documents, given as lists of units, hold each linked pair."""
        taken = self.links.take(units.flatten())
        held = pa.table({"document": pc.list_parent_indices(units).take(pc.list_parent_indices(taken)), "pair": taken.flatten()})
        once = held.group_by(["document", "pair"], use_threads=False).aggregate([])
        counted = once.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        pairs = self.pairs[counted["pair"].to_numpy()]
        return pa.table({"a": pa.array(pairs >> 32, pa.int32()), "b": pa.array(pairs & 0xFFFFFFFF, pa.int32()),
                         "n": counted["count_all"]})


def slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most`` bytes of its second column."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most, append=-1)) + 1
    for start, end in zip([0, *cuts], cuts):
        yield batch.slice(start, end - start)


#: What the first pass writes: texts as lists of units, units with their links, pairs of ids, and documents per pair.
PARTS = {"part": "string", "chunk": "long", "units": "array<int>", "n_a": "long", "n_b": "long", "n_groups": "long",
         "n_links": "long", "groups": "string", "unit": "int", "sizes": "array<int>", "links": "array<int>",
         "times": "array<long>", "pair": "int", "a": "int", "b": "int", "n": "long"}
TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, key: str = "doc_id", text: str = "text",
                 render: Callable[[str], str] = str) -> DataFrame:
    """How the tokens of two tokenizers go together in every text: one row per row of ``docs``.

    ``byte_bpe`` is the path of a byte-level BPE tokenizer's JSON file, applied to a space and the text;
    ``piece_bpe`` that of a SentencePiece model, applied to the text. The driver reads both files.

    Returns ``key``; ``n_a``, ``n_b`` and ``n_groups``; ``n_links``, the pairs of token occurrences that
    share a group; ``n_best``, the links to the partner that most documents give the byte-level token,
    ties included; ``count_sum``, the number of documents that hold the link's pair of ids, added up over
    all links; and ``groups``, what ``render`` makes of the ids of each group, ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty, or not spelled exactly by both tokenizers has no tokens: zeros and ``""``,
    which is not rendered. Repeated rows count as documents of their own, whatever their key.
    """
    with open(byte_bpe, encoding="utf-8") as spec, open(piece_bpe, "rb") as model:
        files = spec.read(), model.read()
    key_type = docs.schema[key].dataType.simpleString()
    arrow = to_arrow_schema(StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in PARTS.items())))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, chunk = tokenizers(*files), Chunk(TaskContext.get().partitionId() << 32)

        def part(name: str, table: pa.Table, keys: pa.Array | None = None) -> list[pa.RecordBatch]:
            n = len(table)
            have = {c: table[c] for c in table.column_names} | {"part": pa.repeat(name, n), "chunk": pa.repeat(chunk.number, n)}
            columns = [have[f.name].cast(f.type) if f.name in have else pa.nulls(n, f.type) for f in arrow]
            return pa.table([pa.nulls(n, key_arrow) if keys is None else keys, *columns],
                            ["key", *PARTS]).to_batches(max_chunksize=1 << 16)

        for batch in (part for batch in batches for part in slices(batch, CHUNK_BYTES // 16)):
            key_arrow = batch.column(0).type
            if chunk.size >= CHUNK_BYTES:
                chunk = Chunk(chunk.number + 1)
                pa.default_memory_pool().release_unused()
            chunk.size += batch.column(1).nbytes
            numbers = [list(map(chunk.__getitem__, units_of(text))) for text in strings(batch.column(1))]
            if chunk.new:
                units, pairs = chunk.align_new(*sides)
                yield from part("unit", units)
                yield from part("pair", pairs)
            words, groups = chunk.units["groups"], []
            for row, units in enumerate(numbers):
                found = words[units] if units else ()
                if None in found:
                    numbers[row] = found = ()
                groups.append(render(";".join(found)) if len(found) else "")
            offsets = np.cumsum([0, *map(len, numbers)])
            flat = np.fromiter(chain.from_iterable(numbers), np.int32, offsets[-1])
            units = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            counted = {name: sums(chunk.units[name][flat], offsets) for name in TOTALS[:4]}
            yield from part("text", pa.table({"units": units, "groups": pa.array(groups, pa.string()), **counted}), batch.column(0))
            yield from part("count", chunk.holders(units))

    parts = saved(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        split, ", ".join(f"{name} {kind}" for name, kind in {"key": key_type, **PARTS}.items())), "token_parts")
    counts = parts.where("part = 'count'").groupBy("a", "b").agg(F.sum("n").alias("held"))
    counts = saved(counts, "token_pairs")
    best = counts.groupBy("a").agg(F.max("held").alias("most"))
    counted = counts.join(best, "a").select("a", "b", "held", (F.col("held") == F.col("most")).cast("long").alias("best"))
    pairs = parts.where("part = 'pair'").select("chunk", "pair", "a", "b").join(counted, ["a", "b"])
    known = parts.where("part = 'unit'").select("chunk", "unit", "sizes", "links", "times").unionByName(
        pairs.select("chunk", "pair", "held", "best"), allowMissingColumns=True)
    texts = parts.where("part = 'text'").select(F.col("chunk").alias("in_chunk"), "key", "units", *TOTALS[:4], "groups")

    def add_counts(known: pa.Table, texts: pa.Table) -> pa.Table:
        pairs, units = known.filter(pc.is_valid(known["pair"])), known.filter(pc.is_valid(known["unit"])).sort_by("unit")
        sizes, linked, times = (units[name].combine_chunks().flatten().to_numpy() for name in ("sizes", "links", "times"))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        lists = texts["units"].combine_chunks()
        offsets, numbers = np.cumsum([0, *pc.list_value_length(lists).to_numpy()]), lists.flatten().to_numpy()
        added = {}
        for name, column in (("n_best", "best"), ("count_sum", "held")):
            of_pair = np.zeros(linked.max(initial=0) + 1, np.int64)  # a pair that only misspelled texts hold has no count
            of_pair[pairs["pair"].to_numpy()] = pairs[column].to_numpy()
            added[name] = sums(sums(of_pair[linked] * times, ends)[numbers], offsets)
        return pa.table({"key": texts["key"], **{name: texts[name] for name in TOTALS[:4]}, **added, "groups": texts["groups"]})

    return (known.groupBy("chunk").cogroup(texts.groupBy("in_chunk"))
            .applyInArrow(add_counts, f"key {key_type}, {', '.join(f'{name} long' for name in TOTALS)}, groups string")
            .withColumnRenamed("key", key))
