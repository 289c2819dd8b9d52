"""Benchmark decontamination with a positional inverted index of the training text.

Test terms are first counted over all training documents. Each task then indexes its share of them:
for every test term, the sorted positions at which it occurs. A test window is looked up by its
rarest term first, whose positions, shifted back by the term's offset, are held against the next
rarest until the phrase is complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clipyard.llm.text import utf8, words

#: Candidate positions handled at once, which bounds the memory of a lookup.
CANDIDATES = 1 << 21


@dataclass(frozen=True)
class TestWindows:
    """Test windows: ``terms[w, :length[w]]`` are the term numbers of window ``w``, ``ids[item[w]]`` its item."""

    vocabulary: dict[bytes, int]
    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: list


def window_blocks(items: Iterable[tuple], size: int, block_windows: int) -> Iterator[TestWindows]:
    """Every run of ``size`` words of each ``(id, text)``, or all its words if fewer, in blocks of bounded size.

    There is at least one block, which is empty without any words.
    """
    vocabulary: dict[bytes, int] = {}
    numbers: dict = {}
    windows: list[list[int]] = []
    owners: list[int] = []

    def block() -> TestWindows:
        terms = np.full((len(windows), size), -1, np.int64)
        for row, window in zip(terms, windows):
            row[:len(window)] = window
        return TestWindows(vocabulary, terms, np.array([len(w) for w in windows], np.int64),
                           np.array(owners, np.int64), list(numbers))

    made = 0
    for item, text in items:
        found = words((text or "").encode())
        for start in range(max(1, len(found) - size + 1) if found else 0):
            if len(windows) == block_windows:
                yield block()
                made, vocabulary, numbers, windows, owners = made + 1, {}, {}, [], []
            windows.append([vocabulary.setdefault(w, len(vocabulary)) for w in found[start:start + size]])
            owners.append(numbers.setdefault(item, len(numbers)))
    if windows or not made:
        yield block()


@dataclass(frozen=True)
class Lookup:
    """Offsets of each window's terms, rarest in all documents first and those that never occur last.

    ``least[w]`` terms make a near match of window ``w``; ``usable`` windows have that many that occur.
    """

    order: np.ndarray
    least: np.ndarray
    usable: np.ndarray


def plan_lookup(test: TestWindows, count: np.ndarray, near_terms: int) -> Lookup:
    """Lookup of windows whose terms occur ``count`` times in all documents."""
    times = np.where(test.terms >= 0, np.append(count, 0)[test.terms], 0)
    least = np.minimum(near_terms, test.length)
    order = np.argsort(np.where(times > 0, times, np.iinfo(np.int64).max), axis=1, kind="stable")
    return Lookup(order, least, np.flatnonzero((times > 0).sum(1) >= np.maximum(least, 1)))


def count_terms(docs: DataFrame, text: str, blocks: Sequence[Broadcast]) -> list[np.ndarray]:
    """How often each term of each block of test windows occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [block.value.vocabulary for block in blocks]
        totals = [np.zeros(len(vocabulary) + 1, np.int64) for vocabulary in known]
        for batch in batches:
            for vocabulary, total in zip(known, totals):
                found = chain.from_iterable(map(words, utf8(batch.column(0))))
                total += np.bincount(np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64) + 1, minlength=len(total))
        for number, total in enumerate(totals):
            term = np.flatnonzero(total[1:])
            yield pa.RecordBatch.from_pydict({"block": np.full(len(term), number), "term": term, "n": total[term + 1]})

    table = (docs.select(text).mapInArrow(count, "block long, term long, n long")
             .groupBy("block", "term").agg(F.sum("n").alias("n")).toArrow())
    block, term, n = (table[c].to_numpy() for c in ("block", "term", "n"))
    out = [np.zeros(len(b.value.vocabulary), np.int64) for b in blocks]
    for number, total in enumerate(out):
        total[term[block == number]] = n[block == number]
    return out


class PositionalIndex:
    """Positions of test terms in a batch of documents laid end to end, with a gap after each document."""

    def __init__(self, documents: Iterator[bytes], vocabulary: dict[bytes, int]):
        parts, sizes = [], []
        for text in documents:
            found = words(text)
            sizes.append(len(found))
            parts += [np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64, len(found)), np.array([-1])]
        self.sizes = np.array(sizes, np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes + 1)])
        self.at = np.concatenate([*parts, [-1]])
        self.span = len(self.at)
        place = np.flatnonzero(self.at >= 0)
        #: The postings of all terms in one sorted list of ``term * span + position``.
        self.postings = np.sort(self.at[place] * self.span + place)
        self.begin = np.searchsorted(self.postings, np.arange(len(vocabulary) + 1) * self.span)
        self.count = np.diff(self.begin)

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, position, "right") - 1

    def lookup(self, test: TestWindows, plan: Lookup, near_span: int) -> tuple[np.ndarray, np.ndarray]:
        """Exact occurrences as ``(window, position)`` rows, and near ones as ``(window, document)`` rows."""
        order, least, usable = plan.order, plan.least, plan.usable
        phrases, near = [np.empty((0, 2), np.int64)], [np.empty((0, 2), np.int64)]
        sizes = self.count[test.terms[usable, order[usable, 0]]]
        usable, sizes = usable[sizes > 0], sizes[sizes > 0]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CANDIDATES, prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], len(usable)]):
            part = usable[low:high]
            exact, close = self._intersect(test, part, order, sizes[low:high], least, near_span)
            phrases.append(exact)
            near.append(close)
        return np.concatenate(phrases), np.concatenate(near)

    def _intersect(self, test, part, order, sizes, least, near_span):
        window = np.repeat(part, sizes)
        ahead = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rarest = order[window, 0]
        position = self.postings[self.begin[test.terms[window, rarest]] + ahead] % self.span
        start = position - rarest
        exact = np.flatnonzero((start >= 0) & (start + test.length[window] <= self.span))
        close = np.arange(len(window))
        document = self.document(position)
        for step in range(1, order.shape[1]):
            offset = order[window[exact], step]
            wanted = test.terms[window[exact], offset]
            exact = exact[(wanted < 0) | (self.at[np.minimum(start[exact] + offset, self.span - 1)] == wanted)]
            if step < least.max():
                close = self._within(test, window, order, position, document, close, step, least, near_span)
        return (np.stack([window[exact], start[exact]], 1),
                np.unique(np.stack([window[close], document[close]], 1), axis=0))

    def _within(self, test, window, order, position, document, close, step, least, near_span):
        """Candidates whose next rarest term has a posting in the same document within ``near_span`` words."""
        term = test.terms[window[close], order[window[close], step]]
        low = np.maximum(self.first[document[close]], position[close] - near_span)
        high = np.minimum(self.first[document[close] + 1], position[close] + near_span + 1)
        found = np.searchsorted(self.postings, term * self.span + low) < np.searchsorted(
            self.postings, term * self.span + high)
        return close[found | (step >= least[window[close]])]


def _runs(document, item, start, length):
    """Join overlapping or touching occurrences of an item's windows of one length in one document."""
    order = np.lexsort((start, length, item, document))
    document, item, start, length = document[order], item[order], start[order], length[order]
    head = np.ones(len(order), bool)
    head[1:] = ((document[1:] != document[:-1]) | (item[1:] != item[:-1]) | (length[1:] != length[:-1])
                | (start[1:] > start[:-1] + length[:-1]))
    first = np.flatnonzero(head)
    last = np.append(first[1:], len(order)) - 1 if len(order) else first
    return document[first], item[first], start[first], start[last] + length[last]


def _lists(document: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    offsets = np.searchsorted(document, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def match_windows(text: str | Column, block: Broadcast, plan: Broadcast, id_type: DataType, near_span: int) -> Column:
    """Column with the number of words of each text and its matches with one broadcast block of test windows."""

    def match(batch: pa.Array) -> pa.Array:
        test: TestWindows = block.value
        ids = pa.array(test.ids, to_arrow_type(id_type))
        index = PositionalIndex(utf8(batch), test.vocabulary)
        exact, close = index.lookup(test, plan.value, near_span)
        document = index.document(exact[:, 1])
        document, item, start, end = _runs(document, test.item[exact[:, 0]], exact[:, 1] - index.first[document],
                                           test.length[exact[:, 0]])
        phrases = pa.StructArray.from_arrays(
            [ids.take(pa.array(item)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
            ["item", "start", "end"])
        near = np.unique(np.stack([close[:, 1], test.item[close[:, 0]]], 1), axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(index.sizes), _lists(document, len(batch), phrases),
             _lists(near[:, 0], len(batch), ids.take(pa.array(near[:, 1])))], ["words", "phrases", "near"])

    name = id_type.simpleString()
    kind = f"struct<words:long,phrases:array<struct<item:{name},start:int,end:int>>,near:array<{name}>>"
    return F.arrow_udf(match, kind).asNondeterministic()(text)


def covered(phrases: Column) -> Column:
    """Number of words inside any of the ``phrases``."""
    zero = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    ordered = F.array_sort(F.transform(phrases, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    return F.aggregate(ordered, zero, lambda a, p: F.struct(
        (a["hit"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], a["reach"]))).alias("hit"),
        F.greatest(a["reach"], p["end"]).alias("reach")), lambda a: a["hit"])


def find_contamination(docs: DataFrame, tests: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                       item: str = "item_id", window: int = 10, near_terms: int = 3, near_span: int = 20,
                       block_windows: int = 200_000) -> DataFrame:
    """Columns ``keep``, ``n_words``, ``n_hit``, ``phrases`` and ``near`` for every row of ``docs``.

    ``phrases`` lists exact matches as ``(item, start, end)`` in words, end exclusive, where the
    matched windows of an item touch joined; ``n_hit`` counts the words they cover. ``near`` lists
    items of which some window has its ``near_terms`` rarest terms within ``near_span`` words of the
    rarest one, in any order; rarity is that in all of ``docs``, and terms that never occur there are
    passed over. An item shorter than ``window`` words is one window.

    The tests are a stated query set: they pass through the driver in blocks of ``block_windows``
    windows, and each block is held against all documents. Null texts have no words. Repeated tests
    count once, by their id; tests with a null id mark words but are not listed.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in
              window_blocks(tests.select(item, text).toLocalIterator(), window, block_windows)]
    plans = [context.broadcast(plan_lookup(block.value, count, near_terms))
             for block, count in zip(blocks, count_terms(docs, text, blocks))]
    matches = F.array(*[match_windows(text, block, plan, tests.schema[item].dataType, near_span)
                        for block, plan in zip(blocks, plans)])
    found = docs.select(*keep, matches.alias("__matches"))
    phrases, near = F.flatten(F.col("__matches.phrases")), F.flatten(F.col("__matches.near"))
    return found.select(*keep, F.col("__matches")[0]["words"].alias("n_words"),
                        covered(phrases).cast("long").alias("n_hit"), phrases.alias("phrases"),
                        F.array_distinct(near).alias("near"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id",
                      window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no ``window`` words with a test, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(text).alias("text"))
    found = find_contamination(rows, tests.withColumnRenamed(text, "text"), ["document"], item=item, window=window)
    return found.where(F.col("n_hit") == 0).select("document.*")
