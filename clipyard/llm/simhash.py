"""Near-duplicate texts by SimHash, searched by a generalised pigeonhole rule.

Two fingerprints within ``distance`` bits must, in some group of bits, differ by no more than that
group's own threshold as soon as the thresholds add up to ``distance - groups + 1``. Correlated bits
share a group, so the other groups tell fingerprints apart better, and each fingerprint spreads its
thresholds over the groups where few candidates are expected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clipyard.llm.components import connected_components, saved
from clipyard.llm.text import fresh_name, utf8

BITS = 64
SEED = 42
#: Bits of a group's value that its histogram tells apart.
COARSE = 10


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the XXH64 hashes of all runs of ``shingle`` words; a bit is set if most hashes have it."""
    found = text.lower().split()
    if not found:
        return 0
    size = min(shingle, len(found))
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:len(found) - size] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())]
    counts = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        counts += bits_of(np.array(hashes[low:low + (1 << 16)], np.uint64)).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def bits_of(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits, lowest first, per value."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprints(text: str | Column, shingle: int) -> Column:
    """Column of fingerprints as signed 64-bit numbers; a text without words has 0."""
    make = F.arrow_udf(lambda batch: pa.array([fingerprint(value, shingle) for value in utf8(batch)], pa.int64()), "long")
    return make.asNondeterministic()(text)


def bit_groups(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Deal the bits into ``groups`` of even width, each around its most correlated bits.

    ``together[i, j]`` counts fingerprints with both bits set, out of ``n``.
    """
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for width in (len(part) for part in np.array_split(np.arange(BITS), groups)):
        group = [max(sorted(free), key=lambda b: related[b, list(free)].max())]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        out.append(group)
    return out


def gather(prints: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of ``group`` as one number per fingerprint."""
    out = np.zeros(len(prints), np.int64)
    for place, bit in enumerate(group):
        out |= ((prints >> bit) & 1) << place
    return out


@cache
def flips(width: int, most: int) -> np.ndarray:
    """All masks of ``width`` bits with at most ``most`` set; none for a negative ``most``."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(width), n)],
                    np.int64)


def expected_candidates(histogram: np.ndarray, width: int, most: int) -> np.ndarray:
    """Expected fingerprints within ``most`` bits in a group, for each coarse value of its low bits.

    ``histogram`` counts all fingerprints by coarse value; the other bits are taken as even.
    """
    coarse = min(COARSE, width)
    apart = np.bitwise_count(np.arange(1 << coarse)[:, None] ^ np.arange(1 << coarse))
    rest = [sum(comb(width - coarse, k) for k in range(most - d + 1)) / 2 ** (width - coarse) for d in range(coarse + 1)]
    return np.array(rest)[apart] @ histogram[:1 << coarse]


def allocate(costs: np.ndarray, total: int) -> np.ndarray:
    """Thresholds per fingerprint and group that add up to ``total`` at the least cost, by dynamic programming.

    ``costs[g, t + 1]`` holds every fingerprint's cost of threshold ``t`` in group ``g``; -1 skips the group.
    """
    groups, levels, n = costs.shape
    low = -groups
    best = np.full((total - low + groups + 1, n), np.inf)
    best[-low] = 0
    choice = np.zeros((groups, len(best), n), np.int8)
    for g in range(groups):
        reached = np.full_like(best, np.inf)
        for spent in range(len(best)):
            for level in range(levels):
                before = spent - (level - 1)
                if 0 <= before < len(best):
                    cost = best[before] + costs[g, level]
                    better = cost < reached[spent]
                    reached[spent][better] = cost[better]
                    choice[g, spent][better] = level
        best = reached
    out, spent = np.empty((n, groups), np.int64), np.full(n, total - low)
    for g in reversed(range(groups)):
        out[:, g] = choice[g, spent, np.arange(n)] - 1
        spent -= out[:, g]
    return out


def number_of_groups(n: int, distance: int) -> int:
    """As many groups as leave each enough bits to tell ``n`` fingerprints apart, 2 to ``distance + 1``."""
    return max(2, min(distance + 1, int(BITS // max(1.0, np.log2(4 * max(n, 1))))))


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in the one column ``prints`` that differ in at most ``distance`` bits.

    The search is complete. Bit correlations and the histograms behind the expected candidate counts
    cover all fingerprints; only these fixed-size tables reach the driver. A pair can come repeated.
    """
    column, = prints.columns

    def co_occurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = bits_of(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array(range(BITS * BITS)), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    n = prints.count()
    cells = prints.mapInArrow(co_occurrence, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for cell, count in cells.collect():
        together[cell] = count
    groups = bit_groups(together.reshape(BITS, BITS), max(n, 1), number_of_groups(n, distance))

    def coarse_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(groups), 1 << COARSE), np.int64)
        for batch in batches:
            for counts, group in zip(total, groups):
                counts += np.bincount(gather(batch.column(0).to_numpy(), group[:COARSE]), minlength=1 << COARSE)
        yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "n"])

    histograms = np.zeros(len(groups) << COARSE)
    for cell, count in prints.mapInArrow(coarse_values, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        histograms[cell] = count
    # by threshold from -1: what a group costs in probes and in candidates, for each coarse value
    costs = [[np.zeros(1 << COARSE)] + [len(flips(len(group), t)) + expected_candidates(histogram, len(group), t)
                                        for t in range(distance + 1)]
             for group, histogram in zip(groups, histograms.reshape(len(groups), -1))]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for g, group in enumerate(groups):
                yield pa.record_batch([pa.array((g << 32) | gather(prints, group)), pa.array(prints)], ["key", "b"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            values = [gather(prints, group) for group in groups]
            priced = np.array([[costs[g][t][value & ((1 << COARSE) - 1)] for t in range(distance + 2)]
                               for g, value in enumerate(values)])
            chosen = allocate(priced, distance - len(groups) + 1)
            for g, value in enumerate(values):
                for most in range(distance + 1):
                    rows = chosen[:, g] == most
                    masks = flips(len(groups[g]), most)
                    keys = ((g << 32) | (value[rows, None] ^ masks)).ravel()
                    yield pa.record_batch([pa.array(keys), pa.array(np.repeat(prints[rows], len(masks)))], ["key", "a"])

    return (prints.mapInArrow(probe, "key long, a long").join(prints.mapInArrow(index, "key long, b long"), "key")
            .where(F.expr(f"a < b and bit_count(a ^ b) <= {distance}")).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Fingerprints within ``distance`` bits are linked; ``component_id`` is the smallest key reachable
    over links, the row's own included (nulls last). Equal fingerprints are searched once, so copies
    cost nothing. Texts that are null, empty or blank share fingerprint 0. Repeated rows stay.
    """
    prints = saved(docs.select(F.col(key).alias("id"), fingerprints(text, shingle).alias("print")), "fingerprints")
    first = saved(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints")
    groups = connected_components(near_pairs(first.select("print"), distance))
    linked = first.join(groups, first["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(linked.join(smallest, "component").select("print", "component_id"), "fingerprint_components")
    return prints.join(named, "print").select(F.col("id").alias(key), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                         distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their group of near-duplicates, with all columns.

    Rows that repeat a key are one document and stay or go together. Rows with a null key stay.
    """
    groups = near_duplicates(docs, key, text, shingle, distance)
    dropped = groups.where(F.col(key) > F.col("component_id")).select(F.col(key).alias(fresh_name(docs, "dropped")))
    return docs.join(dropped, docs[key] == dropped[dropped.columns[0]], "left_anti")
