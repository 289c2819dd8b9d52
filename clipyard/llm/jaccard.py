"""Join of texts whose sets of word n-grams are alike, by prefix trees.

Sets meet where a bucket of their n-grams is equal: two similar sets differ in fewer n-grams than they
have buckets. Everything that meets forms a cluster. A cluster's sets, with their n-grams in one order
for all, are stored in a prefix tree; every set walks it once, adds up overlaps along shared prefixes and
leaves a subtree when the n-grams that remain there cannot make up for those missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clipyard.llm.components import connected_components, saved
from clipyard.llm.text import utf8

#: N-grams that one task compares at a time; larger clusters are split into blocks that meet in pairs.
TASK_NGRAMS = 1 << 22
SEED = 42


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Words(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh64_intdigest(word, SEED)
        return value


def ngram_set(text: bytes, size: int, hashes: Words) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` lower-cased words, ascending; a shorter text is one run."""
    words = text.lower().split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not words:
        return found
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        runs = mixed(runs + found[place:len(words) - size + 1 + place])
    return np.unique(runs)


def set_id(ngrams: np.ndarray) -> int:
    """A 64-bit digest that equal sets share."""
    return xxh64_intdigest(ngrams.tobytes(), SEED) - (1 << 63)


def bucket_signatures(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which two sets share at least one if their Jaccard similarity is ``percent`` or more.

    Sets of similar size deal their n-grams into the same number of buckets. At most ``apart`` buckets of a
    similar pair differ, so among the ``apart + 1`` fullest ones of both sets at least one is equal. Equal
    sets need no signature. Sets near the lower end of their class of sizes also sign for the class below.
    """
    n, out = len(ngrams), []
    level = n.bit_length() - 1
    own, below = n * (100 - percent) // percent, 2 * n * (100 - percent) // (100 + percent)
    for level, apart in [(level, own)] + [(level - 1, below)] * (-(-n * percent // 100) < 1 << level):
        if not apart:
            continue
        buckets = (2 << level) * (100 - percent) // percent * 4 // 3 + 8
        hashed = mixed(ngrams + np.uint64(level + 1))
        bucket = hashed % np.uint64(buckets)
        order = np.argsort(bucket)
        starts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)))
        sizes = np.diff(starts, append=n)
        signed = mixed(np.add.reduceat(hashed[order], starts) + sizes.astype(np.uint64))
        if len(signed) <= apart:  # next to impossible; such sets of a class all meet
            signed = np.append(signed, np.uint64(level))
        else:
            signed = signed[np.lexsort((signed, -sizes))[:apart + 1]]
        out.append(signed)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


class PrefixTree:
    """Sets of numbers in one order, frequent ones first, as a tree of their shared prefixes.

    A level has a node for every distinct prefix; a node's own numbers are a block that starts where the
    level above ended. Blocks widen with depth, as most walks end early.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, sizes = percent, np.array([len(s) for s in sets])
        values, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.uint32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        self.values = int((counts > 1).sum())  # what only one set has adds to no overlap, and ranks behind the rest
        rows = [np.sort(ranks[ranks < self.values]) for ranks in np.split(rank[numbers], np.cumsum(sizes)[:-1])]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: rows[i].astype(">u4").tobytes()))
        self.rows, self.sizes = [rows[i] for i in self.order], sizes[self.order]

        lengths = np.array([len(row) for row in self.rows])
        slack = lengths - percent * self.sizes / (100 + percent)
        flat, starts = np.append(np.concatenate(self.rows), self.values), np.cumsum(lengths) - lengths
        self.levels, low, width, above = [], 0, 8, np.zeros(len(sets), np.int64)
        rows = np.arange(len(sets))
        while len(rows):
            places = low + np.arange(width)
            block = flat[np.where(places < lengths[rows, None], starts[rows, None] + places, len(flat) - 1)]
            new = np.append(True, (above[1:] != above[:-1]) | (block[1:] != block[:-1]).any(1))
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            going = lengths[rows] > low + width
            self.levels.append((block[first], above[first], np.minimum(lengths[rows[first]], low + width),
                                np.maximum.reduceat(slack[rows], first), rows[first], rows[np.append(first[1:], len(rows)) - 1],
                                rows[~going], node[~going]))
            rows, above, low, width = rows[going], node[going], low + width, width * 2

    def components(self) -> np.ndarray:
        """For every set, in tree order, the first one that it is linked to, directly or over others."""
        label, member = np.arange(len(self.rows)), np.zeros(self.values + 1, np.int64)
        for row, own in enumerate(self.rows):
            member[own] = 1
            found = self.walk(row, member, label)
            member[own] = 0
            if len(found):
                together = np.unique(np.append(label[found], label[row]))
                label[np.isin(label, together)] = together[0]
        return label

    def walk(self, row: int, member: np.ndarray, label: np.ndarray) -> np.ndarray:
        """The later rows similar to ``row``, leaving out single ones known to be connected to it."""
        need = self.percent * self.sizes[row] / (100 + self.percent) - 1e-6
        overlap, alive, found = np.zeros(1, np.int64), np.ones(1, bool), []
        for block, above, depth, slack, first, last, ended, ended_node in self.levels:
            going = np.flatnonzero(alive[above] & (last > row) & ((first != last) | (label[first] != label[row])))
            if not len(going):
                break
            reached, alive = np.zeros(len(first), np.int64), np.zeros(len(first), bool)
            reached[going] = overlap[above[going]] + member[block[going]].sum(1)
            alive[going] = reached[going] - depth[going] + slack[going] >= need
            overlap = reached
            here = alive[ended_node] & (ended > row)
            rows, both = ended[here], overlap[ended_node[here]]
            found.append(rows[100 * both >= self.percent * (self.sizes[row] + self.sizes[rows] - both)])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def runs(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.Table]:
    """The rows of every run of equal values in the first ``columns`` columns, which are longs."""
    held, last = [], None
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in range(columns)])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and last != keys[start].tolist():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start].tolist()
    if held:
        yield pa.Table.from_batches(held)


def similar_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90,
                       task_ngrams: int = TASK_NGRAMS) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A text's set holds its distinct runs of ``size`` words, lower-cased in A-Z; a text with fewer words is one
    run. Texts are linked where 100 x intersection >= ``percent`` x union; ``component_id`` is the smallest key
    reachable over links, the row's own included. N-grams and equal sets are told by 64-bit hashes.

    A text that is null or has no words has an empty set and is linked with nothing. A row without a key is
    linked with nothing and has no component. Repeated rows stay, and rows that repeat a key are one document
    only if their texts are alike.
    """
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ids, sizes, signatures = Words(), [], [], []
            for value in utf8(batch.column(1)):
                ngrams = ngram_set(value, size, hashes)
                ids.append(set_id(ngrams) if len(ngrams) else None)
                sizes.append(len(ngrams))
                signatures.append(bucket_signatures(ngrams, percent).view(np.int64) if len(ngrams) else ())
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(signatures, pa.list_(pa.int64()))], ["key", "set", "n", "signatures"])

    sets = saved(rows.mapInArrow(sign, f"key {key_type}, set long, n long, signatures array<long>"), "ngram_sets")
    usable = sets.where("key is not null and set is not null")
    firsts = saved(usable.groupBy("set").agg(F.min("key").alias("first"), F.first("n").alias("n")), "distinct_sets")

    # sets and clusters grow with the corpus, so their joins shuffle at every size
    one_each = firsts.select("set", F.col("first").alias("key")).hint("shuffle_hash")
    signed = usable.join(one_each, ["set", "key"], "left_semi").select(
        "set", F.explode("signatures").alias("signature"))
    before = F.lag("set").over(Window.partitionBy("signature").orderBy("set"))
    met = signed.select("set", before.alias("before")).where("before <> set").distinct()
    clusters = connected_components(met)
    members = saved(clusters.join(firsts, clusters["node"] == firsts["set"]).select("component", "set", "first", "n"), "clusters")
    blocks = members.groupBy("component").agg(F.ceil(2 * F.sum("n") / task_ngrams).alias("blocks"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, wanted, ngrams = Words(), batch.column(2).to_pylist(), []
            for value in utf8(batch.column(3)):
                ngrams.append(ngram_set(value, size, hashes))
            same = pa.array([len(found) > 0 and set_id(found) == one for found, one in zip(ngrams, wanted)])
            lists = pa.array([found.view(np.int64) for found in ngrams], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2), lists],
                                  ["component", "blocks", "set", "ngrams"]).filter(same)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in runs(batches, 2):
            ids, lists = cluster["set"].to_numpy(), cluster["ngrams"].combine_chunks()
            tree = PrefixTree(np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py()), percent)
            label = tree.components()
            ids = ids[tree.order]
            linked = ids != ids[label]
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[label][linked])], ["a", "b"])

    texts = members.join(blocks, "component").select("component", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1)
                                                     .alias("blocks"), "set", F.col("first").alias("key"))
    own, other = F.pmod(F.xxhash64("set"), F.col("blocks")), F.explode(F.expr("sequence(0L, blocks - 1)"))
    placed = (rows.join(texts.hint("shuffle_hash"), "key").select("component", "blocks", "set", "text")
              .mapInArrow(collect_sets, "component long, blocks long, set long, ngrams array<long>")
              .select("component", "blocks", "set", "ngrams", own.alias("own"), other.alias("other"))
              .where("blocks = 1 or own <> other")
              .select("component", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("part"),
                      "set", "ngrams"))
    links = (placed.repartition("component", "part").sortWithinPartitions("component", "part")
             .mapInArrow(link, "a long, b long"))
    groups = connected_components(links)
    grouped = firsts.join(groups, firsts["set"] == groups["node"], "left").select(
        "set", "first", F.coalesce("component", "set").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(grouped.join(smallest, "component").select("set", "component_id"), "set_components")
    return sets.join(named, "set", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id"))
