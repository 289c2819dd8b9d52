"""Interleave sources to target weights by proportionate-fair scheduling.

Every source is cut into blocks. Block ``j`` of a source with weight ``w`` may run from slot ``j / w``
on and must have run by slot ``(j + 1) / w``; always running the released block with the earliest
deadline keeps each source within one block of its share at every slot. Times follow from the exact
weights, so no rounding adds up however long the schedule is.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clipyard.llm.text import fresh_name


def whole_weights(weights: Sequence[float]) -> list[int]:
    """The same weights, as written in decimals, in whole numbers."""
    exact = [Fraction(str(w)) for w in weights]
    scale = math.lcm(*[w.denominator for w in exact])
    return [int(w * scale) for w in exact]


def fair_slots(weights: Sequence[int], blocks: Sequence[int]) -> list[array]:
    """Slots of each source's ``blocks``, earliest deadline first among the released blocks."""
    total, slots = sum(weights), [array("q") for _ in weights]
    waiting = [(0, -(-total // weights[source]), source) for source, n in enumerate(blocks) if n]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, deadline, source = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        slot += 1
        if (block := len(slots[source])) < blocks[source]:
            weight = weights[source]
            heapq.heappush(waiting, (block * total // weight, -(-(block + 1) * total // weight), source))
    return slots


def place_blocks(weights: Sequence[int], sizes: pa.Table, block_rows: int) -> pa.Table:
    """``number``, ``bucket``, and the ``blocks`` and ``slots`` of its blocks for every bucket of ``sizes``.

    A source's buckets take turns: all their first blocks come before all their second ones.
    """
    sizes = sizes.sort_by([("number", "ascending"), ("bucket", "ascending")])
    number, each = sizes["number"].to_numpy(), -(-sizes["count"].to_numpy() // block_rows)
    first = np.cumsum(each) - each
    bucket = np.repeat(np.arange(len(each)), each)
    owner, turn = number[bucket], np.arange(len(bucket)) - first[bucket]
    order = np.lexsort((bucket, turn, owner))
    blocks_of = np.bincount(owner, minlength=len(weights))
    blocks, slots = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    blocks[order] = np.arange(len(order)) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of)
    slots[order] = np.concatenate([np.zeros(0, np.int64), *fair_slots(weights, blocks_of.tolist())])
    offsets = pa.array(np.append(first, len(order)), pa.int64())
    lists = [pa.LargeListArray.from_arrays(offsets, pa.array(x)).cast(pa.list_(pa.int64())) for x in (blocks, slots)]
    return pa.table({"number": sizes["number"], "bucket": sizes["bucket"], "blocks": lists[0], "slots": lists[1]})


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id",
                source: str = "source", block_rows: int = 64, bucket_rows: int = 2_048) -> DataFrame:
    """All rows and columns of ``docs`` with ``weight``, ``block`` and ``slot``; training reads them by slot.

    ``weights`` maps sources to positive target weights. Without it, the weight is the square root of
    the source's rows, which brings small sources forward. A source missing from ``weights`` gets the
    smallest one. Null is a source like any other. Every row appears once: when a source has no
    blocks left, its slots stay free and the others keep their proportions.

    A source's rows are put in an order given by the hash of ``key`` and cut into blocks of
    ``block_rows``. Large sources are ordered in buckets of about ``bucket_rows`` rows that take
    turns, so only blocks near a source's end can be short. The driver plans one slot per block. An
    added column whose name is taken gets a trailing underscore.
    """
    counts = sorted(docs.groupBy(source).count().collect(), key=lambda r: (r[0] is not None, r[0]))
    if weights is None:
        target = [row[1] ** 0.5 for row in counts]
    else:
        target = [weights.get(row[0], min(weights.values())) for row in counts]
    whole, spark, name = whole_weights(target), docs.sparkSession, fresh_name(docs, "mix")
    plan = spark.createDataFrame(
        [(row[0], (number, -(-row[1] // bucket_rows), weight / sum(whole)))
         for number, (row, weight) in enumerate(zip(counts, whole))],
        StructType([StructField("planned", docs.schema[source].dataType), StructField(name, StructType([
            StructField("number", LongType()), StructField("buckets", LongType()), StructField("weight", DoubleType())]))]))
    planned = docs.join(F.broadcast(plan), docs[source].eqNullSafe(plan["planned"])).drop(plan["planned"])
    hashed, plan_of = F.xxhash64(key), planned[name]
    bucket = F.pmod(hashed, plan_of["buckets"])
    sizes = planned.groupBy(plan_of["number"].alias("number"), bucket.alias("bucket")).count().toArrow()
    # one row per bucket and two numbers per block
    place = fresh_name(planned, "place")
    places = spark.createDataFrame(place_blocks(whole, sizes, block_rows)).select(F.struct("*").alias(place))
    turn = fresh_name(planned, "turn")
    turns = planned.withColumn(turn, F.row_number().over(Window.partitionBy(plan_of["number"], bucket).orderBy(hashed)) - 1)
    placed = turns.join(F.broadcast(places), (F.col(name)["number"] == F.col(place)["number"])
                        & (F.pmod(hashed, F.col(name)["buckets"]) == F.col(place)["bucket"]))
    at = F.floor(F.col(turn) / block_rows).cast("int")
    columns = {"weight": F.col(name)["weight"], "block": F.get(F.col(place)["blocks"], at),
               "slot": F.get(F.col(place)["slots"], at)}
    return placed.select(*[placed[c] for c in docs.columns], *[c.alias(fresh_name(docs, n)) for n, c in columns.items()])
