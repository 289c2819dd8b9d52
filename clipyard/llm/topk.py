"""Exact top-k search by inner product with Fagin's threshold algorithm.

Points are dealt into blocks, and each block sorts its points once per dimension. A query walks all
lists at once from its better end, scores every point it meets, and stops when no point further down
could still beat its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_of(scores: np.ndarray, rows: np.ndarray, k: int, n: int) -> np.ndarray:
    """Positions of the ``k`` highest scores along the last axis, best first; equal scores by smaller row of ``n``."""
    rank = scores.astype(np.int64) * n - rows
    if rank.shape[-1] > k:
        part = np.argpartition(-rank, k - 1, axis=-1)[..., :k]
        return np.take_along_axis(part, np.argsort(-np.take_along_axis(rank, part, -1), axis=-1), -1)
    return np.argsort(-rank, axis=-1)


#: Stands for the score of a query's own rows; lower than any exact score.
OWN = -2.0 ** 48


class SortedLists:
    """A block of points, ascending by id, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.lists = np.argsort(self.points, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.points, self.lists, 0)

    def bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """The highest score that a point below ``depth`` in every list can have."""
        return np.maximum(queries, 0) @ self.sorted[-depth] + np.minimum(queries, 0) @ self.sorted[depth - 1]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, score)`` of each query's best ``k`` points other than its own.

        Once the next step would read as many list entries as there are points, the queries still
        open score the whole block in one product instead.
        """
        n, out, depth, open_ = len(self.ids), [], k + 1, np.arange(len(queries))
        while len(open_) and depth * self.points.shape[1] < n:
            bounds, still = self.bound(queries[open_], depth), []
            for q, bound in zip(open_, bounds):
                met = np.where(queries[q] > 0, self.lists[-depth:], self.lists[:depth])[:, queries[q] != 0]
                rows = np.unique(met)
                rows = rows[self.ids[rows] != query_ids[q]]
                scores = self.points[rows] @ queries[q]
                best = best_of(scores, rows, k, n)
                if len(best) == k and scores[best[-1]] > bound:
                    out.append((np.full(k, q), rows[best], scores[best]))
                else:
                    still.append(q)
            open_, depth = np.array(still, np.int64), depth * 4
        for low in range(0, len(open_), 256):
            part = open_[low:low + 256]
            scores = queries[part] @ self.points.T
            scores[self.ids == query_ids[part][:, None]] = OWN
            best = best_of(scores, np.arange(n), min(k, n), n)
            q = np.repeat(part, best.shape[1])
            rows, scores = best.ravel(), np.take_along_axis(scores, best, 1).ravel()
            other = self.ids[rows] != query_ids[q]
            out.append((q[other], rows[other], scores[other]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def exact_top_k(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                scale: float = 64.0, block_points: int = 16_384, block_queries: int = 4_096) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` best other rows for every query row.

    Components are taken as ``floor(scale * x)`` and scores are integer inner products, exact below
    2**48 in magnitude. Equal scores rank by the smaller key. ``queries`` is a condition that selects
    the query rows. Every block of queries meets every block of points, so a task holds one of each.

    Rows without a key and vectors that are null, empty or hold null or non-finite components take
    no part. Vectors of another length than the query's are not its candidates. A repeated query row
    is answered once; repeated points are candidates each.
    """
    usable = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    points = usable.select(F.col(key).alias("id"), whole.alias("v"))
    asked = usable.where(queries).select(F.col(key).alias("id"), whole.alias("v")).distinct()
    n_points, n_queries = points.count(), asked.count()
    point_blocks, query_blocks = -(-n_points // block_points) or 1, -(-n_queries // block_queries) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return rows.select("id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")).alias(other))

    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        ids = query_ids = np.zeros(0, np.int64)
        if asked.num_rows and points.num_rows:
            query_ids = asked["id"].to_numpy()
            lists = SortedLists(points["id"].to_numpy(), _matrix(points, "v"))
            found, ids = lists.search(query_ids, _matrix(asked, "v"), k), lists.ids
        query, row, score = found
        return pa.table({"query_id": query_ids[query], key: ids[row], "score": score.astype(np.int64)})

    blocks = ["size", "query_block", "point_block"]
    found = (dealt(asked, "query_block", query_blocks, "point_block", point_blocks).groupBy(*blocks)
             .cogroup(dealt(points, "point_block", point_blocks, "query_block", query_blocks).groupBy(*blocks))
             .applyInArrow(search, f"query_id long, {key} long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
