"""Hard negatives for contrastive training: rows of other labels that score a little below an anchor's positives.

Blocks of points are kept by column and scanned one group of dimensions at a time, in descending
magnitude of the anchor's components. What the unread dimensions can still add or take away bounds
every score, so the candidates shrink until each window of scores has its exact best rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.llm.components import saved

#: Dimensions read between two looks at the bounds.
STEP = 8


class Columns:
    """A block of points by column, ascending by id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(points[order].T)
        self.lowest, self.highest = self.columns.min(1), self.columns.max(1)

    def best_in_windows(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]],
                        k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window ``low, high`` the ``k`` of ``rows`` with the highest scores in it, ties by id, and their scores."""
        dims = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.lowest, anchor * self.highest], axis=0)[:, dims]
        least, most = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in ends)
        scores = np.zeros(len(rows))
        for at in range(0, len(dims), STEP):
            part, after = dims[at:at + STEP], min(at + STEP, len(dims))
            read = self.columns[part] if len(rows) == len(self.ids) else self.columns[part[:, None], rows]
            scores += anchor[part] @ read
            low, high = scores + least[after], scores + most[after]
            open_ = np.zeros(len(rows), bool)
            for bottom, top in windows:
                within = (high >= bottom) & (low <= top)
                sure = low[(low >= bottom) & (high <= top)]
                if len(sure) >= k:
                    within &= high >= np.partition(sure, -k)[-k]
                open_ |= within
            if not open_.all():
                rows, scores = rows[open_], scores[open_]
        out = []
        for bottom, top in windows:
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            first = inside[np.argsort(-scores[inside], kind="stable")[:k]]
            out.append((rows[first], scores[first]))
        return out


def _matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _scan(anchors: DataFrame, points: DataFrame, same_label: bool, k: int, block_anchors: int, block_points: int) -> DataFrame:
    """The best ``k`` rows of every window of every anchor: ``anchor_id, window, id, score, rank``.

    ``anchors`` has ``id, label, v`` and the windows' ends in ``low`` and ``high``. Blocks of anchors meet all
    blocks of points, so a task holds one of each, and a block keeps ``k`` rows per window at most.
    """
    anchor_blocks, point_blocks = -(-anchors.count() // block_anchors) or 1, -(-points.count() // block_points) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return rows.select("*", F.size("v").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")).alias(other))

    def search(anchors: pa.Table, points: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and points.num_rows:
            block = Columns(points["id"].to_numpy(), points["label"].to_numpy(), _matrix(points))
            for own, label, anchor, low, high in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors),
                                                     anchors["low"].to_pylist(), anchors["high"].to_pylist()):
                rows = np.flatnonzero(((block.labels == label) == same_label) & (block.ids != own))
                for window, (best, scores) in enumerate(block.best_in_windows(anchor, rows, list(zip(low, high)), k)):
                    found += [(own, window, i, s) for i, s in zip(block.ids[best].tolist(), scores.tolist())]
        columns = zip(*found) if found else ((),) * 4
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(
            ("anchor_id", "window", "id", "score"), ([int(v) for v in column] for column in columns))})

    keys = ["size", "anchor_block", "point_block"]
    found = (dealt(anchors, "anchor_block", anchor_blocks, "point_block", point_blocks).groupBy(*keys)
             .cogroup(dealt(points, "point_block", point_blocks, "anchor_block", anchor_blocks).groupBy(*keys))
             .applyInArrow(search, "anchor_id long, window long, id long, score long"))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0,
                   block_anchors: int = 4_096, block_points: int = 16_384) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels within a window of scores.

    ``anchors`` is a condition that selects the anchor rows. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores; a negative's score is ``low`` to ``high`` percent of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1 to ``negatives``, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without any such negative has no row.

    Components are taken as ``floor(scale * x)`` and scores are integer inner products, exact below 2**53 in
    magnitude. Equal scores rank by the smaller key. Rows without a key or label and vectors that are null,
    empty or hold null or non-finite components take no part. Vectors of another length than the anchor's are
    not compared with it. A repeated anchor row is answered once; other repeated rows are candidates each.
    """
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    points = usable.select(F.col(key).alias("id"), F.col(label).alias("label"), whole.alias("v"))
    asked = usable.where(anchors).select(F.col(key).alias("id"), F.col(label).alias("label"), whole.alias("v")).distinct()

    everything = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    matched = saved(_scan(asked.select("*", everything[0].alias("low"), everything[1].alias("high")), points, True, positives,
                          block_anchors, block_points), "positives")
    windows = matched.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found")).select(
        "anchor_id", F.transform("found", lambda p: F.ceil(p["score"] * low / 100).cast("double")).alias("low"),
        F.transform("found", lambda p: F.floor(p["score"] * high / 100).cast("double")).alias("high"))
    mined = _scan(asked.join(windows, asked["id"] == windows["anchor_id"]).select("id", "label", "v", "low", "high"),
                  points, False, negatives, block_anchors, block_points)
    chosen = matched.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
    return mined.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
