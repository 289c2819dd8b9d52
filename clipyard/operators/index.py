"""A saved search index over a vector collection, to which points are added as they arrive.

The index is a folder with two tables. ``lists`` holds the centre of every list, trained once on a bounded
sample. ``points`` is partitioned by list and holds each point's key, filter value, int8 codes, full vector
and cosine to its centre. A search reads the codes of the lists nearest to each query and the full vectors
of the survivors; an exact search then also visits every list that can still hold a better point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.functions.vectors import dot, l2_norm, unit_double
from clipyard.operators.search import POINT_BLOCK_ROWS, grouped_top_k
from clipyard.session import checkpoint_dir, ship_package

MAX_LISTS = 4096
#: Rows per list that the centres are trained on.
TRAINING_ROWS = 256
POINTS = "p_key string, p_filter string, codes array<tinyint>, vector array<float>, near double, list int"


def int8_codes(vector: Column) -> Column:
    """Components scaled so that the largest in magnitude becomes 127, rounded; cosines of codes are close to the true ones."""
    bound = F.array(F.struct(vector.alias("v"), F.array_max(F.transform(vector, F.abs)).cast("double").alias("top")))
    return F.transform(bound, lambda p: F.transform(p["v"], lambda x: F.rint(x / p["top"] * 127).cast("tinyint")))[0]


def _centres(spark: SparkSession, path: str) -> np.ndarray:
    """Unit centres by list number; at most ``MAX_LISTS`` rows."""
    rows = spark.read.parquet(f"{path}/lists").orderBy("list").collect()
    centres = np.array([row["centre"] for row in rows])
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return centres / np.where(norms == 0, 1, norms)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINTS).parquet(f"{path}/points")


def build_index(points: DataFrame, path: str, n_lists: int | None = None, seed: int = 17) -> None:
    """Train the lists on ``points`` (``p_key, p_vec, p_filter``), save them below ``path``, which must be new, and add the points.

    There are about as many lists as the square root of the points, up to ``MAX_LISTS``; their centres come
    from ``TRAINING_ROWS`` sampled points per list. Vectors must have a nonzero norm.
    """
    usable = points.where(l2_norm(F.col("p_vec")) > 0)
    n = usable.count()
    lists = min(n_lists or round(math.sqrt(n)), MAX_LISTS, max(n, 1)) or 1
    sample = usable.select(array_to_vector(unit_double(F.col("p_vec"))).alias("unit"))
    if n > lists * TRAINING_ROWS:
        sample = sample.sample(lists * TRAINING_ROWS / n, seed)
    spark = points.sparkSession
    centres = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="unit").fit(sample).clusterCenters() if lists > 1 else (
        [np.asarray(row["p_vec"], float) for row in usable.limit(1).collect()] or [np.ones(1)])
    table = [(i, [float(x) for x in centre]) for i, centre in enumerate(centres)]
    spark.createDataFrame(table, "list int, centre array<double>").coalesce(1).write.parquet(f"{path}/lists")
    spark.createDataFrame([], POINTS).write.parquet(f"{path}/points")
    add_points(points, path)


def add_points(points: DataFrame, path: str) -> None:
    """Add the ``points`` whose key the index does not hold yet, each to its nearest list.

    A run that stopped half-way can be repeated: what it has saved is not saved again.
    """
    spark = points.sparkSession
    ship_package(spark)
    centres = _centres(spark, path)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch for batch in batches if len(batch)):
            vectors = rows["vector"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
            cosines = vectors @ centres.T / np.linalg.norm(vectors, axis=1, keepdims=True)
            yield rows.append_column("near", pa.array(cosines.max(1))).append_column(
                "list", pa.array(cosines.argmax(1), pa.int32()))

    offered = points.where(l2_norm(F.col("p_vec")) > 0).dropDuplicates(["p_key"]).select(
        "p_key", "p_filter", F.col("p_vec").cast("array<float>").alias("vector"))
    placed = offered.mapInArrow(assign, "p_key string, p_filter string, vector array<float>, near double, list int")
    new = placed.join(_stored(spark, path).select("list", "p_key"), ["list", "p_key"], "left_anti")
    (new.select("p_key", "p_filter", int8_codes(F.col("vector")).alias("codes"), "vector", "near", "list")
     .repartition("list").write.mode("append").partitionBy("list").parquet(f"{path}/points"))


def _probes(queries: DataFrame, stored: DataFrame, centres: np.ndarray, candidate_factor: int) -> DataFrame:
    """The lists each query visits: ``q_id, list``.

    With ``floor`` in ``queries`` these are all lists that can hold a point with that cosine or more; otherwise the
    nearest ones that together hold ``candidate_factor * k`` points which pass the query's filter.
    """
    counts = stored.groupBy("list", "p_filter").agg(F.count(F.lit(1)).alias("n"), F.min("near").alias("near"))
    one = F.struct("list", "n", "near")
    whole = counts.groupBy("list").agg(F.sum("n").alias("n"), F.min("near").alias("near")).agg(F.collect_list(one).alias("lists"))
    by_filter = counts.groupBy("p_filter").agg(F.collect_list(one).alias("lists"))
    columns = ["q_id", "q_vec", "k", "floor", "lists"]
    asked = (queries.where("q_filter is null").join(F.broadcast(whole)).select(*columns).unionByName(
        queries.join(by_filter, F.col("q_filter") == F.col("p_filter")).select(*columns)))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, lists = [], []
            for q, vector, k, floor, held in rows[columns].itertuples(index=False):
                if not len(held):
                    continue
                number, n, near = (np.array([one[name] for one in held]) for name in ("list", "n", "near"))
                cosine = np.clip(centres[number] @ (np.asarray(vector, float) / np.linalg.norm(vector)), -1, 1)
                if floor is None or math.isnan(floor):
                    order = np.argsort(-cosine, kind="stable")
                    chosen = order[:1 + np.searchsorted(np.cumsum(n[order]), candidate_factor * k)]
                else:
                    least_angle = np.arccos(cosine) - np.arccos(np.clip(near, -1, 1))
                    chosen = np.flatnonzero(np.cos(np.maximum(least_angle, 0)) >= floor - 1e-6)
                ids += [q] * len(chosen)
                lists += number[chosen].tolist()
            if ids:
                yield pd.DataFrame({"q_id": ids, "list": np.array(lists, np.int32)})

    return asked.mapInPandas(choose, "q_id string, list int")


def _best(queries: DataFrame, probes: DataFrame, stored: DataFrame, vector: str, block_rows: int) -> DataFrame:
    """Top ``k`` of each query in its lists, scored by the column ``vector``; large lists are split over tasks."""
    visited = probes.select("list").distinct()  # at most one row per list
    splits = stored.join(F.broadcast(visited), "list").groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    asked = probes.join(queries, "q_id").join(F.broadcast(splits), "list").select(
        "q_id", "q_vec", "k", "q_filter", "list", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    held = stored.join(F.broadcast(splits), "list").select(
        "p_key", F.col(vector).alias("p_vec"), "p_filter", "list", F.pmod(F.xxhash64("p_key"), F.col("parts")).alias("part"))
    return grouped_top_k(asked, held, ["list", "part"])


def search_index(queries: DataFrame, path: str, exact: bool = False, candidate_factor: int = 40, rescored: int = 4,
                 block_rows: int = POINT_BLOCK_ROWS) -> DataFrame:
    """Cosine top-k of each query from the index below ``path``: ``q_id, rank, p_key, score`` with true cosines.

    ``queries``: ``q_id`` string, ``q_vec`` array, ``k`` int, ``q_filter`` string or null. ``rescored * k`` candidates
    per query are found by their codes and scored by their full vectors. A query with fewer than ``k`` qualifying
    points gets them all. With ``exact`` no better point is missed: the k-th score found so far and the spread of each
    list around its centre rule out the lists that need no visit.
    """
    spark = queries.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    stored, centres = _stored(spark, path), _centres(spark, path)
    queries = queries.select("q_id", "q_vec", F.col("k").cast("int").alias("k"), "q_filter").where("k > 0").checkpoint()
    probes = _probes(queries.withColumn("floor", F.lit(None).cast("double")), stored, centres, candidate_factor).checkpoint()
    likely = _best(queries.withColumn("k", F.col("k") * rescored), probes, stored, "codes", block_rows).select("q_id", "p_key")
    visited = stored.join(F.broadcast(probes.select("list").distinct()), "list").select("p_key", "vector")
    score = dot(unit_double(F.col("q_vec")), unit_double(F.col("vector")))
    best = Window.partitionBy("q_id").orderBy(F.desc("score"), "p_key")
    found = (likely.join(visited, "p_key").join(queries, "q_id").select("q_id", "k", "p_key", score.alias("score"))
             .withColumn("rank", F.row_number().over(best)).where("rank <= k").select("q_id", "rank", "p_key", "score"))
    if not exact:
        return found
    floors = found.join(queries.select("q_id", "k"), "q_id").where("rank = k").select("q_id", F.col("score").alias("floor"))
    floored = queries.join(floors, "q_id", "left").fillna(-1.0, ["floor"])
    return _best(queries, _probes(floored, stored, centres, candidate_factor).checkpoint(), stored, "vector", block_rows)
