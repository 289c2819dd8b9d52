"""Group videos into visual themes by the direction of their mean frame vector."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.vectors import l2_norm, unit_double
from clipyard.operators.vectors import FRAME_DIM, video_means
from clipyard.session import checkpoint_dir


def video_themes(frame_features: DataFrame, k: int = 20, dim: int = FRAME_DIM, seed: int = 1) -> DataFrame:
    """``video_id``, ``cluster`` from 0 and ``similarity``, the cosine to the cluster's centre.

    Spherical k-means runs until its centres no longer move; a centre is the unit mean of its
    members' directions. With ``k`` or fewer videos each is a theme of its own; with fewer than ``k``
    different directions, equal videos are split so that every theme has a member. Videos without a
    usable frame, or whose frames cancel out, take no part.
    """
    means = video_means(frame_features, dim).where(l2_norm(F.col("mean")) > 0)
    checkpoint_dir(frame_features.sparkSession)
    videos = means.select("video_id", array_to_vector(unit_double(F.col("mean"))).alias("features")).checkpoint()
    if videos.limit(k + 1).count() <= k:
        return videos.select("video_id", (F.row_number().over(Window.orderBy("video_id")) - 1).alias("cluster"),
                             F.lit(1.0).alias("similarity"))
    model = KMeans(k=k, distanceMeasure="cosine", seed=seed, tol=1e-9, maxIter=10_000).fit(videos)
    assigned = _fill_empty(model.transform(videos).select("video_id", F.col("prediction").alias("cluster"), "features"), k)
    centres = (assigned.groupBy("cluster").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"))
               .select("cluster", unit_double(F.col("mean")).alias("centre")))
    products = F.zip_with(vector_to_array("features"), "centre", lambda a, b: a * b)
    return (assigned.join(F.broadcast(centres), "cluster")  # at most k rows
            .select("video_id", "cluster", F.aggregate(products, F.lit(0.0), lambda a, x: a + x).alias("similarity")))


def _fill_empty(assigned: DataFrame, k: int) -> DataFrame:
    """``assigned`` with one video moved to each empty cluster, never the first one of its own.

    K-means leaves clusters empty only if there are fewer than ``k`` directions, so the videos it put together are equal.
    """
    firsts = assigned.groupBy("cluster").agg(F.min("video_id").alias("video_id"))
    used = {row["cluster"] for row in firsts.collect()}  # at most k rows
    empty = [cluster for cluster in range(k) if cluster not in used]
    if not empty:
        return assigned
    spare = assigned.select("video_id").join(firsts.select("video_id"), "video_id", "left_anti").orderBy("video_id").limit(len(empty))
    moved = assigned.sparkSession.createDataFrame(
        [(row["video_id"], cluster) for row, cluster in zip(spare.collect(), empty)], "video_id string, moved int")
    return assigned.join(F.broadcast(moved), "video_id", "left").select(  # one row per empty cluster
        "video_id", F.coalesce("moved", "cluster").alias("cluster"), "features")
