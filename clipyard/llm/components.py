"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang every node's larger (``large``) or smaller neighbours on its smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = down.union(down.select("b", "a")) if large else down
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = around.join(least, "a")
    if large:
        out = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all nodes of ``edges``.

    ``edges`` has two long columns; their order, repeats and loops do not matter. A node that only
    has a loop, or a null end, is left out. Each pass hangs nodes on smaller neighbours until every
    component is one star, after a number of passes that grows with the logarithm of its size.
    """
    first, second = edges.columns
    edges = saved(edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct(), "edges")
    state = None
    while True:
        edges = saved(_star(_star(edges, large=True), large=False), "stars")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
