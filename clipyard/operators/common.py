"""Small relational helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (put ``desc`` on the newest-first columns).

    ``row_number() = 1`` over a key window is planned as a WindowGroupLimit, which keeps only
    the best row per key on the map side before the shuffle, so the shuffle carries at most
    one row per key and partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def exists_flag(df: DataFrame, keys: DataFrame, on: str | Sequence[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether the row's key occurs in ``keys`` (deduplicated first)."""
    cols = [on] if isinstance(on, str) else list(on)
    hits = keys.select(*cols).dropDuplicates().withColumn(name, F.lit(True))
    return df.join(hits, cols, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
