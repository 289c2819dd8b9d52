"""Keyed tables: stored tables bucketed by their key, so key joins skip the big shuffle.

A table saved with :func:`save_keyed` is hash-bucketed and sorted by its key. Joining it on
that key (an upsert's full outer join, a work list's anti join) reads each bucket in place
and shuffles only the other, usually much smaller, side. Bucketing lives in the catalog, so
a table saved by an earlier session is registered again with :func:`register_keyed`, which
declares the same bucket layout for the files already at the location.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def _check(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(f"bad table name {name!r}")
    return name


def save_keyed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` at ``path`` bucketed and sorted by ``key`` as catalog table ``name``.

    The location must be new: a keyed table is a new version, never written over its input.
    """
    (df.write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).mode("errorifexists").saveAsTable(_check(name)))
    return df.sparkSession.table(name)


def register_keyed(spark: SparkSession, name: str, path: str, schema: StructType, key: str,
                   buckets: int) -> DataFrame:
    """Register files written by :func:`save_keyed` (same key and bucket count) as ``name``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check(name)} ({cols}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(buckets)} BUCKETS LOCATION '{location}'")
    return spark.table(name)
