"""Read landed and stored tables from a folder of Parquet files with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipyard import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def arrivals(folder: str, name: str) -> str:
    """Path under which a stream reads one table of a folder as its landing files (a glob of just that name)."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Tables without a declared schema are read as stored.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, dir).video_store``.

    ``tables`` may supply some tables directly, for example catalog tables bucketed by key
    (see :mod:`clipyard.plans.keyed`); those take precedence over the folder's files.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.tables = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder", "tables"):
            raise AttributeError(name)
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.folder, name)
