"""Tables split by a hash of their key, so that a small batch rewrites only the parts it touches.

An update reads the parts that hold the batch's keys, merges them and writes them to a new folder. A small
state table then names the folder of every part, which makes the update visible at once. Files are never
changed or removed: a stopped update leaves the table as it was, running jobs keep the state they read, and
unchanged parts stay in the folder where an earlier update put them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from clipyard.plans.storage import finished_writes, write_version

PART = "__part"


@dataclass(frozen=True)
class SplitTable:
    """A table below ``root`` in ``parts`` parts by ``key``.

    ``parts`` stays fixed; choose it so that one part fits a task. The driver holds one folder name per part.
    """

    root: str
    schema: StructType
    key: str
    parts: int = 256

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.parts)).cast("int")

    def folders(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The latest version (0 before the first update) and the folder of each part that has rows."""
        states = finished_writes(spark, f"{self.root}/states", "version=")
        if not states:
            return 0, {}
        version, path = states[-1]
        return version, {r["part"]: r["folder"] for r in spark.read.parquet(path).collect()}

    def _rows(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.root}/data/{folder}/{PART}={part}" for part, folder in folders.items()]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self.folders(spark)[1])

    def update(self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               version: int | None = None) -> DataFrame:
        """The table after ``merge(stored, batch)``, where ``stored`` has only the parts with keys of ``batch``.

        ``merge`` may add, change and remove rows with keys of the batch. Give a ``version``, counted from 1,
        to make a repeated update safe: one that the table already has is not applied again.
        """
        spark = batch.sparkSession
        current, folders = self.folders(spark)
        version = current + 1 if version is None else version
        if version <= current:
            return self._rows(spark, folders)
        touched = {r[0] for r in batch.select(self._part()).distinct().collect()}
        if touched:
            folder = uuid.uuid4().hex
            stored = self._rows(spark, {p: f for p, f in folders.items() if p in touched})
            (merge(stored, batch).select(*self.schema.fieldNames()).withColumn(PART, self._part())
             .repartition(len(touched), PART).write.partitionBy(PART).parquet(f"{self.root}/data/{folder}"))
            written = spark.read.schema(StructType([StructField(PART, IntegerType())])).parquet(f"{self.root}/data/{folder}")
            folders = {p: f for p, f in folders.items() if p not in touched}
            folders |= {r[0]: folder for r in written.select(PART).distinct().collect()}
        state = spark.createDataFrame(list(folders.items()), "part int, folder string").coalesce(1)
        write_version(state, f"{self.root}/states/version={version:010d}")
        return self._rows(spark, folders)
