"""Catalog registration of the three keyed tables.

``CREATE TABLE IF NOT EXISTS ... USING parquet`` registers each table with its fixed schema
at a location, creating an empty table where none exists and never replacing one that
does. Keys are not enforced by the catalog (Parquet has no constraints); the writers in
:mod:`clipyard.operators.merge` enforce them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard import schemas

TABLE_SCHEMAS = {
    "channels": schemas.CHANNELS,
    "video_metadata": schemas.VIDEOS,
    "transcripts": schemas.TRANSCRIPTS,
}


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def catalog_tables(spark: SparkSession, locations: dict[str, str], database: str = "clipyard",
                   database_location: str | None = None) -> DataFrame:
    """Register the channel, video and transcript tables and report their shape.

    ``locations`` maps each table name to its folder. Existing catalog entries are left as
    they are. Returns one row per table: name, number of columns and current row count.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"bad database name {database!r}")
    where = "" if database_location is None else " LOCATION '" + database_location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    rows = []
    for name, schema in TABLE_SCHEMAS.items():
        full = f"{database}.{name}"
        if not spark.catalog.tableExists(full):
            location = locations[name].replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
        rows.append(spark.table(full).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(spark.table(full).columns)).alias("n_columns"), "n_rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", F.col("n_columns").cast("int"), F.col("n_rows").cast("bigint"))
