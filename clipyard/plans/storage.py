"""Table versions on shared storage: write a new state, never over the one being read.

A run writes every table it changes to a fresh folder under its run root and reads it back
from there, which both cuts the lineage (a lost executor recomputes from the written files,
not from the whole run) and keeps the input table intact until the run has finished.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipyard.operators.common import latest_per_key
from clipyard.session import scratch_path


def run_root(spark: SparkSession, name: str, root: str | None = None, inputs: Iterable[DataFrame] = (),
             **parameters) -> str:
    """Root folder of one run: ``root`` when given, else a fresh folder under the checkpoint dir.

    A given folder keeps the parameters and input files of its run. Another run there resumes
    it, so one with other parameters or inputs is refused instead of returning old tables.
    """
    if not root:
        return scratch_path(spark, name)
    root = root.rstrip("/")
    files = hashlib.sha256("\n".join(sorted(f for df in inputs for f in df.inputFiles())).encode()).hexdigest()
    run = json.dumps({"run": name, "inputs": files, **parameters}, sort_keys=True, default=str)
    stored = write_version(spark.createDataFrame([(run,)], "run string"), f"{root}/parameters").first()["run"]
    if stored != run:
        raise ValueError(f"{root} holds another run: {stored}")
    return root


def write_version(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back from there.

    A folder that already holds a finished write (``_SUCCESS``) is reused as is, so a rerun
    after a stop does not write the same version twice. A partial folder left by a stopped
    run is left alone and the write goes to the next free sibling (``path.1``, ...).
    """
    return _write(df, path, schema)[0]


def _write(df: DataFrame, path: str, schema: StructType | None) -> tuple[DataFrame, bool]:
    spark = df.sparkSession
    target, wrote = None, False
    for attempt in range(100):
        candidate = path if attempt == 0 else f"{path}.{attempt}"
        if _exists(spark, f"{candidate}/_SUCCESS"):
            target = candidate
            break
        if not _exists(spark, candidate):
            df.write.mode("errorifexists").parquet(candidate)
            target, wrote = candidate, True
            break
    if target is None:
        raise RuntimeError(f"no free location for {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target), wrote


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def finished_writes(spark: SparkSession, folder: str, prefix: str, above: int = -1) -> list[tuple[int, str]]:
    """Finished writes to ``folder/<prefix><number>`` with a number over ``above``, as ``(number, path)`` in ascending order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(prefix) or (number := int(name[len(prefix):].split(".")[0])) <= above:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((number, status.getPath().toString()))
    return sorted(out)


def write_observed(df: DataFrame, path: str, schema: StructType | None = None, **metrics) -> tuple[DataFrame, dict]:
    """:func:`write_version` that also returns metrics observed while writing.

    ``metrics`` map names to aggregate columns (``rows`` is always counted). The metrics are
    gathered by ``DataFrame.observe`` during the write itself, so no extra pass over the
    data is made. A write that was already finished reports the metrics of a fresh scan.
    """
    observation = Observation(path.rsplit("/", 1)[-1])
    aggregates = [F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in metrics.items()]]
    written, wrote = _write(df.observe(observation, *aggregates), path, schema)
    values = observation.get if wrote else written.agg(*aggregates).first().asDict()
    return written, dict(values)


def write_versions(frames: dict[str, DataFrame], root: str, threads: int = 4) -> dict[str, DataFrame]:
    """Write independent tables ``root/<name>`` as concurrent Spark jobs; return them read back.

    Side outputs such as quarantine and report tables do not depend on each other, so their
    jobs can share the cluster instead of queueing one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(write_version, df, f"{root}/{name}") for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def write_points(existing: DataFrame | None, new: DataFrame, order: Sequence[Column], path: str,
                 schema: StructType) -> tuple[DataFrame, int]:
    """Next version of a collection after upserting ``new`` by ``id``, and the number of points written.

    The new points are computed once, while they are written; ``existing`` points they do not replace are kept.
    """
    winners = latest_per_key(new, ["id"], order).select(*schema.fieldNames())
    added, metrics = write_observed(winners, f"{path}/added", schema)
    if existing is None:
        return added, metrics["rows"]
    kept = write_version(existing.join(added.select("id"), "id", "left_anti").select(*schema.fieldNames()),
                         f"{path}/kept", schema)
    return kept.unionByName(added), metrics["rows"]


def write_keyed_version(df: DataFrame, path: str, key: str, buckets: int,
                        schema: StructType | None = None) -> DataFrame:
    """Like :func:`write_version`, but bucketed and sorted by ``key`` and registered in the catalog.

    The catalog name is derived from the location, so a rerun that finds the finished write
    registers the same files again instead of writing them twice.
    """
    from clipyard.plans import keyed

    spark = df.sparkSession
    name = "clipyard_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if _exists(spark, f"{path}/_SUCCESS"):
        return keyed.register_keyed(spark, name, path, schema or df.schema, key, buckets)
    return keyed.save_keyed(df, name, path, key, buckets)
