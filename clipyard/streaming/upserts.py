"""Structured Streaming jobs that keep keyed tables current from a landing folder.

Each job reads a landing folder of Parquet files with an explicit schema and handles each
micro-batch in ``foreachBatch``. A batch appends its transformed rows to a log folder named
by the batch id, and the current table is the keyed resolution of the whole log:

* upserts keep, per key, the row with the greatest fetch time over all batches, then apply
  the usual upsert to the starting table. The result does not depend on batch order or
  size, and a late, older document never replaces a newer one;
* insert-only appends consult the log of earlier batches, so the first accepted row per
  key wins and later ones are rejected;
* point upserts keep, per id, the row of the latest batch.

Every ``merge_every`` batches the log is merged into a base that holds one row per key.

Exactly once: the streaming checkpoint records which files each batch read; a batch that
is replayed after a stop finds its log folder already finished (``_SUCCESS``) and writes
nothing, so a restart neither loses nor duplicates rows. A batch writes only its own rows;
the transcript stream also reads the video ids, and no other column, of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from clipyard import schemas
from clipyard.operators import merge
from clipyard.operators import worklists as wl
from clipyard.operators.common import latest_per_key
from clipyard.plans.storage import _exists, finished_writes, write_version
from clipyard.sources import channels as ch
from clipyard.sources import videos as vi


def read_log(spark: SparkSession, log: str, schema: StructType, below: int | None = None) -> DataFrame:
    """All finished batches of a log (optionally only those before ``below``), with ``batch_id``.

    Reads the latest merged base, if there is one, and the batches after it; their id comes from each file's folder.
    """
    numbered = StructType([*schema.fields, StructField("batch_id", LongType())])
    base = finished_writes(spark, log, "base=")[-1:]
    paths = [path for _, path in finished_writes(spark, log, "batch=", above=base[0][0] if base else -1)]
    rows = spark.read.schema(numbered).parquet(base[0][1]) if base else spark.createDataFrame([], numbered)
    if paths:
        newer = spark.read.schema(schema).parquet(*paths).withColumn(
            "batch_id", F.regexp_extract(F.input_file_name(), "batch=([0-9]+)", 1).cast("bigint"))
        rows = rows.unionByName(newer) if base else newer
    return rows if below is None else rows.where(F.col("batch_id") < below)


def merge_batches(spark: SparkSession, log: str, schema: StructType, key: str, order: Sequence[Column], every: int) -> None:
    """Merge a log into a new base, with the first row per ``key`` by ``order``, once ``every`` batches came after the last.

    Readers thus open fewer than ``every`` batches and one base, however long the stream has run. An unfinished
    base is ignored. Merged batches stay on storage, for jobs that still read them; no reader opens them again.
    """
    last = max((number for number, _ in finished_writes(spark, log, "base=")), default=-1)
    newer = finished_writes(spark, log, "batch=", above=last)
    if len(newer) >= every:
        write_version(latest_per_key(read_log(spark, log, schema), [key], order), f"{log}/base={newer[-1][0]:010d}")


def _append_batch(df: DataFrame, log: str, batch_id: int) -> None:
    path = f"{log}/batch={batch_id:010d}"
    if not _exists(df.sparkSession, f"{path}/_SUCCESS"):
        write_version(df, path)


@dataclass
class StreamJob:
    """A landing folder (or a glob of files), a schema and a batch handler; run with :meth:`run`.

    Without ``max_files_per_trigger`` a batch takes all files that have arrived.
    """

    landing: str
    schema: StructType
    checkpoint: str
    handle: Callable[[DataFrame, int], None]
    max_files_per_trigger: int | None = None

    def run(self, spark: SparkSession, available_now: bool = True, timeout: float | None = None):
        """Process what is in the landing folder (``availableNow``) or keep running."""
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        stream = reader.parquet(self.landing)
        writer = stream.writeStream.foreachBatch(self.handle).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout)
        return query


# Video documents -> video table ------------------------------------------------------------

_VIDEO_LOG = StructType(list(schemas.VIDEOS.fields[:-1])).add("fetched_at", TimestampType())


def video_infos_stream(landing: str, root: str, media: DataFrame, base_videos: DataFrame,
                       max_files_per_trigger: int | None = None, merge_every: int = 32) -> StreamJob:
    """Stream landed video documents into the video table that starts as ``base_videos``.

    Rows without a video id are quarantined under ``<root>/rejects``. Storage URIs come from
    the media manifest, else the stored row, else ``''``.
    """
    log = f"{root}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_batch(vi.video_rejects(batch), f"{root}/rejects", batch_id)
        files = wl.mp4_media(media).select("video_id", F.col("uri").alias("__file_uri"))
        stored = base_videos.select("video_id", F.col("storage_uri").alias("__stored_uri"))
        docs = (vi.normalize_video_info(batch.where(F.col("id").isNotNull()))
                .join(files, "video_id", "left").join(stored, "video_id", "left")
                .withColumn("storage_uri", F.coalesce("__file_uri", "__stored_uri", F.lit("")))
                .select(*_VIDEO_LOG.fieldNames()))
        _append_batch(docs, log, batch_id)
        merge_batches(batch.sparkSession, log, _VIDEO_LOG, "video_id", merge.video_batch_order(), merge_every)

    return StreamJob(landing, schemas.VIDEO_INFOS, f"{root}/checkpoint", handle, max_files_per_trigger)


def current_videos(spark: SparkSession, root: str, base_videos: DataFrame) -> DataFrame:
    """The video table after every finished batch of :func:`video_infos_stream`."""
    rows = read_log(spark, f"{root}/log", _VIDEO_LOG).drop("batch_id")
    return merge.upsert_videos(base_videos, rows)


# Channel responses -> channel table --------------------------------------------------------

_CHANNEL_LOG = StructType([f for f in schemas.CHANNELS.fields if f.name != "videos_last_processed"]).add("seq", LongType())


def channel_responses_stream(landing: str, root: str, max_files_per_trigger: int | None = None, merge_every: int = 32) -> StreamJob:
    """Stream landed channel responses; invalid ones are quarantined with their reasons."""
    log = f"{root}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_batch(ch.channel_rejects(batch), f"{root}/rejects", batch_id)
        _append_batch(ch.flatten_channel_responses(batch).select(*_CHANNEL_LOG.fieldNames()), log, batch_id)
        merge_batches(batch.sparkSession, log, _CHANNEL_LOG, "id", merge.channel_batch_order(), merge_every)

    return StreamJob(landing, schemas.CHANNEL_RESPONSES, f"{root}/checkpoint", handle, max_files_per_trigger)


def current_channels(spark: SparkSession, root: str, base_channels: DataFrame) -> DataFrame:
    """The channel table after every finished batch of :func:`channel_responses_stream`."""
    rows = read_log(spark, f"{root}/log", _CHANNEL_LOG).drop("batch_id")
    return merge.upsert_channels(base_channels, rows)


# Transcription results -> transcript table (insert-only) ----------------------------------

def transcriptions_stream(landing: str, root: str, videos: DataFrame,
                          max_files_per_trigger: int | None = None, merge_every: int = 32) -> StreamJob:
    """Stream transcription results into the insert-only transcript table, with rejects.

    The earliest result of a video wins within a batch, and the first batch to hold one across batches.
    """
    log = f"{root}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_log(spark, log, schemas.TRANSCRIPTS, below=batch_id).drop("batch_id")
        inserted, rejects = merge.insert_transcripts(earlier, batch, videos)
        _append_batch(rejects, f"{root}/rejects", batch_id)
        _append_batch(inserted, log, batch_id)
        merge_batches(spark, log, schemas.TRANSCRIPTS, "video_id", [F.col("batch_id")], merge_every)

    return StreamJob(landing, schemas.TRANSCRIPTIONS, f"{root}/checkpoint", handle, max_files_per_trigger)


def current_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/log", schemas.TRANSCRIPTS).drop("batch_id")


# Frame model outputs -> frame points -------------------------------------------------------

_POINT_LOG = StructType(list(schemas.FRAME_POINTS.fields)).add("frame_index", IntegerType())


def _newest_point() -> list[Column]:
    return [F.col("batch_id").desc(), F.col("frame_index").desc()]


def frame_features_stream(landing: str, root: str, videos: DataFrame, dim: int = 512,
                          max_files_per_trigger: int | None = None, merge_every: int = 32) -> StreamJob:
    """Stream frame model outputs into unit-vector points; bad vectors are rejected."""
    log = f"{root}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        points, refused = merge.frame_points(batch, videos, dim)
        _append_batch(refused, f"{root}/rejects", batch_id)
        _append_batch(points.select(*_POINT_LOG.fieldNames()), log, batch_id)
        merge_batches(batch.sparkSession, log, _POINT_LOG, "id", _newest_point(), merge_every)

    return StreamJob(landing, schemas.FRAME_FEATURES, f"{root}/checkpoint", handle, max_files_per_trigger)


def current_frame_points(spark: SparkSession, root: str) -> DataFrame:
    """Frame points after every finished batch: per id, the row of the latest batch."""
    rows = read_log(spark, f"{root}/log", _POINT_LOG)
    return latest_per_key(rows, ["id"], _newest_point()).select(*schemas.FRAME_POINTS.fieldNames())
