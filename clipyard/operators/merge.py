"""Keyed writes on Parquet tables: upserts, insert-only appends, markers and point upserts.

Parquet has no MERGE, so every write computes the next state of the table with joins and
is written to a new location, never over the path being read. The rules:

* upsert: within a batch one row per key wins (by an explicit order); across batches the
  incoming row replaces the stored one **including nulls**; columns the writer does not own
  (processing markers) keep their stored value and are null on insert; stored keys absent
  from the batch are untouched. Rerunning with the same batch changes nothing.
* insert-only: the first row per key is inserted if the key is new and known; every other
  row goes to rejects with a reason.
* markers: a finished set of keys gets ``as_of``; unknown keys change nothing.

The plans avoid per-key windows over whole groups: the winner per key is a per-key limit
(``row_number() = 1``, cut map-side), and reports are grouped counts, so a key that holds a
third of a batch never gathers in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard import schemas
from clipyard.functions.ids import point_id
from clipyard.functions.vectors import l2_norm, l2_normalize
from clipyard.operators.common import latest_per_key


def upsert(stored: DataFrame, batch: DataFrame, key: str, write_columns: Sequence[str],
           order: Sequence[Column], schema_columns: Sequence[str]) -> DataFrame:
    """Next state of ``stored`` after upserting ``batch`` by ``key``.

    ``order`` ranks batch rows of one key (first wins). Columns of ``schema_columns`` not in
    ``write_columns`` keep their stored value (null for new keys).
    """
    winners = latest_per_key(batch, [key], order).select(*write_columns).withColumn("__new", F.lit(True))
    s, b = stored.alias("s"), winners.alias("b")
    joined = s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer")
    is_new = F.coalesce(F.col("b.__new"), F.lit(False))
    cols = []
    for c in schema_columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"b.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in write_columns:
            cols.append(F.when(is_new, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    return joined.select(*cols)


def batch_duplicates(batch: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Report of the rows that lose within a batch: key and number of losing rows.

    A grouped count, combined map-side, so hot keys cost one partial row per partition.
    """
    return (batch.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(key, (F.col("n_rows") - 1).alias("n_dropped")))


# Channels ----------------------------------------------------------------------------------

def channel_batch_order() -> list[Column]:
    """Latest fetch first; among equal fetch times, the first line of the batch."""
    return [F.col("ingested_at").desc(), F.col("seq").asc()]


def upsert_channels(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert flattened channel rows (with ``seq`` and ``ingested_at``) into the channel table.

    Per id the latest fetch wins; among equal fetch times the first line of the batch.
    ``videos_last_processed`` stays as stored.
    """
    return upsert(stored, batch, "id", schemas.CHANNEL_WRITE_COLUMNS, channel_batch_order(),
                  [f.name for f in schemas.CHANNELS.fields])


def mark_processed(table: DataFrame, key: str, finished: DataFrame, finished_key: str,
                   column: str, as_of: dt.datetime) -> DataFrame:
    """Set ``column`` to ``as_of`` for rows whose key is in ``finished``; others unchanged."""
    hits = finished.select(F.col(finished_key).alias(key)).dropDuplicates().withColumn("__hit", F.lit(True))
    marked = table.join(hits, key, "left")
    value = F.when(F.col("__hit"), F.lit(as_of).cast("timestamp")).otherwise(F.col(column))
    return marked.select(*[value.alias(c) if c == column else F.col(c) for c in table.columns])


def mark_channels_processed(channels: DataFrame, finished: DataFrame, as_of: dt.datetime,
                            finished_key: str = "channel_id") -> DataFrame:
    """Stamp ``videos_last_processed`` of the finished channels."""
    return mark_processed(channels, "id", finished, finished_key, "videos_last_processed", as_of)


# Videos ------------------------------------------------------------------------------------

def video_batch_order() -> list[Column]:
    """Latest fetch first."""
    return [F.col("fetched_at").desc()]


def upsert_videos(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert normalized video rows (with ``fetched_at``) into the video table.

    Per video the latest fetch wins; ``frames_processed_at`` stays as stored.
    """
    return upsert(stored, batch, "video_id", schemas.VIDEO_WRITE_COLUMNS, video_batch_order(),
                  [f.name for f in schemas.VIDEOS.fields])


def mark_frames_processed(videos: DataFrame, finished: DataFrame, as_of: dt.datetime,
                          finished_key: str = "video_id") -> DataFrame:
    """Stamp ``frames_processed_at`` of the finished videos."""
    return mark_processed(videos, "video_id", finished, finished_key, "frames_processed_at", as_of)


# Transcripts -------------------------------------------------------------------------------

def insert_transcripts(existing: DataFrame, results: DataFrame, videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-only append of transcription results.

    Results are taken in order of ``transcribed_at`` then ``video_id``. The first result of
    a stored video whose id is not in ``existing`` is inserted; every other result is a
    reject: ``unknown_video`` when the video is not stored, else ``duplicate_key``.
    Returns ``(inserted, rejects)``; ``inserted`` holds only the new rows, so appending it
    leaves existing rows unchanged and a second run inserts nothing.

    Copies of one ``(video_id, transcribed_at)`` are identical, so arrivals are counted per
    pair with a grouped aggregate instead of numbering every row of a video.
    """
    known_ids = videos.select("video_id").dropDuplicates().withColumn("__known", F.lit(True))
    taken = existing.select("video_id").dropDuplicates().withColumn("__taken", F.lit(True))
    arrivals = (results.groupBy("video_id", "transcribed_at")
                .agg(F.first(F.struct(*[c for c in results.columns])).alias("r"), F.count(F.lit(1)).alias("n")))
    first = arrivals.groupBy("video_id").agg(F.min("transcribed_at").alias("__first_at"))
    flagged = (arrivals.join(first, "video_id").join(known_ids, "video_id", "left").join(taken, "video_id", "left")
               .withColumn("__insert", F.coalesce("__known", F.lit(False)) & F.col("__taken").isNull()
                           & (F.col("transcribed_at") == F.col("__first_at"))))
    inserted = flagged.where("__insert").select(
        "video_id", F.col("r.text").alias("full_text"), F.col("r.language").alias("language"),
        F.col("r.segments").alias("segments"), F.col("r.model_name").alias("model_name"), "transcribed_at")
    n_rejected = F.col("n") - F.when(F.col("__insert"), 1).otherwise(0)
    rejects = (flagged.where(n_rejected > 0)
               .select("video_id", "transcribed_at", F.col("r.model_name").alias("model_name"),
                       F.when(F.col("__known").isNull(), "unknown_video").otherwise("duplicate_key").alias("reason"),
                       F.explode(F.sequence(F.lit(1), n_rejected)).alias("copy"))
               .drop("copy"))
    return inserted, rejects


# Vector points -----------------------------------------------------------------------------

def upsert_points(existing: DataFrame | None, new: DataFrame, key: str = "id",
                  order: Sequence[Column] = ()) -> DataFrame:
    """Replace whole points by ``key``: one winner per key among ``new`` (by ``order``), and
    every existing point whose key is not offered (``None``: an empty collection)."""
    winners = latest_per_key(new, [key], list(order) or [F.lit(0)])
    if existing is None:
        return winners
    kept = existing.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*existing.columns))


def frame_points(frame_features: DataFrame, videos: DataFrame, dim: int = 512) -> tuple[DataFrame, DataFrame]:
    """Unit-vector frame points of the model outputs, and the refused rows with a reason.

    Points: id = point id of ``(video_id, timestamp)``, vector = features / norm (norm in
    double), channel id from the video table (null when the video is not stored).
    """
    normed = frame_features.withColumn("__norm", l2_norm(F.col("features")))
    reason = (F.when(F.size("features") != dim, "bad_dimension")
              .when(F.col("__norm") == 0, "zero_vector"))
    unit = l2_normalize(F.col("features"))
    staged = normed.withColumn("__reason", reason)
    channels = videos.select("video_id", "channel_id").dropDuplicates(["video_id"])
    points = (staged.where(F.col("__reason").isNull())
              .join(channels, "video_id", "left")
              .select(point_id(F.col("video_id"), F.col("timestamp")).alias("id"), "video_id", "channel_id",
                      "timestamp", unit.alias("vector"), "frame_index"))
    refused = staged.where(F.col("__reason").isNotNull()).select(
        "video_id", "frame_index", "timestamp", F.col("__reason").alias("reason"))
    return points, refused
