"""Work lists: which channels and videos still need processing, and why.

Each run selects only unfinished rows, which is what makes the flows incremental. All of
these are joins and filters on keys; Catalyst pushes the filters into the Parquet scans
and AQE picks broadcast or sort-merge joins from runtime sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard import schemas
from clipyard.functions.vectors import sum_of_squares
from clipyard.operators.common import exists_flag, latest_per_key

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
STALE_AFTER_DAYS = 7
DURATION_LIMIT_SECONDS = 120
FRAME_DIM = 512


def stale_channels(channels: DataFrame, as_of: dt.datetime = AS_OF, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Channels never processed, or processed strictly more than ``days`` before ``as_of``."""
    cutoff = F.lit(as_of) - F.make_dt_interval(F.lit(days))
    return (channels
            .where(F.col("videos_last_processed").isNull() | (F.col("videos_last_processed") < cutoff))
            .select(F.col("id").alias("channel_id"), F.col("handle").alias("channel_handle"),
                    "uploads_playlist_id"))


def transcript_keys(transcriptions: DataFrame) -> DataFrame:
    """Distinct video ids that have at least one transcript row."""
    return transcriptions.select("video_id").dropDuplicates()


def pending_transcripts(videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Stored videos with no transcript row, with the 15 written video columns."""
    return (videos.join(transcriptions.select("video_id"), "video_id", "left_anti")
            .select(*schemas.VIDEO_WRITE_COLUMNS))


def pending_frames(videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Stored videos whose frames are not processed, flagged when a transcript exists."""
    pending = videos.where(F.col("frames_processed_at").isNull()).select(
        "video_id", "channel_id", "storage_uri", "duration_seconds")
    return exists_flag(pending, transcript_keys(transcriptions), "video_id", "transcript_exists")


def fully_processed_urls(videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Distinct URLs of stored videos that have both frames and a transcript."""
    return (videos.where(F.col("frames_processed_at").isNotNull())
            .join(transcriptions.select("video_id"), "video_id", "left_semi")
            .select(F.col("webpage_url").alias("url")).dropDuplicates())


def previously_processed(candidate_urls: DataFrame, videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """For each distinct candidate ``url``: whether a stored video with that exact URL is done."""
    candidates = candidate_urls.select("url").where(F.col("url").isNotNull()).dropDuplicates()
    return exists_flag(candidates, fully_processed_urls(videos, transcriptions), "url", "processed")


def mp4_media(media: DataFrame) -> DataFrame:
    """The mp4 manifest row of each video (the manifest key is ``(video_id, ext)``)."""
    return media.where(F.col("ext") == "mp4").dropDuplicates(["video_id", "ext"])


def media_exists(videos: DataFrame, media: DataFrame) -> DataFrame:
    """Whether each stored video already has an mp4 file in storage, whatever its length."""
    return exists_flag(videos.select("video_id"), mp4_media(media), "video_id", "exists")


def duration_gate(video_infos: DataFrame, limit: float | None = DURATION_LIMIT_SECONDS) -> DataFrame:
    """Latest fetch per video, kept when its duration (null as 0) is within ``limit``.

    A limit of 0 or None disables the gate.
    """
    latest = latest_per_key(video_infos, ["id"], [F.col("fetched_at").desc()])
    kept = latest if not limit else latest.where(F.coalesce(F.col("duration"), F.lit(0.0)) <= F.lit(float(limit)))
    return kept.select(F.col("id").alias("video_id"), "duration")


def frame_stats(frame_features: DataFrame, dim: int = FRAME_DIM) -> DataFrame:
    """Per video: frame rows, rows of the wrong length and rows with a zero norm.

    A plain grouped count, combined map-side, so a video with many frames costs one row
    per partition in the shuffle.
    """
    bad_dim = F.size("features") != dim
    zero = sum_of_squares(F.col("features")) == 0
    return frame_features.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(bad_dim, 1)).alias("n_bad_dim"),
        F.count(F.when(zero, 1)).alias("n_zero"))


def isolate_failures(videos: DataFrame, media: DataFrame, frame_features: DataFrame,
                     dim: int = FRAME_DIM) -> DataFrame:
    """Reason of each frame-pending video: the first failing check, or ``ok``."""
    pending = videos.where(F.col("frames_processed_at").isNull()).select("video_id")
    files = mp4_media(media).select("video_id", F.lit(True).alias("has_file"), "length", "fps", "total_frames")
    joined = (pending.join(files, "video_id", "left")
              .join(frame_stats(frame_features.join(pending, "video_id", "left_semi"), dim), "video_id", "left"))
    reason = (F.when(F.col("has_file").isNull(), "no_media")
              .when(F.col("length") == 0, "empty_file")
              .when(F.col("fps").isNull() | F.col("total_frames").isNull(), "no_probe")
              .when(F.col("fps") <= 0, "zero_fps")
              .when(F.col("total_frames") <= 0, "zero_frames")
              .when(F.coalesce(F.col("n_frames"), F.lit(0)) == 0, "no_frames")
              .when(F.col("n_bad_dim") > 0, "bad_dimension")
              .when(F.col("n_zero") > 0, "zero_vector")
              .otherwise("ok"))
    return joined.select("video_id", reason.alias("reason"))


def embedding_failures(videos: DataFrame, features: DataFrame, unusable: DataFrame) -> DataFrame:
    """Reason of each frame-pending video after its media were decoded and embedded, or ``ok``.

    ``features`` are frame rows with an ``error``; one failed frame or zero vector fails the video.
    ``unusable`` lists files that could not be sampled, with a ``reason``.
    """
    pending = videos.where(F.col("frames_processed_at").isNull()).select("video_id")
    zero = F.col("error").isNull() & (sum_of_squares(F.col("features")) == 0)
    seen = features.groupBy("video_id").agg(F.min("error").alias("error"), F.count(F.when(zero, 1)).alias("n_zero"))
    files = unusable.groupBy("video_id").agg(F.min("reason").alias("unusable"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("n_zero") > 0, "zero_vector")
              .when(F.col("n_zero").isNull(), F.coalesce("unusable", F.lit("no_media")))
              .otherwise("ok"))
    return pending.join(seen, "video_id", "left").join(files, "video_id", "left").select("video_id", reason.alias("reason"))


def lost_frames(videos: DataFrame, points: DataFrame, media: DataFrame) -> DataFrame:
    """Videos marked as processed that have no frame point, with the marker and whether their mp4 is still stored."""
    lost = (videos.where(F.col("frames_processed_at").isNotNull()).join(points.select("video_id"), "video_id", "left_anti")
            .select("video_id", "channel_id", F.col("frames_processed_at").alias("marked_at")))
    return exists_flag(lost, mp4_media(media), "video_id", "media_present")


def expire_media(media: DataFrame, videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Deletion plan: media rows of videos whose frames are stored and that have a transcript."""
    done = (videos.where(F.col("frames_processed_at").isNotNull()).select("video_id")
            .join(transcriptions.select("video_id"), "video_id", "left_semi"))
    return media.join(done, "video_id", "left_semi").select("video_id", "ext", "uri", "length")
