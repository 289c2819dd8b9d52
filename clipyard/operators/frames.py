"""Frame sampling: a uniform grid of frame indices per stored video.

``step = trunc(fps * interval)``; indices are 0, step, 2*step, ... strictly below the
reported frame count; the timestamp of index ``i`` is ``i / fps``. At 30000/1001 fps and
3 s the step is 89, so timestamps drift from multiples of 3. These are uniform samples, not
codec keyframes. Files whose probe is missing or unusable are rejected with a reason and
stay pending. The grid is a guarded ``sequence`` explode: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_INTERVAL_SECONDS = 3.0


def _step(interval: float):
    return F.floor(F.col("fps") * F.lit(float(interval))).cast("bigint")


def grid_reason(interval: float = FRAME_INTERVAL_SECONDS):
    """Why a probed file cannot be sampled, or null when it can."""
    return (F.when(F.col("fps").isNull() | F.col("total_frames").isNull(), F.lit("no_probe"))
            .when(F.col("fps") <= 0, F.lit("zero_fps"))
            .when(F.col("total_frames") <= 0, F.lit("zero_frames"))
            .when(_step(interval) <= 0, F.lit("zero_step")))


def sample_frame_grid(media: DataFrame, interval: float = FRAME_INTERVAL_SECONDS,
                      ext: str | None = "mp4") -> tuple[DataFrame, DataFrame]:
    """Frame indices and timestamps of every usable file, and the rejected files with a reason."""
    files = media if ext is None else media.where(F.col("ext") == ext)
    files = files.dropDuplicates(["video_id", "ext"]).withColumn("__reason", grid_reason(interval))
    ok = files.where(F.col("__reason").isNull())
    grid = (ok.select("video_id", "fps", F.explode(F.sequence(
                F.lit(0).cast("bigint"), (F.col("total_frames") - 1).cast("bigint"), _step(interval))).alias("i"))
            .select("video_id", F.col("i").cast("int").alias("frame_index"),
                    (F.col("i") / F.col("fps")).alias("timestamp")))
    rejected = files.where(F.col("__reason").isNotNull()).select("video_id", "ext", "uri",
                                                                 F.col("__reason").alias("reason"))
    return grid, rejected
