"""Reports over the stored tables: run counts, pending work, manifest checks, scoring.

All are grouped aggregates (combined map-side) and key joins. Per-channel groups can be
very uneven (one channel may own a large share of all videos); sums and counts are
unaffected because partial aggregation leaves one row per channel and partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.operators import worklists as wl
from clipyard.operators.common import exists_flag, latest_per_key
from clipyard.operators.ranking import exact_medians_within, percent_ranks_within
from clipyard.sources import channels as ch
from clipyard.sources import videos as vi

AS_OF_DATE = dt.date(2024, 2, 1)

# Video fields compared between the stored row and the latest fetched document.
REFRESH_FIELDS = ["title", "channel", "channel_id", "duration_seconds", "view_count", "like_count",
                  "comment_count", "upload_date", "description", "tags", "webpage_url"]


def run_counts(videos: DataFrame, transcriptions: DataFrame, frame_features: DataFrame) -> DataFrame:
    """Counts each run reports: pending videos, stored videos, frame rows and frame videos."""
    v = videos.select("video_id", "frames_processed_at")
    flagged = exists_flag(v, wl.transcript_keys(transcriptions), "video_id", "has_transcript")
    video_counts = flagged.agg(
        F.count(F.when(~F.col("has_transcript"), 1)).alias("pending_transcripts"),
        F.count(F.when(F.col("frames_processed_at").isNull(), 1)).alias("pending_frames"),
        F.count(F.lit(1)).alias("stored_videos"))
    frame_counts = frame_features.agg(F.count(F.lit(1)).alias("frames_rows"),
                                      F.countDistinct("video_id").alias("frame_videos"))
    return _unpivot(video_counts).unionByName(_unpivot(frame_counts))


def _unpivot(one_row: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{m}', cast({m} as bigint)" for m in one_row.columns)
    return one_row.selectExpr(f"stack({len(one_row.columns)}, {pairs}) as (metric, value)")


def pending_work_summary(videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Per channel: stored videos and how many wait for transcripts, frames, both, or neither."""
    v = exists_flag(videos.select("video_id", "channel_id", "frames_processed_at"),
                    wl.transcript_keys(transcriptions), "video_id", "has_transcript")
    no_t = ~F.col("has_transcript")
    no_f = F.col("frames_processed_at").isNull()
    return v.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count(F.when(no_t, 1)).alias("pending_transcripts"),
        F.count(F.when(no_f, 1)).alias("pending_frames"),
        F.count(F.when(no_t & no_f, 1)).alias("pending_both"),
        F.count(F.when(~no_t & ~no_f, 1)).alias("done_both"))


def listed_handle_status(handles: DataFrame, responses: DataFrame, videos: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """How far each line of the handle list got: ``valid``, ``rejected`` or ``no_response``, its channel and that channel's videos.

    A response belongs to the line whose ``seq`` it carries; the latest valid one names the channel. ``n_done``
    counts videos with frames and a transcript.
    """
    named = latest_per_key(ch.flatten_channel_responses(responses), ["seq"], [F.desc("ingested_at"), F.asc("id")]).select(
        "seq", F.col("id").alias("channel_id"))
    done = exists_flag(videos.select("video_id", "channel_id", "frames_processed_at"), wl.transcript_keys(transcriptions),
                       "video_id", "has_transcript").groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.count(F.when(F.col("has_transcript") & F.col("frames_processed_at").isNotNull(), 1)).alias("n_done"))
    status = (F.when(F.col("channel_id").isNotNull(), "valid").when(F.col("answered"), "rejected").otherwise("no_response"))
    return (exists_flag(handles.select("seq", "channel_handle"), responses, "seq", "answered")
            .join(named, "seq", "left").join(done, "channel_id", "left").fillna(0, ["n_videos", "n_done"])
            .select("seq", "channel_handle", status.alias("status"), "channel_id", "n_videos", "n_done"))


def reconcile_media_manifest(videos: DataFrame, media: DataFrame) -> DataFrame:
    """Disagreements between stored video rows and the media manifest, one row per problem."""
    stored = videos.select("video_id", F.col("storage_uri").alias("uri"))
    files = media.select("video_id", "ext", "uri", "length").dropDuplicates(["video_id", "ext"])
    missing = (stored.where(F.col("uri").isNotNull() & (F.col("uri") != ""))
               .join(files.select("uri"), "uri", "left_anti")
               .select("video_id", "uri", F.lit("missing_file").alias("kind")))
    mismatch = (stored.where(F.col("uri") == "").select("video_id")
                .join(files.where(F.col("ext") == "mp4"), "video_id")
                .select("video_id", "uri", F.lit("uri_mismatch").alias("kind")))
    orphan = (files.join(videos.select("video_id"), "video_id", "left_anti")
              .select("video_id", "uri", F.lit("orphan_file").alias("kind")))
    empty = files.where(F.col("length") == 0).select("video_id", "uri", F.lit("empty_file").alias("kind"))
    return missing.unionByName(mismatch).unionByName(orphan).unionByName(empty).dropDuplicates()


def rejects_summary(responses: DataFrame, video_infos: DataFrame) -> DataFrame:
    """Rejected source rows per source and reason (a row counts once per reason it carries)."""
    c = ch.validate_channel_records(responses).select(F.lit("channel_responses").alias("source"),
                                                      F.explode("errors").alias("reason"))
    v = vi.validate_video_records(video_infos).select(F.lit("video_infos").alias("source"),
                                                      F.explode("errors").alias("reason"))
    return c.unionByName(v).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def channel_engagement_summary(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel id of stored videos: totals, hidden likes and the exact median of views.

    Totals are partial aggregates. The median comes from :func:`exact_medians_within`, which
    works on counts of distinct values spread by range, so a channel that owns a large share
    of all videos is never gathered in one task.
    """
    agg = videos.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.count(F.when(F.col("like_count").isNull(), 1)).alias("n_likes_hidden"))
    medians = exact_medians_within(videos, ["channel_id"], "view_count", "median_views")
    attrs = channels.select(F.col("id").alias("channel_id"), "title", "subscriber_count").dropDuplicates(["channel_id"])
    return agg.join(medians, "channel_id", "left").join(attrs, "channel_id", "left").select(
        "channel_id", "title", "subscriber_count", "n_videos", "total_views", "total_likes",
        "n_likes_hidden", F.col("median_views").cast("double").alias("median_views"))


def channel_growth(responses: DataFrame) -> DataFrame:
    """Change of each channel's public counts between its first and latest valid fetch."""
    rows = ch.flatten_channel_responses(responses).dropDuplicates()
    counts = F.struct("view_count", "subscriber_count", "video_count")
    order = F.struct("ingested_at", "seq")
    g = rows.groupBy("id").agg(
        F.countDistinct("ingested_at").alias("n_fetches"),
        F.min("ingested_at").alias("first_fetched_at"),
        F.max("ingested_at").alias("latest_fetched_at"),
        F.min_by(counts, order).alias("first"),
        F.max_by(counts, order).alias("latest"))
    return g.select(
        "id", "n_fetches", "first_fetched_at", "latest_fetched_at",
        (F.col("latest.view_count") - F.col("first.view_count")).alias("view_delta"),
        (F.col("latest.subscriber_count") - F.col("first.subscriber_count")).alias("subscriber_delta"),
        (F.col("latest.video_count") - F.col("first.video_count")).cast("bigint").alias("video_delta"))


def ingest_rejects(responses: DataFrame, video_infos: DataFrame, routed: DataFrame) -> DataFrame:
    """Every input that an ingest run rejects or repairs: source, key, fetch time and one reason per row.

    ``routed`` are the videos the run wants to write; those without a document are ``no_document``.
    """
    def reasons(source: str, rejects: DataFrame, key: str) -> DataFrame:
        return rejects.select(F.lit(source).alias("source"), F.col(key).alias("key"), "fetched_at",
                              F.explode("errors").alias("reason"))

    missing = (routed.where(F.col("video_id").isNotNull())
               .join(video_infos.select(F.col("id").alias("video_id")), "video_id", "left_anti")
               .select(F.lit("playlist_pages").alias("source"), F.col("video_id").alias("key"),
                       F.lit(None).cast("timestamp").alias("fetched_at"), F.lit("no_document").alias("reason")))
    return (reasons("channel_responses", ch.validate_channel_records(responses), "handle")
            .unionByName(reasons("video_infos", vi.validate_video_records(video_infos), "video_id"))
            .unionByName(missing).distinct())


def search_recall(requests: DataFrame, exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Per request with exact results: how many of their points the approximate search also returns."""
    found = approximate.select("request_id", "point_id", F.lit(1).alias("found"))
    counts = (exact.join(found, ["request_id", "point_id"], "left").groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("n_exact"), F.count("found").alias("n_found")))
    return (requests.select("request_id", "channel_id", "k").join(counts, "request_id")
            .withColumn("recall", F.col("n_found") / F.col("n_exact")))


def virality_score(videos: DataFrame, channels: DataFrame, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Engagement, reach and velocity of each dated video, ranked within its upload month.

    engagement = (likes + comments) / views; reach = views / channel subscribers (null when
    the channel is unknown, hidden or has none); velocity = views per day since upload.
    Each measure becomes a percent rank within the month among videos that have it, and
    the score is the mean of the available ranks.
    """
    subs = channels.select(F.col("id").alias("channel_id"),
                           F.when(~F.coalesce("hidden_subscriber_count", F.lit(False)), F.col("subscriber_count"))
                           .alias("subs")).dropDuplicates(["channel_id"])
    days = F.datediff(F.lit(as_of), F.col("upload_date"))
    base = (videos.where(F.col("upload_date").isNotNull())
            .join(subs, "channel_id", "left")
            .select("video_id", F.date_format("upload_date", "yyyy-MM").alias("upload_month"),
                    F.when(F.col("view_count") != 0,
                           (F.col("like_count") + F.col("comment_count")) / F.col("view_count")).alias("engagement"),
                    F.when(F.col("subs") > 0, F.col("view_count") / F.col("subs")).alias("reach"),
                    F.when(days > 0, F.col("view_count") / days).alias("velocity")))
    ranked = percent_ranks_within(base, ["upload_month"], {m: f"pr_{m}" for m in ["engagement", "reach", "velocity"]})
    prs = [F.col(f"pr_{m}") for m in ["engagement", "reach", "velocity"]]
    n = sum(F.when(p.isNotNull(), 1).otherwise(0) for p in prs)
    total = sum(F.coalesce(p, F.lit(0.0)) for p in prs)
    return ranked.select("video_id", "upload_month", "engagement", "reach", "velocity",
                         F.when(n > 0, total / n).alias("score"))


def video_refresh_changes(videos: DataFrame, video_infos: DataFrame) -> DataFrame:
    """Fields of each stored video that differ from its latest fetched document."""
    latest = vi.normalize_video_info(vi.latest_infos(video_infos.where(F.col("id").isNotNull())))
    new = latest.select("video_id", *[F.col(c).alias(f"n_{c}") for c in REFRESH_FIELDS])
    joined = videos.select("video_id", *REFRESH_FIELDS).join(new, "video_id")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in REFRESH_FIELDS]
    return joined.select(
        "video_id",
        F.array_sort(F.filter(F.array(*diffs), lambda x: x.isNotNull())).alias("changed"),
        (F.col("n_view_count") - F.col("view_count")).alias("view_delta"))


def frame_coverage(media: DataFrame, frame_features: DataFrame, interval: float = 3.0) -> DataFrame:
    """Per stored mp4 with a usable probe: grid frames expected, frame rows present, coverage.

    The expected count is arithmetic (``(total_frames - 1) // step + 1``), so no grid is
    materialized; frame rows are counted per video with a map-side combined aggregate.
    Frames below the expected count point at decode failures.
    """
    step = F.floor(F.col("fps") * F.lit(float(interval))).cast("bigint")
    files = (wl.mp4_media(media).where((F.col("fps") > 0) & (F.col("total_frames") > 0) & (step > 0))
             .select("video_id", ((F.col("total_frames") - 1) / step).cast("bigint").alias("__k"))
             .select("video_id", (F.col("__k") + 1).alias("expected_frames")))
    present = frame_features.groupBy("video_id").agg(F.count(F.lit(1)).alias("decoded_frames"))
    joined = files.join(present, "video_id", "left").fillna(0, ["decoded_frames"])
    return joined.select(
        "video_id", "expected_frames", "decoded_frames",
        F.greatest(F.col("expected_frames") - F.col("decoded_frames"), F.lit(0)).alias("missing_frames"),
        (F.col("decoded_frames") / F.col("expected_frames")).alias("coverage"))


def channel_media_footprint(videos: DataFrame, media: DataFrame, transcriptions: DataFrame) -> DataFrame:
    """Per channel: stored media files and bytes, and what the expiry plan would free.

    Files whose video is not stored count under a null channel.
    """
    channels = videos.select("video_id", "channel_id").dropDuplicates(["video_id"])
    plan = wl.expire_media(media, videos, transcriptions).select("video_id", "ext", F.lit(True).alias("__expire"))
    files = (media.dropDuplicates(["video_id", "ext"]).join(channels, "video_id", "left")
             .join(plan, ["video_id", "ext"], "left"))
    return files.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").alias("stored_bytes"),
        F.count(F.when(F.col("__expire"), 1)).alias("n_expirable"),
        F.coalesce(F.sum(F.when(F.col("__expire"), F.col("length"))), F.lit(0)).cast("bigint").alias("expirable_bytes"))


def channel_upload_cadence(videos: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per channel, its dated uploads, the exact median days between them and the share of recent ones.

    Uploads are first counted per channel and day, so the windows hold at most a row per day however
    many videos a channel has. ``n`` uploads on one day have ``n - 1`` gaps of 0 among them.
    """
    daily = videos.where(F.col("upload_date").isNotNull()).groupBy("channel_id", "upload_date").agg(F.count("*").alias("n"))
    recent = (F.col("upload_date") >= F.date_sub(F.lit(as_of), days)) & (F.col("upload_date") < F.lit(as_of))
    totals = daily.groupBy("channel_id").agg(
        F.sum("n").alias("n_uploads"), F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("recent"))
    gap = F.datediff("upload_date", F.lag("upload_date").over(Window.partitionBy("channel_id").orderBy("upload_date")))
    same_day = daily.select("channel_id", F.lit(0).alias("gap"), (F.col("n") - 1).alias("times"))
    between = daily.select("channel_id", gap.alias("gap"), F.lit(1).cast("long").alias("times")).where("gap is not null")
    counted = same_day.union(between).groupBy("channel_id", "gap").agg(F.sum("times").alias("times"))
    upto = F.sum("times").over(Window.partitionBy("channel_id").orderBy("gap"))
    total = F.sum("times").over(Window.partitionBy("channel_id"))
    # the median is the mean of the gaps at the two middle positions, which are one for an odd number
    middle = (counted.select("channel_id", "gap", "times", upto.alias("upto"), total.alias("total")).where("total > 0")
              .groupBy("channel_id").agg(
                  F.min(F.when(F.expr("upto >= (total + 1) div 2"), F.col("gap"))).alias("low"),
                  F.min(F.when(F.expr("upto >= total div 2 + 1"), F.col("gap"))).alias("high")))
    return totals.join(middle, "channel_id", "left").select(
        "channel_id", "n_uploads", ((F.col("low") + F.col("high")) / 2).alias("median_gap_days"),
        (F.col("recent") / F.col("n_uploads")).alias("recent_share"))
