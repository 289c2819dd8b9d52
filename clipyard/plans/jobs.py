"""Named batch jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file per table
(``video_store.parquet``, ``transcriptions.parquet`` and so on). Jobs are lazy: nothing runs
until the caller writes or collects the result, except that jobs with more than one output
(rejects, duplicate reports, whole table versions) write all of them under ``root``, by default a
fresh folder under ``spark.checkpoint.dir``, and return the main one read back. Parameters default to the values the
ingestion flows use (``as_of`` 2024-02-01 UTC, 7-day staleness, 200-word chunks, 3 s frames).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.ids import point_id as point_id_col
from clipyard.operators import transcripts as tr
from clipyard.functions.dates import parse_iso_utc, parse_upload_date
from clipyard.operators import frames as fr
from clipyard.operators import index, merge, reports, routing
from clipyard.operators import models as ml
from clipyard.operators import vectors as vx
from clipyard.operators import themes
from clipyard.operators import worklists as wl
from clipyard.sources import channels as ch
from clipyard.sources import media as md
from clipyard.sources import playlists as pl
from clipyard.sources import videos as vi
from clipyard.plans import catalog, flows
from clipyard.plans import media as mj
from clipyard.plans.split import SplitTable
from clipyard.plans.storage import run_root, write_points, write_version, write_versions
from clipyard.session import scratch_path
from clipyard.sources.tables import Tables, arrivals, table_path
from clipyard.streaming import upserts as up


# Transcripts -------------------------------------------------------------------------------

def chunk_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy 200-word chunks of the latest transcript of every video."""
    t = Tables(spark, folder)
    return tr.chunk_transcript(tr.latest_transcripts(t.transcriptions))


def pending_frame_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamped transcript chunks, with ids, of every video whose frames are still pending.

    Pending videos are joined to their latest transcript before chunking, so only the
    transcripts that matter are walked.
    """
    t = Tables(spark, folder)
    pending = t.video_store.where(F.col("frames_processed_at").isNull()).select("video_id", "channel_id")
    wanted = t.transcriptions.join(pending.select("video_id"), "video_id", "left_semi")
    docs = tr.latest_transcripts(wanted).join(pending, "video_id")
    chunks = tr.chunk_transcript(docs, extra=["channel_id"])
    return chunks.select("video_id", "channel_id", "chunk_no", "id", "text", "start_time", "end_time",
                         "segment_ids")


def explode_transcript_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Long table of the latest transcript's segments, keyed by video and list position."""
    t = Tables(spark, folder)
    return tr.explode_segments(tr.latest_transcripts(t.transcriptions))


def segment_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Word count and stripped text of every segment of every transcription row."""
    return tr.segment_text_stats(Tables(spark, folder).transcriptions)


def assemble_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk rows assembled from the long segment table, ten list positions per chunk."""
    t = Tables(spark, folder)
    long = tr.explode_segments(tr.latest_transcripts(t.transcriptions))
    return tr.assemble_chunks(long.withColumn("chunk_no", F.floor(F.col("position") / 10).cast("int")))


def segments_json(spark: SparkSession, folder: str) -> DataFrame:
    """Segment list of every transcription row serialized as JSON text."""
    return tr.segments_json(Tables(spark, folder).transcriptions)


def point_id(spark: SparkSession, folder: str) -> DataFrame:
    """Point id of every frame's ``(video_id, timestamp)``."""
    ff = Tables(spark, folder).frame_features
    return ff.select("video_id", "timestamp", point_id_col(F.col("video_id"), F.col("timestamp")).alias("id"))


# Work lists --------------------------------------------------------------------------------

def stale_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels due for a refresh at 2024-02-01 with a 7-day threshold."""
    return wl.stale_channels(Tables(spark, folder).channel_store)


def pending_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored videos with no transcript yet."""
    t = Tables(spark, folder)
    return wl.pending_transcripts(t.video_store, t.transcriptions)


def pending_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Stored videos with frames pending, flagged when a transcript exists."""
    t = Tables(spark, folder)
    return wl.pending_frames(t.video_store, t.transcriptions)


def media_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored video has its mp4 in storage."""
    t = Tables(spark, folder)
    return wl.media_exists(t.video_store, t.media_files)


def duration_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose latest fetched duration is within 120 s (missing durations pass)."""
    return wl.duration_gate(Tables(spark, folder).video_infos)


def isolate_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Reason each frame-pending video would fail its frame run, or ``ok``."""
    t = Tables(spark, folder)
    return wl.isolate_failures(t.video_store, t.media_files, t.frame_features)


def expire_media(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion plan for media whose video has frames and a transcript."""
    t = Tables(spark, folder)
    return wl.expire_media(t.media_files, t.video_store, t.transcriptions)


# Sources -----------------------------------------------------------------------------------

def scan_channel_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the handle list with its line number, repeats and blanks included."""
    return ch.scan_channel_handles(Tables(spark, folder).channel_handles)


def flatten_channel_responses(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed channel rows of every valid landed response; the others are written as ``rejects``."""
    responses = Tables(spark, folder).channel_responses
    return write_versions({"channels": ch.flatten_channel_responses(responses), "rejects": ch.channel_rejects(responses)},
                          run_root(spark, "flatten_channel_responses", root))["channels"]


def validate_channel_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed channel response that fails validation, with all reasons."""
    return ch.validate_channel_records(Tables(spark, folder).channel_responses)


def resolve_uploads_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads playlist of each listed handle, looked up among stored channels."""
    t = Tables(spark, folder)
    return ch.resolve_uploads_playlist(t.channel_handles, t.channel_store)


def explode_playlist_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed item of each playlist's latest fetch."""
    return pl.explode_playlist_items(Tables(spark, folder).playlist_pages)


def limit_playlist_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whole pages of each playlist's latest fetch until at least 5 items are held."""
    return pl.limit_playlist_pages(Tables(spark, folder).playlist_pages, 5)


def latest_channel_videos(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 entries of each uploads listing, then only listed videos that have media."""
    t = Tables(spark, folder)
    items = pl.first_listed_items(t.playlist_pages, 20).where(F.col("video_id").isNotNull())
    files = md.preferred_media(t.media_files).select("video_id", "uri")
    return items.join(files, "video_id").select("playlist_id", "position", "video_id", "uri")


def normalize_video_info(spark: SparkSession, folder: str) -> DataFrame:
    """Video rows of every landed video-info document, with the ingest fallbacks."""
    return vi.normalize_video_info(Tables(spark, folder).video_infos).drop("fetched_at")


def validate_video_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every video-info document with fields that normalization has to default."""
    return vi.validate_video_records(Tables(spark, folder).video_infos)


def select_media_format(spark: SparkSession, folder: str) -> DataFrame:
    """Download format of each video's latest fetch by the three-tier preference."""
    return vi.select_media_format(Tables(spark, folder).video_infos)


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival kept per video id in a batch of documents, and how many rows lose."""
    return vi.dedup_first_wins(Tables(spark, folder).video_infos)


def _utc_midnight(day):
    """Midnight UTC of a date, whatever the session time zone."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def parse_source_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Upload dates and channel publish times parsed from their source text."""
    t = Tables(spark, folder)
    uploads = t.video_infos.select(
        F.lit("upload_date").alias("kind"), F.col("id").alias("ref"), F.col("fetched_at").alias("seen_at"),
        F.col("upload_date").alias("raw"), _utc_midnight(parse_upload_date(F.col("upload_date"))).alias("parsed"))
    published = (t.channel_responses.where(F.size("items") > 0)
                 .select(F.lit("published_at").alias("kind"), F.col("handle").alias("ref"),
                         F.col("fetched_at").alias("seen_at"),
                         F.try_element_at("items", F.lit(1))["snippet"]["publishedAt"].alias("raw"))
                 .withColumn("parsed", parse_iso_utc(F.col("raw"))))
    return uploads.unionByName(published)


def scan_media(spark: SparkSession, folder: str) -> DataFrame:
    """The media manifest keyed by video and extension, with storage kind and empty flag."""
    return md.scan_media(Tables(spark, folder).media_files)


def media_locators(spark: SparkSession, folder: str) -> DataFrame:
    """Watch URL, local path and object-store URI of each stored video."""
    return md.media_locators(Tables(spark, folder).video_store)


# Routing -----------------------------------------------------------------------------------

def previously_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each listed URL already belongs to a stored video with frames and a transcript."""
    t = Tables(spark, folder)
    urls = pl.explode_playlist_items(t.playlist_pages).select("url")
    return wl.previously_processed(urls, t.video_store, t.transcriptions)


def route_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion action of each of the 5 newest listed videos of each stale channel."""
    t = Tables(spark, folder)
    return routing.route_ingestion(t.channel_store, t.playlist_pages, t.video_infos, t.video_store,
                                   t.transcriptions, t.media_files)


# Keyed writes ------------------------------------------------------------------------------

def upsert_channels(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Channel table after upserting every valid landed response (latest fetch wins), with losing ``duplicates``."""
    t = Tables(spark, folder)
    batch = ch.flatten_channel_responses(t.channel_responses)
    return write_versions({"channels": merge.upsert_channels(t.channel_store, batch),
                           "duplicates": merge.batch_duplicates(batch, "id", merge.channel_batch_order())},
                          run_root(spark, "upsert_channels", root))["channels"]


def video_batch(t: Tables) -> DataFrame:
    """Normalized documents whose storage URI is the stored mp4, else the stored URI, else ''."""
    files = wl.mp4_media(t.media_files).select("video_id", F.col("uri").alias("__file_uri"))
    stored = t.video_store.select("video_id", F.col("storage_uri").alias("__stored_uri"))
    docs = vi.normalize_video_info(t.video_infos.where(F.col("id").isNotNull()))
    return (docs.join(files, "video_id", "left").join(stored, "video_id", "left")
            .withColumn("storage_uri", F.coalesce("__file_uri", "__stored_uri", F.lit("")))
            .drop("__file_uri", "__stored_uri"))


def upsert_videos(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Video table after upserting every landed document (latest fetch wins), with losing ``duplicates``."""
    t = Tables(spark, folder)
    keys = t.video_infos.where(F.col("id").isNotNull()).select(F.col("id").alias("video_id"))
    return write_versions({"videos": merge.upsert_videos(t.video_store, video_batch(t)),
                           "duplicates": merge.batch_duplicates(keys, "video_id", merge.video_batch_order())},
                          run_root(spark, "upsert_videos", root))["videos"]


def upsert_videos_in_parts(spark: SparkSession, folder: str, root: str | None = None, parts: int = 64) -> DataFrame:
    """Like :func:`upsert_videos`, on a table split by video id of which only the parts with landed videos are written anew.

    With a ``root`` the split table lasts: it starts as the stored videos and later runs go on from there.
    """
    t = Tables(spark, folder)
    table = SplitTable(root or scratch_path(spark, "split_videos"), merge.schemas.VIDEOS, "video_id", parts)
    table.update(t.video_store, lambda _, stored: stored, version=1)
    landed = write_version(video_batch(t), scratch_path(spark, "landed_videos"))
    return table.update(landed, merge.upsert_videos)


def ingest_video_documents(t: Tables, lines: DataFrame, root: str | None = None) -> DataFrame:
    """The video table of ``t`` brought up to date from JSON text in ``value``; broken documents are kept as ``broken``."""
    documents, broken = vi.read_video_documents(lines)
    landed = Tables(t.spark, t.folder, {**t.tables, "video_infos": documents})
    return write_versions({"videos": merge.upsert_videos(t.video_store, video_batch(landed)), "broken": broken},
                          run_root(t.spark, "ingest_video_documents", root))["videos"]


def insert_transcripts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Transcript rows inserted into an empty table: first result per stored video; the others are ``rejects``."""
    t = Tables(spark, folder)
    empty = spark.createDataFrame([], merge.schemas.TRANSCRIPTS)
    inserted, rejects = merge.insert_transcripts(empty, t.transcriptions, t.video_store)
    return write_versions({"transcripts": inserted, "rejects": rejects},
                          run_root(spark, "insert_transcripts", root))["transcripts"]


def mark_channels_processed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Processing markers after every stale channel is stamped at 2024-02-01 in a new version of the channel table."""
    t = Tables(spark, folder)
    marked = merge.mark_channels_processed(t.channel_store, wl.stale_channels(t.channel_store), wl.AS_OF)
    return write_version(marked, f"{run_root(spark, 'mark_channels_processed', root)}/channels").select(
        "id", "videos_last_processed")


def mark_frames_processed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Frame markers after a frame run at 2024-02-01, which stores the points of a video before it marks it."""
    return flows.extract_frames_run(Tables(spark, folder), root).tables["videos"].select("video_id", "frames_processed_at")


def requeue_lost_frames(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Videos marked as processed whose frame points are missing; they are pending again in a new ``videos`` table."""
    t = Tables(spark, folder)
    points = vx.valid_frames(t.frame_features)
    base = run_root(spark, "requeue_lost_frames", root)
    lost = write_version(wl.lost_frames(t.video_store, points, t.media_files), f"{base}/lost")
    write_version(merge.mark_frames_processed(t.video_store, lost, None), f"{base}/videos")
    return lost


def upsert_frame_points(spark: SparkSession, folder: str) -> DataFrame:
    """The frame collection after upserting a unit-vector point for every valid frame row."""
    t = Tables(spark, folder)
    points, _ = merge.frame_points(t.frame_features, t.video_store)
    return (merge.upsert_points(None, points, "id", [F.col("frame_index").desc()])
            .select(*merge.schemas.FRAME_POINTS.fieldNames()))


def embedded_chunks(t: Tables, spec: ml.ModelSpec = ml.TEXT_STAND_IN) -> tuple[DataFrame, DataFrame]:
    """Chunks of every latest transcript with a model vector; and videos whose output failed."""
    chunks = tr.chunk_transcript(tr.latest_transcripts(t.transcriptions))
    scored = ml.apply_model(chunks, "text", spec, "vector")
    return ml.reject_groups(scored, "video_id")


def upsert_chunk_points(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk collection after upserting a point per chunk (text, times, model vector)."""
    good, _ = embedded_chunks(Tables(spark, folder))
    return (merge.upsert_points(None, good, "id", [F.col("chunk_no").desc()])
            .select(*merge.schemas.CHUNK_POINTS.fieldNames()))


# Vectors and models ------------------------------------------------------------------------

def l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Unit vector of every frame feature row (null for a zero vector)."""
    return vx.normalized_frames(Tables(spark, folder).frame_features)


def quantize_int8(spark: SparkSession, folder: str) -> DataFrame:
    """Int8 codes of unit frame vectors between the exact 0.5% and 99.5% component quantiles."""
    return vx.quantize_int8(Tables(spark, folder).frame_features)


def quantize_int8_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Int8 codes of unit frame vectors with the bounding quantiles from a one-pass sketch."""
    return vx.quantize_int8(Tables(spark, folder).frame_features, approximate=True)


def vector_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Settings of the two vector collections and how many offered frame vectors are refused."""
    return vx.vector_collections(None, Tables(spark, folder).frame_features)


def similarity_search(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cosine top-k frame points of every frame search request."""
    t = Tables(spark, folder)
    return vx.similarity_search(t.search_requests, t.frame_features, t.video_store)


def similarity_search_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate cosine top-k frame points of every frame search request (IVF index)."""
    t = Tables(spark, folder)
    return vx.similarity_search(t.search_requests, t.frame_features, t.video_store, approximate=True)


def frame_index_update(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Frame search requests answered from a saved index, built on the processed videos and then given all others' frames."""
    t = Tables(spark, folder)
    path = f"{run_root(spark, 'frame_index_update', root)}/index"
    points = vx.frame_points_for_search(t.frame_features, t.video_store)
    processed = t.video_store.where(F.col("frames_processed_at").isNotNull()).select("video_id")
    index.build_index(vx.frame_candidates(points.join(processed, "video_id", "left_semi")), path)
    index.add_points(vx.frame_candidates(points.join(processed, "video_id", "left_anti")), path)
    return vx.frame_matches(index.search_index(vx.frame_queries(t.search_requests), path))


def creator_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose footage matches each frame search request best, with the virality of their best match."""
    t = Tables(spark, folder)
    return vx.creator_shortlist(t.search_requests, t.frame_features, t.video_store, t.channel_store, virality_score(spark, folder))


def similarity_search_filtered_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the exact top k that the approximate search finds, for every frame search request."""
    return reports.search_recall(Tables(spark, folder).search_requests, similarity_search(spark, folder),
                                 similarity_search_approx(spark, folder))


def video_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Visual theme, one of 20, of every video with frames."""
    return themes.video_themes(Tables(spark, folder).frame_features, 20)


def frame_spoken_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every sampled frame with the transcript chunk spoken at that moment."""
    return tr.spoken_context(Tables(spark, folder).frame_features, chunk_transcript(spark, folder))


def related_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 most similar other videos of each video, by mean unit frame vector."""
    return vx.related_videos(Tables(spark, folder).frame_features, 5)


def embed_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Unit model vectors of every frame, from a stand-in image model run in batches of 32."""
    ff = Tables(spark, folder).frame_features
    scored = ml.apply_model(ff.select("video_id", "frame_index", "timestamp", "features"), "features",
                            ml.FRAME_STAND_IN, "vector", batch_size=32, normalize=True)
    # a zero vector is a frame without direction, any other error rejects its video
    good, _ = ml.reject_groups(scored.withColumn("error", F.nullif("error", F.lit("zero_vector"))), "video_id")
    return good.select("video_id", "frame_index", "timestamp", "vector")


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Model vector (384 values, stand-in text model) of every transcript chunk."""
    good, _ = embedded_chunks(Tables(spark, folder))
    return good.select("video_id", "chunk_no", "id", "vector")


def chunk_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Top-k transcript chunks of every text search request, under the stand-in text model."""
    t = Tables(spark, folder)
    return vx.chunk_text_search(t.search_requests, embedded_chunks(t)[0], t.video_store, ml.TEXT_STAND_IN)


# Reports -----------------------------------------------------------------------------------

def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts a run reports: pending transcripts and frames, stored videos, frame rows and videos."""
    t = Tables(spark, folder)
    return reports.run_counts(t.video_store, t.transcriptions, t.frame_features)


def pending_work_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel counts of stored videos still waiting for transcripts and for frames."""
    t = Tables(spark, folder)
    return reports.pending_work_summary(t.video_store, t.transcriptions)


def listed_handle_status(spark: SparkSession, folder: str) -> DataFrame:
    """How far each line of the handle list got in the ingest."""
    t = Tables(spark, folder)
    return reports.listed_handle_status(t.channel_handles, t.channel_responses, t.video_store, t.transcriptions)


def reconcile_media_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Disagreements between stored video rows and the media manifest."""
    t = Tables(spark, folder)
    return reports.reconcile_media_manifest(t.video_store, t.media_files)


def rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected channel responses and video documents per source and reason."""
    t = Tables(spark, folder)
    return reports.rejects_summary(t.channel_responses, t.video_infos)


def ingest_run_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every input an ingest run at 2024-02-01 rejects or repairs, with source, key and reason."""
    t = Tables(spark, folder)
    channels = merge.upsert_channels(t.channel_store, ch.flatten_channel_responses(t.channel_responses))
    routed = routing.stale_candidates(channels, t.playlist_pages, wl.AS_OF, wl.STALE_AFTER_DAYS, 5)
    return reports.ingest_rejects(t.channel_responses, t.video_infos, routed)


def channel_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel engagement totals and median views of stored videos, with channel attributes."""
    t = Tables(spark, folder)
    return reports.channel_engagement_summary(t.video_store, t.channel_store)


def channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each channel's public counts between its first and latest valid fetch."""
    return reports.channel_growth(Tables(spark, folder).channel_responses)


def channel_upload_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the median days between stored uploads and the share of the last 30 days before 2024-02-01."""
    return reports.channel_upload_cadence(Tables(spark, folder).video_store, dt.date(2024, 2, 1))


def virality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement, reach and velocity percent ranks of stored videos within their upload month."""
    t = Tables(spark, folder)
    return reports.virality_score(t.video_store, t.channel_store)


def frame_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grid frames versus frame rows present for every usable stored mp4."""
    t = Tables(spark, folder)
    return reports.frame_coverage(t.media_files, t.frame_features)


def channel_media_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Stored media files and bytes per channel, and the share an expiry run would free."""
    t = Tables(spark, folder)
    return reports.channel_media_footprint(t.video_store, t.media_files, t.transcriptions)


def video_refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of stored videos that differ from their latest fetched document."""
    t = Tables(spark, folder)
    return reports.video_refresh_changes(t.video_store, t.video_infos)


# Catalog and flows -------------------------------------------------------------------------

def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the channel, video and transcript tables (creating the missing transcript table)."""
    root = scratch_path(spark, "catalog")
    locations = {"channels": table_path(folder, "channel_store"),
                 "video_metadata": table_path(folder, "video_store"),
                 "transcripts": f"{root}/transcripts"}
    database = "clipyard_" + root.rstrip("/").rsplit("-", 1)[-1]
    return catalog.catalog_tables(spark, locations, database, f"{root}/warehouse")


def download_videos_run(spark: SparkSession, folder: str) -> DataFrame:
    """The video table after a whole ingest run at 2024-02-01 (7 days, 5 videos, 120 s)."""
    return flows.download_videos_run(Tables(spark, folder)).tables["videos"]


def extract_transcripts_run(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk points written by a whole transcript run over an empty transcript table."""
    return flows.extract_transcripts_run(Tables(spark, folder)).tables["transcript_chunks"]


def extract_frames_run(spark: SparkSession, folder: str) -> DataFrame:
    """Frame points written by a whole frame run over the stored video table."""
    return flows.extract_frames_run(Tables(spark, folder)).tables["video_frames"]


def backfill_until_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Videos still pending after repeating the frame run to its fixed point, with reasons."""
    return flows.backfill_until_complete(Tables(spark, folder))


def transcribe_media(spark: SparkSession, folder: str) -> DataFrame:
    """Speech-to-text output of each video without a transcript that has stored media.

    The landed ``transcriptions`` stand in for the speech model; see
    :func:`clipyard.plans.media.transcribe_with_model` for the model job.
    """
    t = Tables(spark, folder)
    return mj.transcribe_media(t.video_store, t.media_files, t.transcriptions)


def sample_frame_grid(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Frame indices every 3 s below each mp4's frame count, with timestamps; unusable files are ``rejects``."""
    grid, rejected = fr.sample_frame_grid(Tables(spark, folder).media_files)
    return write_versions({"grid": grid, "rejects": rejected}, run_root(spark, "sample_frame_grid", root))["grid"]


def store_media(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Storage URI of every staged file: stored by this job, or already in the manifest; ``error`` where it failed."""
    t = Tables(spark, folder)
    base = run_root(spark, "store_media", root)
    new = write_version(mj.store_media(t.staged_downloads, t.media_files, base, t.media_bytes), f"{base}/manifest")
    columns = ["video_id", "ext", "uri", "length", "fps", "total_frames"]
    known = t.media_files.join(t.staged_downloads.select("video_id", "ext"), ["video_id", "ext"], "left_semi")
    return (new.select(*columns, (F.col("error").isNull()).alias("stored_now"), "error")
            .unionByName(known.select(*columns, F.lit(False).alias("stored_now"), F.lit(None).cast("string").alias("error"))))


def extract_frames(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """RGB frames, every 3 s, of the stored mp4 of each stored video; files that fail are ``undecoded`` or ``rejects``."""
    t = Tables(spark, folder)
    base = run_root(spark, "extract_frames", root)
    frames, rejected = mj.extract_frames(t.media_files, t.video_store, contents=t.media_bytes)
    decoded = write_version(frames, f"{base}/decoded")
    write_versions({"undecoded": decoded.where(F.col("error").isNotNull()).select("video_id", "error"),
                    "rejects": rejected}, base)
    return decoded.where(F.col("error").isNull()).drop("error")


def reindex_media_frames(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The frame collection built anew from the stored media of all videos, with the colour-histogram model."""
    t = Tables(spark, folder)
    return flows.reindex_frames_run(t, ml.COLOUR_STAND_IN, root, contents=t.media_bytes).tables["video_frames"]


def daily_cycle_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Where every video stands after two cycles of ingest, transcripts and frames at 2024-02-01, with expiry."""
    t = Tables(spark, folder)
    base = run_root(spark, "daily_cycle_run", root)
    marked = t.video_store.where(F.col("frames_processed_at").isNotNull())
    points, _ = merge.frame_points(t.frame_features.join(marked, "video_id", "left_semi"), t.video_store)
    frames, _ = write_points(None, points, [F.col("frame_index").desc()], f"{base}/video_frames", merge.schemas.FRAME_POINTS)
    state = {"channels": t.channel_store, "videos": t.video_store, "media": t.media_files, "video_frames": frames,
             "transcripts": spark.createDataFrame([], merge.schemas.TRANSCRIPTS),
             "transcript_chunks": spark.createDataFrame([], merge.schemas.CHUNK_POINTS)}
    for cycle in ("first", "second"):
        state = flows.daily_cycle_run(t, state, f"{base}/{cycle}", f"{base}/media")
    return flows.processing_status(state)


# Streams -----------------------------------------------------------------------------------

def video_infos_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The video table kept current by streaming the landed documents; equals :func:`upsert_videos`."""
    t, root = Tables(spark, folder), scratch_path(spark, "video_infos_stream")
    up.video_infos_stream(arrivals(folder, "video_infos"), root, t.media_files, t.video_store).run(spark)
    return up.current_videos(spark, root, t.video_store)


def channel_responses_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The channel table kept current by streaming the landed responses; equals :func:`upsert_channels`."""
    t, root = Tables(spark, folder), scratch_path(spark, "channel_responses_stream")
    up.channel_responses_stream(arrivals(folder, "channel_responses"), root).run(spark)
    return up.current_channels(spark, root, t.channel_store)


def transcriptions_stream_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript table filled by streaming the landed results; equals :func:`insert_transcripts`."""
    t, root = Tables(spark, folder), scratch_path(spark, "transcriptions_stream")
    up.transcriptions_stream(arrivals(folder, "transcriptions"), root, t.video_store).run(spark)
    return up.current_transcripts(spark, root)


def frame_features_stream_points(spark: SparkSession, folder: str) -> DataFrame:
    """Frame points from streamed model outputs; equals :func:`upsert_frame_points`."""
    t, root = Tables(spark, folder), scratch_path(spark, "frame_features_stream")
    up.frame_features_stream(arrivals(folder, "frame_features"), root, t.video_store).run(spark)
    return up.current_frame_points(spark, root)
