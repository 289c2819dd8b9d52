"""The three batch flows, each a sequence of DataFrame steps with writes at the edges.

* :func:`download_videos_run`: handle list and landed responses to the channel table; stale
  channels to their newest listed videos; routing; video rows written; channels marked.
* :func:`extract_transcripts_run`: videos without a transcript to transcripts, 200-word
  chunks and chunk points; points are written before the transcript row.
* :func:`extract_frames_run`: videos with frames pending to unit-vector frame points, the
  frame marker, and optionally a media expiry plan; points are written before the marker.

Each flow reads its tables through :class:`~clipyard.sources.tables.Tables` and writes every table it changes as a new version
under the run root. Each selects only unfinished work, so a rerun after a stop completes
what is left and a rerun after success changes nothing. Every flow body also works inside
``foreachBatch`` of a Structured Streaming query over a landing folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard import schemas
from clipyard.operators import merge, routing
from clipyard.operators import models as ml
from clipyard.operators import transcripts as tr
from clipyard.operators import worklists as wl
from clipyard.operators.common import exists_flag
from clipyard.plans.media import apply_expiry, delete_below, embed_media, store_media, transcribe_with_model
from clipyard.plans.storage import (run_root, write_keyed_version, write_observed, write_points, write_version,
                                    write_versions)
from clipyard.sources import avi
from clipyard.sources import channels as ch
from clipyard.sources import videos as vi
from clipyard.sources.tables import Tables


@dataclass
class FlowResult:
    """Tables a flow wrote (read back from their new locations) and its side outputs."""

    root: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def _routed_video_batch(routes: DataFrame, video_infos: DataFrame, media: DataFrame,
                        videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Video rows to write for routed videos, and the routed videos that have no document."""
    todo = routes.where(F.col("action") != "skip_too_long").select("video_id").dropDuplicates()
    infos = vi.latest_infos(video_infos.where(F.col("id").isNotNull()).join(
        todo.withColumnRenamed("video_id", "id"), "id", "left_semi"))
    docs = vi.normalize_video_info(infos)
    files = wl.mp4_media(media).select("video_id", F.col("uri").alias("__file_uri"))
    stored = videos.select("video_id", F.col("storage_uri").alias("__stored_uri"))
    batch = (docs.join(files, "video_id", "left").join(stored, "video_id", "left")
             .withColumn("storage_uri", F.coalesce("__file_uri", "__stored_uri", F.lit("")))
             .drop("__file_uri", "__stored_uri"))
    missing = todo.join(docs.select("video_id"), "video_id", "left_anti").withColumn(
        "reason", F.lit("no_info_document"))
    return batch, missing


def download_videos_run(t: Tables, root: str | None = None, as_of: dt.datetime = wl.AS_OF,
                        days: int = wl.STALE_AFTER_DAYS, per_channel: int = 5,
                        limit: float | None = wl.DURATION_LIMIT_SECONDS, fetch_media=None,
                        keyed_buckets: int | None = None) -> FlowResult:
    """Run the ingest flow over the tables of ``t``.

    ``fetch_media`` is an optional callable ``(routes DataFrame) -> manifest rows`` that
    downloads and stores media for ``fetch_media`` videos (see :mod:`clipyard.plans.media`);
    its manifest rows are appended to the media manifest, which is returned as ``media`` for the
    next run. With ``keyed_buckets`` the new
    video and channel tables are also saved bucketed by key (see :mod:`clipyard.plans.keyed`),
    so the next run's upserts read them without a shuffle.
    """
    spark = t.spark
    out = FlowResult(run_root(spark, "download_videos_run", root,
                              [t.channel_responses, t.channel_store, t.playlist_pages, t.video_infos, t.video_store,
                               t.transcriptions, t.media_files],
                              as_of=as_of, days=days, per_channel=per_channel, limit=limit))
    responses = t.channel_responses
    flat = ch.flatten_channel_responses(responses)
    out.rejects.update(write_versions({
        "channel_responses": ch.channel_rejects(responses),
        "handles_without_response": t.channel_handles.join(responses.select("seq"), "seq", "left_anti"),
        "video_infos": vi.video_rejects(t.video_infos),
        "channel_duplicates": merge.batch_duplicates(flat, "id", merge.channel_batch_order()),
        "video_duplicates": merge.batch_duplicates(t.video_infos.withColumnRenamed("id", "video_id"), "video_id",
                                                   merge.video_batch_order()),
        "video_document_defects": vi.validate_video_records(t.video_infos),
    }, f"{out.root}/rejects"))
    channels = write_version(merge.upsert_channels(t.channel_store, flat), f"{out.root}/channels_upserted",
                             schemas.CHANNELS)
    routes = routing.route_ingestion(channels, t.playlist_pages, t.video_infos, t.video_store,
                                     t.transcriptions, t.media_files, as_of, days, per_channel, limit)
    routes = write_version(routes, f"{out.root}/routes")
    media = t.media_files
    if fetch_media is not None:
        fetched = write_version(fetch_media(routes.where(F.col("action") == "fetch_media")),
                                f"{out.root}/media_appended")
        if "error" in fetched.columns:  # a failed download is no stored file, so the next run fetches it again
            out.rejects["failed_media"] = fetched.where(F.col("error").isNotNull())
            fetched = fetched.where(F.col("error").isNull()).drop("error")
        media = media.unionByName(fetched, allowMissingColumns=True)
    batch, missing = _routed_video_batch(routes, t.video_infos, media, t.video_store)
    out.rejects["routed_without_document"] = write_version(missing, f"{out.root}/rejects/routed_without_document")
    videos, metrics = write_observed(merge.upsert_videos(t.video_store, batch), f"{out.root}/videos", schemas.VIDEOS)
    out.counts["video_rows"] = metrics["rows"]
    stale = wl.stale_channels(channels, as_of, days)
    marked, metrics = write_observed(
        merge.mark_channels_processed(channels, stale, as_of), f"{out.root}/channels", schemas.CHANNELS,
        marked=F.count(F.when(F.col("videos_last_processed") == F.lit(as_of).cast("timestamp"), 1)))
    out.counts.update(channel_rows=metrics["rows"], channels_marked=metrics["marked"])
    if keyed_buckets:
        videos = write_keyed_version(videos, f"{out.root}/videos_keyed", "video_id", keyed_buckets, schemas.VIDEOS)
        marked = write_keyed_version(marked, f"{out.root}/channels_keyed", "id", keyed_buckets, schemas.CHANNELS)
    out.tables.update(channels=marked, videos=videos, routes=routes, media=media)
    return out


def extract_transcripts_run(t: Tables, root: str | None = None, existing: DataFrame | None = None,
                            results: DataFrame | None = None, text_model: ml.ModelSpec = ml.TEXT_STAND_IN,
                            budget: int = tr.CHUNK_BUDGET_WORDS, speech_model=None,
                            speech_model_name: str = "speech", as_of: dt.datetime = wl.AS_OF,
                            collection: DataFrame | None = None) -> FlowResult:
    """Run the transcript flow.

    ``existing`` is the stored transcript table and ``collection`` the stored chunk points (empty
    when omitted); both are returned with this run's rows, for the next run. With ``speech_model``
    (a factory returning ``model(uri) -> dict``, loaded once per worker) every pending video
    with media is transcribed inside the tasks; its output is checkpointed so the model runs
    once, and a video whose transcription fails is skipped and stays pending. Otherwise
    ``results`` (or the landed ``transcriptions`` table) stand in for the model's output.
    """
    spark = t.spark
    out = FlowResult(run_root(spark, "extract_transcripts_run", root,
                              [df for df in (t.video_store, t.media_files, existing, results, collection) if df is not None],
                              budget=budget, as_of=as_of, text_model=text_model.name))
    existing = existing if existing is not None else spark.createDataFrame([], schemas.TRANSCRIPTS)
    pending = wl.pending_transcripts(t.video_store, existing).select("video_id")
    with_media = pending.join(wl.mp4_media(t.media_files).select("video_id", "uri"), "video_id")
    if speech_model is not None:
        spoken = write_version(transcribe_with_model(with_media, speech_model, speech_model_name),
                               f"{out.root}/speech_output")
        out.rejects["speech_failures"] = spoken.where(F.col("error").isNotNull()).select("video_id", "uri", "error")
        landed = (spoken.where(F.col("error").isNull())
                  .select("video_id", "model_name", "language", "text", "segments",
                          F.lit(as_of).cast("timestamp").alias("transcribed_at")))
    else:
        landed = results if results is not None else t.transcriptions
    outputs = tr.latest_transcripts(landed.join(with_media.select("video_id"), "video_id", "left_semi"))
    chunks = tr.chunk_transcript(outputs, budget)
    scored = ml.apply_model(chunks, "text", text_model, "vector")
    good, failed = ml.reject_groups(scored, "video_id")
    points, out.counts["chunk_points"] = write_points(collection, good, [F.col("chunk_no").desc()],
                                                      f"{out.root}/transcript_chunks", schemas.CHUNK_POINTS)
    done = outputs.join(failed.select("video_id"), "video_id", "left_anti")
    inserted, rejects = merge.insert_transcripts(existing, done, t.video_store)
    out.tables["transcripts_appended"] = write_version(inserted, f"{out.root}/transcripts_appended", schemas.TRANSCRIPTS)
    out.tables["transcripts"] = existing.unionByName(out.tables["transcripts_appended"])
    out.rejects.update(write_versions({"transcripts": rejects, "failed_videos": failed}, f"{out.root}/rejects"))
    out.tables["transcript_chunks"] = points
    return out


def extract_frames_run(t: Tables, root: str | None = None, videos: DataFrame | None = None,
                       as_of: dt.datetime = wl.AS_OF, expire: bool = False, collection: DataFrame | None = None,
                       delete: Callable[[str], None] | None = None, image_model: ml.ModelSpec | None = None,
                       decoder: Callable = avi.read_frames, contents: DataFrame | None = None) -> FlowResult:
    """Run the frame flow; ``videos`` overrides the stored video table (for repeated runs).

    ``collection`` holds the stored frame points (empty when omitted); it is returned with this
    run's points, for the next run. With ``expire`` the media of finished videos are planned for
    deletion, and with a ``delete(uri)`` callable also deleted and taken out of the manifest.

    With ``image_model`` the stored media of pending videos are decoded and embedded in one stage (see
    :func:`clipyard.plans.media.embed_media`), from their URIs or from ``contents``, a table of ``path, content``.
    Otherwise the ``frame_features`` table stands in for the output of decoder and model.
    """
    spark = t.spark
    videos = videos if videos is not None else t.video_store
    source = t.frame_features if image_model is None else contents
    out = FlowResult(run_root(spark, "extract_frames_run", root,
                              [df for df in (videos, t.media_files, source, collection) if df is not None],
                              as_of=as_of, expire=expire, **({"image_model": image_model.name} if image_model else {})))
    if image_model is None:
        features = t.frame_features
        reasons = wl.isolate_failures(videos, t.media_files, features)
    else:
        pending = videos.where(F.col("frames_processed_at").isNull())
        embedded, unusable = embed_media(t.media_files, pending, image_model, decoder, contents=contents)
        embedded = write_version(embedded, f"{out.root}/frame_features")
        features = embedded.where(F.col("error").isNull()).drop("error")
        reasons = wl.embedding_failures(videos, embedded, unusable)
    reasons = write_version(reasons, f"{out.root}/frame_status")
    ok = reasons.where(F.col("reason") == "ok").select("video_id")
    frames = features.join(ok, "video_id", "left_semi")
    points, _ = merge.frame_points(frames, videos)
    out.tables["video_frames"], out.counts["frame_points"] = write_points(
        collection, points, [F.col("frame_index").desc()], f"{out.root}/video_frames", schemas.FRAME_POINTS)
    marked = write_version(merge.mark_frames_processed(videos, ok, as_of), f"{out.root}/videos", schemas.VIDEOS)
    out.tables["videos"] = marked
    out.rejects["failed_videos"] = reasons.where(F.col("reason") != "ok")
    out.counts["marked"] = ok.count()
    out.tables["media"] = t.media_files
    if expire:
        plan = write_version(wl.expire_media(t.media_files, marked, t.transcriptions), f"{out.root}/expiry_plan")
        left, outcome = apply_expiry(plan, t.media_files, delete)
        out.tables.update(expiry_plan=plan, expiry_outcome=outcome,
                          media=write_version(left, f"{out.root}/media", schemas.MEDIA_FILES))
    return out


def reindex_frames_run(t: Tables, image_model: ml.ModelSpec, root: str | None = None, as_of: dt.datetime = wl.AS_OF,
                       decoder: Callable = avi.read_frames, contents: DataFrame | None = None) -> FlowResult:
    """Build the frame collection anew from all stored media, as after a change of image model.

    The new collection holds this model's points only, so it replaces the old one as a whole once the run has
    finished. Videos without points, whose old ones are gone, count as pending again.
    """
    videos = t.video_store.withColumn("frames_processed_at", F.lit(None).cast("timestamp"))
    return extract_frames_run(t, root, videos, as_of, image_model=image_model, decoder=decoder, contents=contents)


def daily_cycle_run(t: Tables, stored: dict[str, DataFrame], root: str, store: str,
                    as_of: dt.datetime = wl.AS_OF) -> dict[str, DataFrame]:
    """Run ingest, transcripts and frames one after another, with expiry, and return the state for the next cycle.

    ``stored`` holds the state: ``channels``, ``videos``, ``media``, ``transcripts``,
    ``transcript_chunks`` and ``video_frames``. ``t`` supplies what has landed since, including
    the staged downloads, which are stored below ``store``. A stopped cycle that is started
    again with the same ``root`` goes on where it stopped.
    """
    def tables(state: dict[str, DataFrame], **more: DataFrame) -> Tables:
        return Tables(t.spark, t.folder, {**t.tables, "channel_store": state["channels"], "video_store": state["videos"],
                                          "media_files": state["media"], **more})

    def fetch(routes: DataFrame) -> DataFrame:
        staged = t.staged_downloads.join(routes.select("video_id"), "video_id", "left_semi")
        return store_media(staged, stored["media"], store, t.media_bytes)

    now = tables(stored, transcriptions=stored["transcripts"])
    ingest = download_videos_run(now, f"{root}/ingest", as_of, fetch_media=fetch).tables
    state = {**stored, **{k: ingest[k] for k in ("channels", "videos", "media")}}
    speech = extract_transcripts_run(tables(state), f"{root}/transcripts", state["transcripts"], as_of=as_of,
                                     collection=state["transcript_chunks"]).tables
    state.update({k: speech[k] for k in ("transcripts", "transcript_chunks")})
    frames = extract_frames_run(tables(state, transcriptions=state["transcripts"]), f"{root}/frames", as_of=as_of,
                                expire=True, collection=state["video_frames"], delete=delete_below(store)).tables
    return {**state, **{k: frames[k] for k in ("videos", "video_frames", "media")}}


def processing_status(state: dict[str, DataFrame]) -> DataFrame:
    """Where each stored video stands: its marker, transcript, points in each collection and files in the manifest."""
    def counted(name: str, out: str) -> DataFrame:
        return state[name].groupBy("video_id").agg(F.count(F.lit(1)).alias(out))

    videos = state["videos"].select("video_id", "frames_processed_at")
    videos = exists_flag(videos, state["transcripts"], "video_id", "has_transcript")
    counts = {"transcript_chunks": "n_chunk_points", "video_frames": "n_frame_points", "media": "n_media_files"}
    for name, out in counts.items():
        videos = videos.join(counted(name, out), "video_id", "left")
    return videos.fillna(0, list(counts.values()))


def backfill_until_complete(t: Tables, root: str | None = None, as_of: dt.datetime = wl.AS_OF) -> DataFrame:
    """Repeat the frame flow, each run reading the video table the previous one wrote, until
    a run marks nothing. Returns what stays pending, with its reason and the number of runs.

    Every run before the last marks at least one video, so the loop ends."""
    spark = t.spark
    base = run_root(spark, "backfill_until_complete", root)
    videos = t.video_store
    n_runs = 0
    while True:
        result = extract_frames_run(t, f"{base}/run-{n_runs}", videos, as_of)
        n_runs += 1
        videos = result.tables["videos"]
        if result.counts["marked"] == 0:
            break
    return result.rejects["failed_videos"].select("video_id", "reason", F.lit(n_runs).cast("int").alias("n_runs"))
