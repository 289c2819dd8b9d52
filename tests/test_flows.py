"""Whole flows: reruns change nothing, failures stay pending, writes never touch inputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clipyard.plans import flows, jobs
from clipyard.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_download_run_is_repeatable_and_marks_stale_channels(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="flow-test-")
    first = flows.download_videos_run(t, f"{root}/a")
    again = flows.download_videos_run(t, f"{root}/a")
    assert _same(first.tables["videos"], again.tables["videos"])
    marked = first.tables["channels"]
    stale_ids = [r.channel_id for r in first.tables["routes"].select("channel_id").distinct().collect()]
    stamped = marked.where(F.col("id").isin(stale_ids)).select("videos_last_processed").distinct().collect()
    assert stamped and all(r.videos_last_processed is not None for r in stamped)
    skipped_new = (first.tables["routes"].where("action = 'skip_too_long'").select("video_id")
                   .join(t.video_store.select("video_id"), "video_id", "left_anti"))
    assert first.tables["videos"].join(skipped_new, "video_id", "left_semi").count() == 0
    assert os.path.exists(f"{odd_dir}/video_store.parquet")


def test_frame_run_leaves_failures_pending_and_reaches_a_fixed_point(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="flow-test-")
    run1 = flows.extract_frames_run(t, f"{root}/r1")
    failed = {r.video_id for r in run1.rejects["failed_videos"].collect()}
    still = {r.video_id for r in run1.tables["videos"].where("frames_processed_at IS NULL").collect()}
    assert failed == still
    run2 = flows.extract_frames_run(t, f"{root}/r2", run1.tables["videos"])
    assert run2.counts["marked"] == 0
    points_videos = {r.video_id for r in run1.tables["video_frames"].select("video_id").distinct().collect()}
    assert not (points_videos & failed)


def test_transcript_run_writes_points_then_rows_and_reruns_nothing(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="flow-test-")
    run = flows.extract_transcripts_run(t, f"{root}/t")
    appended = run.tables["transcripts_appended"]
    with_points = run.tables["transcript_chunks"].select("video_id").distinct()
    assert appended.join(with_points, "video_id", "left_anti").where(F.size("segments") > 0).count() == 0
    rerun = flows.extract_transcripts_run(t, f"{root}/t2", existing=appended)
    assert rerun.tables["transcripts_appended"].count() == 0


def test_collections_last_from_run_to_run(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="flow-test-")
    first = flows.extract_frames_run(t, f"{root}/f1").tables
    second = flows.extract_frames_run(t, f"{root}/f2", first["videos"], collection=first["video_frames"]).tables
    assert first["video_frames"].count() > 0 and _same(first["video_frames"], second["video_frames"])
    spoken = flows.extract_transcripts_run(t, f"{root}/t1").tables
    later = flows.extract_transcripts_run(t, f"{root}/t2", spoken["transcripts"],
                                          collection=spoken["transcript_chunks"]).tables
    assert spoken["transcript_chunks"].count() > 0 and _same(spoken["transcript_chunks"], later["transcript_chunks"])


def test_a_run_folder_is_not_reused_for_other_parameters(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="flow-test-")
    flows.extract_frames_run(t, root)
    with pytest.raises(ValueError, match="another run"):
        flows.extract_frames_run(t, root, expire=True)


def test_daily_cycles_settle_and_expire_finished_media(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="cycle-test-")
    status = jobs.daily_cycle_run(spark, odd_dir, root)
    rows = status.collect()
    assert len({r.video_id for r in rows}) == len(rows)
    assert any(r.frames_processed_at and r.has_transcript for r in rows)
    assert all(r.n_media_files == 0 for r in rows if r.frames_processed_at and r.has_transcript)
    assert all(r.has_transcript for r in rows if r.n_chunk_points)
    for table in ["ingest/channels", "frames/videos", "frames/media"]:
        first, second = (spark.read.parquet(f"{root}/{cycle}/{table}") for cycle in ("first", "second"))
        assert _same(first, second), table
    assert spark.read.parquet(f"{root}/second/transcripts/transcripts_appended").count() == 0
    assert spark.read.parquet(f"{root}/second/frames/video_frames/added").count() == 0


def test_transcript_run_with_a_speech_model(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="flow-test-")

    def factory():
        def transcribe(uri):
            if uri.endswith("0.mp4"):
                raise OSError("cannot decode")
            return {"text": "hello world", "language": "en",
                    "segments": [{"id": 0, "start": 0.0, "end": 1.5, "text": " hello world"}]}
        return transcribe

    run = flows.extract_transcripts_run(t, f"{root}/s", speech_model=factory, speech_model_name="stand-in")
    failed = {r.video_id for r in run.rejects["speech_failures"].collect()}
    appended = run.tables["transcripts_appended"]
    assert appended.where(F.col("video_id").isin(list(failed) or ["-"])).count() == 0
    assert appended.count() > 0 and {r.full_text for r in appended.collect()} == {"hello world"}
    points = run.tables["transcript_chunks"]
    assert points.count() == appended.count()
    assert {r.text for r in points.collect()} == {"hello world"}
