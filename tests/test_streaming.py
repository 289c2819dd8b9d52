"""Streams equal their batch jobs, whatever the arrival order, and survive a restart."""

import glob
import os
import shutil
import tempfile
import time

from clipyard.plans import jobs
from clipyard.sources.tables import Tables
from clipyard.streaming import upserts as up


def _land(df, folder, n, key):
    """Write ``df`` as ``n`` arrival files with increasing modification times."""
    staging = folder + "-staging"
    df.repartition(n, key).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    base = time.time() - 100
    targets = []
    for i, path in enumerate(files):
        target = os.path.join(folder, f"arrival-{i:03d}.parquet")
        targets.append((path, target, base + i))
    return targets


def _publish(targets):
    for path, target, mtime in targets:
        shutil.copyfile(path, target)
        os.utime(target, (mtime, mtime))


def _same(a, b):
    return a.columns == b.columns and sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_video_stream_restart_equals_batch(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="stream-test-")
    targets = _land(t.video_infos, f"{root}/landing", 4, "id")
    job = up.video_infos_stream(f"{root}/landing", f"{root}/state", t.media_files, t.video_store)
    _publish(targets[:2])
    job.run(spark)
    # A stop between batches: drop the last commit so the batch is replayed on restart.
    last = sorted(glob.glob(f"{root}/state/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _publish(targets[2:])
    job.run(spark)
    assert _same(up.current_videos(spark, f"{root}/state", t.video_store), jobs.upsert_videos(spark, odd_dir))


def test_transcript_stream_insert_only(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="stream-test-")
    ordered = t.transcriptions.repartitionByRange(3, "transcribed_at", "video_id")
    ordered.write.parquet(f"{root}/staging")
    files = sorted(glob.glob(f"{root}/staging/part-*.parquet"))
    os.makedirs(f"{root}/landing")
    for i, path in enumerate(files):
        target = f"{root}/landing/arrival-{i:03d}.parquet"
        shutil.copyfile(path, target)
        os.utime(target, (time.time() - 100 + i,) * 2)
    job = up.transcriptions_stream(f"{root}/landing", f"{root}/state", t.video_store)
    job.run(spark)
    job.run(spark)
    assert _same(up.current_transcripts(spark, f"{root}/state"), jobs.insert_transcripts(spark, odd_dir))


def test_channel_and_frame_streams(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="stream-test-")
    _publish(_land(t.channel_responses, f"{root}/ch", 3, "handle"))
    up.channel_responses_stream(f"{root}/ch", f"{root}/ch-state").run(spark)
    assert _same(up.current_channels(spark, f"{root}/ch-state", t.channel_store), jobs.upsert_channels(spark, odd_dir))
    rejects = spark.read.parquet(f"{root}/ch-state/rejects")
    assert rejects.count() == jobs.validate_channel_records(spark, odd_dir).count()
    _publish(_land(t.frame_features, f"{root}/ff", 3, "video_id"))
    up.frame_features_stream(f"{root}/ff", f"{root}/ff-state", t.video_store).run(spark)
    assert _same(up.current_frame_points(spark, f"{root}/ff-state"), jobs.upsert_frame_points(spark, odd_dir))


def test_merged_logs_give_the_same_tables_after_a_stop(spark, odd_dir):
    t = Tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="stream-test-")
    targets = _land(t.frame_features, f"{root}/ff", 5, "video_id")
    job = up.frame_features_stream(f"{root}/ff", f"{root}/ff-state", t.video_store, max_files_per_trigger=1, merge_every=2)
    _publish(targets[:3])
    job.run(spark)
    bases = sorted(glob.glob(f"{root}/ff-state/log/base=*"))
    assert [os.path.basename(b) for b in bases] == ["base=0000000001"]
    os.makedirs(f"{root}/ff-state/log/base=0000000003")  # what a merge leaves that was stopped before it finished
    _publish(targets[3:])
    job.run(spark)
    assert os.path.exists(f"{root}/ff-state/log/base=0000000003.1/_SUCCESS")
    read = up.read_log(spark, f"{root}/ff-state/log", up._POINT_LOG).inputFiles()
    assert {os.path.basename(os.path.dirname(f)) for f in read} == {"base=0000000003.1", "batch=0000000004"}
    assert _same(up.current_frame_points(spark, f"{root}/ff-state"), jobs.upsert_frame_points(spark, odd_dir))
    _publish(_land(t.video_infos, f"{root}/vi", 4, "id"))
    up.video_infos_stream(f"{root}/vi", f"{root}/vi-state", t.media_files, t.video_store, 1, merge_every=2).run(spark)
    assert len(glob.glob(f"{root}/vi-state/log/base=*")) == 2
    assert _same(up.current_videos(spark, f"{root}/vi-state", t.video_store), jobs.upsert_videos(spark, odd_dir))
