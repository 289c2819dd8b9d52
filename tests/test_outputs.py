"""What the jobs write beside their result, and small operators on rows worked out by hand."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clipyard import schemas
from clipyard.operators import reports
from clipyard.operators import themes
from clipyard.operators import transcripts as tr
from clipyard.plans import jobs
from clipyard.sources.tables import arrivals

DAY = dt.datetime(2024, 1, 1)


def _written(spark, root, name):
    return spark.read.parquet(f"{root}/{name}")


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _response(handle, seq, views, items=True):
    """A landed channel response, made up for the test."""
    item = {"id": "UC1", "snippet": {"title": "t", "description": "d", "customUrl": "@a", "publishedAt": "2020-01-01T00:00:00Z",
                                     "thumbnails": {"default": {"url": "u"}}},
            "statistics": {"viewCount": views, "subscriberCount": "1", "hiddenSubscriberCount": False, "videoCount": "1"},
            "contentDetails": {"relatedPlaylists": {"uploads": "UU1"}}}
    return {"handle": handle, "seq": seq, "fetched_at": DAY + dt.timedelta(days=seq), "items": [item] if items else []}


def test_channel_jobs_write_rejects_and_duplicates(spark):
    folder = tempfile.mkdtemp(prefix="outputs-test-")
    landed = [_response("@a", 1, "10"), _response("@a", 2, "20"), _response("@gone", 3, "0", items=False),
              _response("@a", 4, "many")]
    _save(spark, folder, "channel_responses", landed, schemas.CHANNEL_RESPONSES)
    _save(spark, folder, "channel_store", [], schemas.CHANNELS)
    assert jobs.flatten_channel_responses(spark, folder, f"{folder}/flat").count() == 2
    rejects = _written(spark, f"{folder}/flat", "rejects").select("handle", "seq", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("@a", 4, "bad_view_count"), ("@gone", 3, "no_items")]
    channels = jobs.upsert_channels(spark, folder, f"{folder}/upsert").collect()
    assert [(r.id, r.view_count) for r in channels] == [("UC1", 20)]
    assert [tuple(r) for r in _written(spark, f"{folder}/upsert", "duplicates").collect()] == [("UC1", 1)]


def test_transcript_and_grid_jobs_write_rejects(spark):
    folder = tempfile.mkdtemp(prefix="outputs-test-")
    said = [("v", "m", "en", "late", [], DAY + dt.timedelta(1)), ("v", "m", "en", "early", [], DAY), ("x", "m", "en", "", [], DAY)]
    _save(spark, folder, "transcriptions", said, "video_id string, model_name string, language string, text string, "
          f"segments {schemas.SEGMENTS.simpleString()}, transcribed_at timestamp")
    spark.createDataFrame([("v",)], "video_id string").select(
        *[F.col("video_id") if f.name == "video_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.VIDEOS.fields]
    ).write.parquet(f"{folder}/video_store.parquet")
    assert [r.full_text for r in jobs.insert_transcripts(spark, folder, f"{folder}/t").collect()] == ["early"]
    rejects = _written(spark, f"{folder}/t", "rejects").select("video_id", "reason").collect()
    assert sorted(map(tuple, rejects)) == [("v", "duplicate_key"), ("x", "unknown_video")]
    _save(spark, folder, "media_files", [("v", "mp4", "/v", 1, DAY, 1.0, 7), ("w", "mp4", "/w", 1, DAY, 0.0, 7)], schemas.MEDIA_FILES)
    assert [r.frame_index for r in jobs.sample_frame_grid(spark, folder, f"{folder}/g").orderBy("frame_index").collect()] == [0, 3, 6]
    assert [(r.video_id, r.reason) for r in _written(spark, f"{folder}/g", "rejects").collect()] == [("w", "zero_fps")]


def test_requeued_videos_are_pending_again(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="outputs-test-")
    lost = {r.video_id for r in jobs.requeue_lost_frames(spark, odd_dir, root).collect()}
    before = {r.video_id: r.frames_processed_at for r in spark.read.parquet(f"{odd_dir}/video_store.parquet").collect()}
    after = {r.video_id: r.frames_processed_at for r in _written(spark, root, "videos").collect()}
    assert lost and all(before[v] for v in lost)
    assert after == {v: None if v in lost else at for v, at in before.items()}


def test_spoken_context_picks_the_latest_chunk_that_covers_a_frame(spark):
    frames = spark.createDataFrame([("v", i, float(i)) for i in range(0, 12, 2)] + [("w", 0, 0.0)],
                                   "video_id string, frame_index int, timestamp double")
    chunks = spark.createDataFrame([("v", 0, "a", "first", 1.0, 6.0), ("v", 1, "b", "second", 4.0, 8.0), ("v", 2, "c", "same", 4.0, 5.0)],
                                   "video_id string, chunk_no int, id string, text string, start_time double, end_time double")
    got = {(r.video_id, r.frame_index): r.text for r in tr.spoken_context(frames, chunks).collect()}
    assert got == {("v", 0): None, ("v", 2): "first", ("v", 4): "same", ("v", 6): "second", ("v", 8): None, ("v", 10): None,
                   ("w", 0): None}


def test_search_recall_counts_shared_points(spark):
    requests = spark.createDataFrame([(1, None, 2), (2, "c", 2), (3, None, 2)], "request_id bigint, channel_id string, k int")
    exact = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "request_id bigint, point_id string")
    found = spark.createDataFrame([(1, "b"), (1, "c"), (2, "a")], "request_id bigint, point_id string")
    rows = sorted(tuple(r) for r in reports.search_recall(requests, exact, found).collect())
    assert rows == [(1, None, 2, 2, 1, 0.5), (2, "c", 2, 1, 1, 1.0)]


def test_video_themes_are_settled(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    vectors = {f"v{i}": rng.normal(size=8) + 4 * np.eye(8)[i % 4] for i in range(60)}
    frames = spark.createDataFrame([(v, 0, x.tolist()) for v, x in vectors.items()] + [("zero", 0, [0.0] * 8)],
                                   "video_id string, frame_index int, features array<float>")
    rows = themes.video_themes(frames, k=4, dim=8).collect()
    assert {r.video_id for r in rows} == set(vectors) and {r.cluster for r in rows} == set(range(4))
    units = {v: x / np.linalg.norm(x) for v, x in vectors.items()}
    centres = np.array([np.mean([units[r.video_id] for r in rows if r.cluster == c], axis=0) for c in range(4)])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    for r in rows:
        cosines = centres @ units[r.video_id]
        assert abs(cosines[r.cluster] - r.similarity) < 1e-5 and cosines.max() <= r.similarity + 1e-3


def test_arrivals_names_one_table_only():
    assert arrivals("/data/", "videos") == "/data/{videos}.parquet"


def test_equal_videos_are_split_over_empty_themes(spark):
    rows = [(f"v{i:02}", 0, 0.0, [float(i % 5 == d) for d in range(5)]) for i in range(30)]
    found = themes.video_themes(spark.createDataFrame(rows, schemas.FRAME_FEATURES), 20, dim=5).collect()
    assert len(found) == len({r.video_id for r in found}) == 30 and {r.cluster for r in found} == set(range(20))
    assert all(abs(r.similarity - 1) < 1e-9 for r in found)
    for cluster in range(20):
        assert len({int(r.video_id[1:]) % 5 for r in found if r.cluster == cluster}) == 1
