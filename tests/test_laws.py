"""Laws of the jobs without a fixed answer: round trips, brute force, batch independence."""

import json
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipyard import schemas
from clipyard.operators import models as ml
from clipyard.operators import transcripts as tr
from clipyard.plans import jobs


def test_segments_json_round_trip(spark, odd_dir):
    out = jobs.segments_json(spark, odd_dir)
    back = out.select("video_id", "transcribed_at", tr.parse_segments_json(out).alias("segments"))
    landed = spark.read.parquet(f"{odd_dir}/transcriptions.parquet").select("video_id", "transcribed_at", "segments")
    assert back.exceptAll(landed).count() == 0 and landed.exceptAll(back).count() == 0
    for row in out.collect():
        parsed = json.loads(row.segments_json)
        assert isinstance(parsed, list)


def test_similarity_search_approx_recall_and_true_scores(spark, sf001):
    exact = jobs.similarity_search(spark, sf001).collect()
    approx = jobs.similarity_search_approx(spark, sf001).collect()
    want, got, scores = {}, {}, {}
    for r in exact:
        want.setdefault(r.request_id, set()).add(r.point_id)
        scores[(r.request_id, r.point_id)] = r.score
    for r in approx:
        got.setdefault(r.request_id, []).append((r.rank, r.point_id, r.score))
    recalls = [len(want[q] & {p for _, p, _ in got.get(q, [])}) / len(want[q]) for q in want]
    assert sum(recalls) / len(recalls) >= 0.9
    for q, rows in got.items():
        rows.sort()
        assert len({p for _, p, _ in rows}) == len(rows)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        for _, p, s in rows:
            if (q, p) in scores:
                assert s == pytest.approx(scores[(q, p)], rel=1e-9)


def test_similarity_search_brute_force(spark, odd_dir):
    frames = pq.read_table(f"{odd_dir}/frame_features.parquet").to_pylist()
    videos = {r["video_id"]: r["channel_id"] for r in pq.read_table(f"{odd_dir}/video_store.parquet").to_pylist()}
    requests = [r for r in pq.read_table(f"{odd_dir}/search_requests.parquet").to_pylist()
                if r["collection"] == "video_frames"]
    got = {}
    for r in jobs.similarity_search(spark, odd_dir).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.point_id))
    for q in requests:
        qv = np.asarray(q["query_vector"] or [], dtype=np.float64)
        if qv.shape[0] != 512 or not np.linalg.norm(qv):
            assert q["request_id"] not in got
            continue
        cands = []
        for f in frames:
            v = np.asarray(f["features"], dtype=np.float64)
            if v.shape[0] != 512 or not np.linalg.norm(v):
                continue
            if q["channel_id"] is not None and videos.get(f["video_id"]) != q["channel_id"]:
                continue
            pid = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{f['video_id']}:{f['timestamp']!r}"))
            cands.append((-float(qv @ v / np.linalg.norm(qv) / np.linalg.norm(v)), pid))
        cands.sort()
        assert [p for _, p in sorted(got.get(q["request_id"], []))] == [p for _, p in cands[: q["k"]]]


def _embed(spark, df, batch_size, partitions):
    out = ml.apply_model(df.repartition(partitions), "text", ml.TEXT_STAND_IN, "vector", batch_size=batch_size)
    return {r.key: list(r.vector) for r in out.collect()}


def test_model_results_do_not_depend_on_batches(spark):
    # Made-up texts.
    rows = [(i, f"word{i % 7} shared text {i % 3}") for i in range(200)] + [(999, "")]
    df = spark.createDataFrame(rows, "key int, text string")
    a = _embed(spark, df, 32, 1)
    b = _embed(spark, df, 5, 7)
    assert a == b
    same = [k for k, t in rows if t == rows[0][1]]
    assert all(a[k] == a[same[0]] for k in same)


def test_wrong_output_length_rejects_whole_video(spark):
    bad = ml.ModelSpec("short-model", lambda: (lambda texts: [[1.0] * (3 if t == "bad" else 4) for t in texts]), 4)
    df = spark.createDataFrame([("v1", 0, "ok"), ("v1", 1, "bad"), ("v2", 0, "ok")], "video_id string, n int, text string")
    good, failed = ml.reject_groups(ml.apply_model(df, "text", bad, "vector"), "video_id")
    assert sorted(r.video_id for r in good.collect()) == ["v2"]
    assert [(r.video_id, r.reason) for r in failed.collect()] == [("v1", "bad_dimension")]


def test_embed_frames_unit_vectors(spark, sf001):
    rows = jobs.embed_frames(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.vector is not None:
            assert np.linalg.norm(np.asarray(r.vector, dtype=np.float64)) == pytest.approx(1.0, abs=1e-6)


def test_quantize_approx_within_rank_tolerance(spark, sf001):
    exact = jobs.quantize_int8(spark, sf001).first()
    approx = jobs.quantize_int8_approx(spark, sf001)
    comps = np.sort(np.concatenate([np.asarray(r.vector, dtype=np.float64)
                                    for r in jobs.l2_normalize(spark, sf001).collect()
                                    if r.vector is not None and r.dim == 512]))
    n = comps.shape[0]
    row = approx.first()
    for value, q in ((row.lo, 0.005), (row.hi, 0.995)):
        lo_rank = np.searchsorted(comps, value, side="left")
        hi_rank = np.searchsorted(comps, value, side="right") - 1
        target = q * (n - 1)
        assert min(abs(lo_rank - target), abs(hi_rank - target)) <= 0.001 * n + 1
    assert (exact.lo, exact.hi) == pytest.approx((np.quantile(comps, 0.005), np.quantile(comps, 0.995)), abs=0)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=260), max_size=25))
def test_chunks_partition_segments_in_order(spark, word_counts):
    segs = [(i, float(i), float(i) + 0.5, " ".join(["w"] * n)) for i, n in enumerate(word_counts)]
    df = spark.createDataFrame([("vid", segs)], f"video_id string, segments {schemas.SEGMENTS.simpleString()}")
    chunks = tr.chunk_transcript(df).orderBy("chunk_no").collect()
    ids = [i for c in chunks for i in c.segment_ids]
    assert ids == list(range(len(word_counts)))
    for c in chunks:
        assert c.n_words <= 200 or len(c.segment_ids) == 1
        assert c.id == str(uuid.uuid5(uuid.NAMESPACE_URL, f"vid:{c.start_time!r}"))
    for a, b in zip(chunks, chunks[1:]):
        assert a.n_words + word_counts[b.segment_ids[0]] > 200


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    a = jobs.chunk_transcript(spark, odd_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = jobs.chunk_transcript(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b))


def test_chunk_text_search_brute_force(spark, odd_dir):
    model = ml.hashing_text_model(384)
    chunks = jobs.chunk_transcript(spark, odd_dir).collect()
    videos = {r["video_id"]: r["channel_id"] for r in pq.read_table(f"{odd_dir}/video_store.parquet").to_pylist()}
    requests = [r for r in pq.read_table(f"{odd_dir}/search_requests.parquet").to_pylist()
                if r["collection"] == "transcript_chunks" and r["query_text"] is not None]
    vecs = model([c.text for c in chunks]).astype(np.float64)
    got = {}
    for r in jobs.chunk_text_search(spark, odd_dir).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.video_id, r.chunk_id))
    for q in requests:
        qv = model([q["query_text"]])[0].astype(np.float64)
        if not np.linalg.norm(qv):
            assert q["request_id"] not in got
            continue
        cands = []
        for c, v in zip(chunks, vecs):
            n = np.linalg.norm(v)
            if not n or (q["channel_id"] is not None and videos.get(c.video_id) != q["channel_id"]):
                continue
            cands.append((-float(qv @ v / np.linalg.norm(qv) / n), c.video_id, c.id))
        cands.sort()
        want = [(v, i) for _, v, i in cands[: q["k"]]]
        assert [(v, i) for _, v, i in sorted(got.get(q["request_id"], []))] == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 3),
                          st.one_of(st.none(), st.integers(0, 99))), max_size=12),
       st.lists(st.sampled_from(["a", "b", "e"]), unique=True))
def test_upsert_matches_a_python_model(spark, batch_rows, stored_keys):
    import datetime as dt

    from pyspark.sql.types import StructType, TimestampType

    from clipyard.operators import merge

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    marker = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    empty = {f.name: None for f in schemas.VIDEOS.fields}
    stored = spark.createDataFrame([{**empty, "video_id": k, "like_count": 1000, "frames_processed_at": marker}
                                    for k in stored_keys], schemas.VIDEOS)
    batch_schema = StructType(list(schemas.VIDEOS.fields[:-1])).add("fetched_at", TimestampType())
    # Distinct fetch times per key, so the winner is unique.
    seen, rows = set(), []
    for key, day, likes in batch_rows:
        if (key, day) in seen:
            continue
        seen.add((key, day))
        rows.append({**{f: None for f in batch_schema.fieldNames()}, "video_id": key, "like_count": likes,
                     "fetched_at": base + dt.timedelta(days=day)})
    batch = spark.createDataFrame(rows, batch_schema)
    out = {r.video_id: (r.like_count, r.frames_processed_at) for r in merge.upsert_videos(stored, batch).collect()}
    want = {k: (1000, marker.replace(tzinfo=None)) for k in stored_keys}
    for key in {r["video_id"] for r in rows}:
        winner = max((r for r in rows if r["video_id"] == key), key=lambda r: r["fetched_at"])
        want[key] = (winner["like_count"], marker.replace(tzinfo=None) if key in stored_keys else None)
    assert out == want
    again = merge.upsert_videos(merge.upsert_videos(stored, batch), batch)
    assert {r.video_id: (r.like_count, r.frames_processed_at) for r in again.collect()} == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300),
       st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, values, qs):
    from clipyard.operators import quantiles

    df = spark.createDataFrame([(float(v) / 7,) for v in values], "x double")
    got = quantiles.exact_quantiles(df, "x", qs)
    want = np.quantile(np.array(values, dtype=np.float64) / 7, qs)
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_exact_quantiles_of_close_values(spark):
    from clipyard.operators import quantiles

    values = [i * 0.37 % 11 for i in range(500)] + [3.0] * 200
    df = spark.createDataFrame([(v,) for v in values], "x double")
    qs = [0.005, 0.3, 0.5, 0.995]
    assert quantiles.exact_quantiles(df, "x", qs) == pytest.approx(list(np.quantile(values, qs)), rel=1e-12)


def test_exact_quantiles_of_vector_components(spark):
    from clipyard.operators import quantiles

    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.05, (300, 8)).astype(np.float32)
    vectors[:100] = 0.0  # a third of all components are equal
    rows = [(v.tolist(),) for v in vectors] + [(None,), ([],), ([None, -0.0],)]
    df = spark.createDataFrame(rows, "v array<float>").repartition(5)
    qs = [0.0, 0.005, 0.4, 0.5, 0.995, 1.0]
    values = np.append(vectors.ravel(), 0.0).astype(float)
    assert quantiles.exact_quantiles(df, "v", qs) == pytest.approx(list(np.quantile(values, qs)), rel=1e-12, abs=1e-15)
    assert quantiles.exact_quantiles(df.limit(0), "v", qs) == [None] * 6
