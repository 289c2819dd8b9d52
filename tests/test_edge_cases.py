"""Edge cases of the exact rules, on small rows built here (odd rows included)."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from clipyard import schemas
from clipyard.functions.ids import float_text, point_id
from clipyard.functions.text import strip_ws, word_count
from clipyard.functions.vectors import l2_normalize
from clipyard.operators import merge, worklists as wl
from clipyard.operators.frames import sample_frame_grid
from clipyard.operators.transcripts import STARTS_PER_LIST, chunk_transcript

UTC = dt.timezone.utc


def _segments(word_counts):
    return [(i, float(i), float(i + 1), " ".join(["w"] * n)) for i, n in enumerate(word_counts)]


def _chunk_of_each_segment(spark, word_counts):
    df = spark.createDataFrame([("vid", _segments(word_counts))], f"video_id string, segments {schemas.SEGMENTS.simpleString()}")
    out = chunk_transcript(df).orderBy("chunk_no").collect()
    result = []
    for r in out:
        result += [r.chunk_no] * len(r.segment_ids)
    return result


@pytest.mark.parametrize("words, expected", [
    ([], []),
    ([100, 100, 1], [0, 0, 1]),
    ([120, 120, 120], [0, 1, 2]),
    ([250, 0, 10], [0, 1, 1]),
    ([0, 250], [0, 1]),
    ([150, 50, 0, 1], [0, 0, 0, 1]),
])
def test_chunk_boundaries(spark, words, expected):
    assert _chunk_of_each_segment(spark, words) == expected


def test_chunk_text_keeps_extra_space_for_empty_segment(spark):
    segs = [(0, 0.0, 1.0, " a "), (1, 1.0, 2.0, ""), (2, 2.0, 3.0, " b\t")]
    df = spark.createDataFrame([("vid", segs)], f"video_id string, segments {schemas.SEGMENTS.simpleString()}")
    row = chunk_transcript(df).first()
    assert row.text == "a  b"
    assert (row.start_time, row.end_time, list(row.segment_ids), row.n_words) == (0.0, 3.0, [0, 1, 2], 2)


def test_chunk_times_follow_list_order_not_time_order(spark):
    segs = [(0, 5.0, 6.0, "x"), (1, 1.0, 2.0, "y")]
    df = spark.createDataFrame([("vid", segs)], f"video_id string, segments {schemas.SEGMENTS.simpleString()}")
    row = chunk_transcript(df).first()
    assert (row.start_time, row.end_time) == (5.0, 2.0)


@pytest.mark.parametrize("seconds, expected", [
    (0.0, "17fa7611-0418-5870-ae03-29f81af1074f"),
    (3.0, "23c6ebae-713b-5874-8be3-3407d99f421a"),
    (12.34, "bbfe0281-3d9b-5889-8087-65066ebcf3f6"),
    (2.9696333333333333, "8254831d-13df-5a76-a88c-c045cd04ac63"),
])
def test_point_ids(spark, seconds, expected):
    df = spark.createDataFrame([("vidA", seconds)], "v string, s double")
    assert df.select(point_id(F.col("v"), F.col("s"))).first()[0] == expected


def test_float_text_matches_python(spark):
    values = [0.0, 3.0, 0.1, 1e-5, 5e-4, 1e7, 123456789.125, 1.5e16, 2.5e-7, -3.25, 1e15,
              5.911534350013039e-4, 2544586099.34608, 6.384713381046937e16, 1e23, 2.82879384806159e17]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(float_text(F.col("x"))).collect()] == [repr(v) for v in values]


def test_point_id_of_id_starting_with_underscore(spark):
    df = spark.createDataFrame([("_abc", 1.5), ("-xyz", 0.5)], "v string, s double")
    got = [r[0] for r in df.select(point_id(F.col("v"), F.col("s"))).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_URL, "_abc:1.5")), str(uuid.uuid5(uuid.NAMESPACE_URL, "-xyz:0.5"))]


def test_word_count_and_strip_match_python(spark):
    # Made-up strings mixing Unicode spaces and separators.
    texts = ["", "   ", " hello  world ", "a b c\td\ne", "x\x1cy\x1fz", "　lead trail ", "​zero"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", word_count(F.col("t")).alias("n"), strip_ws(F.col("t")).alias("s")).collect()
    for r in rows:
        assert r.n == len(r.t.split())
        assert r.s == r.t.strip()


@pytest.mark.parametrize("fps, frames, expected", [
    (30.0, 180, [0, 90]),
    (30.0, 181, [0, 90, 180]),
    (30000 / 1001, 300, [0, 89, 178, 267]),
])
def test_frame_grid(spark, fps, frames, expected):
    media = spark.createDataFrame([("v", "mp4", "u", 1, fps, frames)],
                                  "video_id string, ext string, uri string, length bigint, fps double, total_frames int")
    grid, rejected = sample_frame_grid(media)
    rows = grid.orderBy("frame_index").collect()
    assert [r.frame_index for r in rows] == expected
    assert [r.timestamp for r in rows] == [i / fps for i in expected]
    assert rejected.count() == 0


@pytest.mark.parametrize("fps, frames, reason", [
    (30.0, 0, "zero_frames"), (0.0, 100, "zero_fps"), (None, 100, "no_probe"), (0.2, 100, "zero_step"),
])
def test_frame_grid_rejects(spark, fps, frames, reason):
    media = spark.createDataFrame([("v", "mp4", "u", 1, fps, frames)],
                                  "video_id string, ext string, uri string, length bigint, fps double, total_frames int")
    grid, rejected = sample_frame_grid(media)
    assert grid.count() == 0
    assert rejected.first().reason == reason


def test_stale_threshold(spark):
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [("a", None), ("b", as_of - dt.timedelta(days=7)), ("c", as_of - dt.timedelta(days=7, seconds=1))]
    ch = spark.createDataFrame([Row(id=i, handle="@" + i, uploads_playlist_id="UU" + i, videos_last_processed=t)
                                for i, t in rows])
    assert sorted(r.channel_id for r in wl.stale_channels(ch, as_of).collect()) == ["a", "c"]


def test_duration_gate(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    infos = spark.createDataFrame([("a", 120.0, t), ("b", 121.0, t), ("c", None, t)], "id string, duration double, fetched_at timestamp")
    assert sorted(r.video_id for r in wl.duration_gate(infos).collect()) == ["a", "c"]
    assert wl.duration_gate(infos, 0).count() == 3
    assert wl.duration_gate(infos, None).count() == 3


def test_upsert_null_overwrites_and_marker_survives(spark):
    stored = spark.createDataFrame([Row(**{**{f.name: None for f in schemas.VIDEOS.fields}, "video_id": "v",
                                           "like_count": 5, "title": "old",
                                           "frames_processed_at": dt.datetime(2024, 1, 31, tzinfo=UTC)})],
                                   schemas.VIDEOS)
    t1, t2 = dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC)
    base = {f.name: None for f in schemas.VIDEOS.fields if f.name != "frames_processed_at"}
    batch = spark.createDataFrame([Row(**{**base, "video_id": "v", "title": "new", "fetched_at": t1}),
                                   Row(**{**base, "video_id": "v", "title": "older", "like_count": 9, "fetched_at": t2})],
                                  StructType(list(schemas.VIDEOS.fields[:-1])).add("fetched_at", TimestampType()))
    out = merge.upsert_videos(stored, batch).first()
    assert (out.title, out.like_count) == ("new", None)
    assert out.frames_processed_at == dt.datetime(2024, 1, 31)
    again = merge.upsert_videos(merge.upsert_videos(stored, batch), batch).collect()
    assert again == merge.upsert_videos(stored, batch).collect()


def test_insert_rejects_existing_and_unknown(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    videos = spark.createDataFrame([("known",), ("taken",)], "video_id string")
    existing = spark.createDataFrame([("taken", "x", "en", [], "m", t)], schemas.TRANSCRIPTS)
    results = spark.createDataFrame([("taken", "m", "en", "y", [], t), ("stranger", "m", "en", "z", [], t),
                                     ("known", "m", "en", "a", [], t), ("known", "m", "en", "b", [], t + dt.timedelta(1))],
                                    schemas.TRANSCRIPTIONS)
    inserted, rejects = merge.insert_transcripts(existing, results, videos)
    assert [(r.video_id, r.full_text) for r in inserted.collect()] == [("known", "a")]
    assert sorted((r.video_id, r.reason) for r in rejects.collect()) == [
        ("known", "duplicate_key"), ("stranger", "unknown_video"), ("taken", "duplicate_key")]


def test_previously_processed_needs_frames_and_transcript(spark):
    done = dt.datetime(2024, 1, 1, tzinfo=UTC)
    videos = spark.createDataFrame([("a", "ua", done), ("b", "ub", None), ("c", "uc", done)],
                                   "video_id string, webpage_url string, frames_processed_at timestamp")
    transcripts = spark.createDataFrame([("b",), ("c",)], "video_id string")
    cands = spark.createDataFrame([("ua",), ("ub",), ("uc",), ("uc&t=0s",)], "url string")
    got = {r.url: r.processed for r in wl.previously_processed(cands, videos, transcripts).collect()}
    assert got == {"ua": False, "ub": False, "uc": True, "uc&t=0s": False}


def test_l2_normalize_and_zero_vector(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<float>")
    got = [r[0] for r in df.select(l2_normalize(F.col("v"))).collect()]
    assert got[0] == pytest.approx([0.6, 0.8]) and got[1] is None


def test_long_transcripts_keep_every_chunk_start(spark):
    words = [150, 60, 0, 250, 10, 199, 1, 1] * 60
    df = spark.createDataFrame([("vid", _segments(words))], f"video_id string, segments {schemas.SEGMENTS.simpleString()}")
    sizes, held = [], 0
    for w in words:
        if held and sizes[-1] + w <= 200:
            sizes[-1], held = sizes[-1] + w, held + 1
        else:
            sizes.append(w)
            held = 1
    assert len(sizes) > 2 * STARTS_PER_LIST
    assert [r.n_words for r in chunk_transcript(df).orderBy("chunk_no").collect()] == sizes


def test_percent_ranks_match_pandas(spark):
    import numpy as np
    import pandas as pd

    from clipyard.operators.ranking import percent_ranks_within

    rng = np.random.default_rng(3)
    n = 400
    pdf = pd.DataFrame({"id": range(n), "g": rng.choice(["a", "b", "c"], n, p=[0.8, 0.15, 0.05]),
                        "x": rng.integers(0, 40, n).astype(float)})
    pdf.loc[::17, "x"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    got = {r.id: r.pr for r in percent_ranks_within(df, ["g"], {"x": "pr"}).collect()}
    for g, part in pdf.dropna().groupby("g"):
        ranks = part["x"].rank(method="min")
        expected = (ranks - 1) / max(len(part) - 1, 1)
        for i, e in zip(part["id"], expected):
            assert got[i] == pytest.approx(e)
    assert all(got[i] is None for i in pdf[pdf["x"].isna()]["id"])


@pytest.mark.parametrize("common", [None, 0])
def test_ranks_and_medians_of_a_group_that_is_mostly_one_value(spark, common):
    from clipyard.operators.ranking import exact_medians_within, percent_ranks_within

    values = [common] * 90 + list(range(1, 11))
    df = spark.createDataFrame(list(enumerate(values)), "id int, x int").withColumn("g", F.lit("m"))
    got = {r.id: r.pr for r in percent_ranks_within(df, ["g"], {"x": "pr"}).collect()}
    smaller, others = (0, 9) if common is None else (90, 99)
    assert [got[i] for i in range(90)] == [common if common is None else 0.0] * 90
    assert [got[90 + i] for i in range(10)] == pytest.approx([(smaller + i) / others for i in range(10)])
    assert exact_medians_within(df, ["g"], "x").first().median == (5.5 if common is None else 0.0)


def test_exact_medians_match_pandas(spark):
    import numpy as np
    import pandas as pd

    from clipyard.operators.ranking import exact_medians_within

    rng = np.random.default_rng(11)
    n = 301
    pdf = pd.DataFrame({"g": rng.choice(["hot", "b", "c", "single"], n, p=[0.7, 0.2, 0.099, 0.001]),
                        "x": rng.integers(0, 25, n).astype(float)})
    pdf.loc[::13, "x"] = np.nan
    pdf.loc[len(pdf)] = ["lonely", 5.0]
    pdf.loc[len(pdf)] = ["pair", 1.0]
    pdf.loc[len(pdf)] = ["pair", 4.0]
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    got = {r.g: r.median for r in exact_medians_within(df, ["g"], "x").collect()}
    want = pdf.dropna().groupby("g")["x"].median().to_dict()
    assert got == pytest.approx(want)
