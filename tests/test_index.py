"""The saved search index compared with the exact blocked search, on made-up clustered vectors."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipyard.operators import index as ix
from clipyard.plans import jobs


def _clustered(rng, n, dims=16, themes=12):
    centres = np.random.default_rng(0).normal(size=(themes, dims))
    return centres[rng.integers(0, themes, n)] + rng.normal(scale=0.15, size=(n, dims))


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(4)
    rows = [(f"p{i:05}", [float(x) for x in v], "rare" if i % 400 == 0 else "ab"[i % 2]) for i, v in enumerate(_clustered(rng, 3000))]
    points = spark.createDataFrame(rows, "p_key string, p_vec array<float>, p_filter string")
    asked = [(f"q{i}", [float(x) for x in v], 10, [None, "a", "rare"][i % 3]) for i, v in enumerate(_clustered(rng, 30))]
    return points, spark.createDataFrame(asked, "q_id string, q_vec array<float>, k int, q_filter string")


@pytest.fixture(scope="module")
def saved(tables):
    """An index built on a third of the points, with the others added in two runs, one of them repeated."""
    points, _ = tables
    path = tempfile.mkdtemp(prefix="index-test-") + "/index"
    third = F.pmod(F.xxhash64("p_key"), F.lit(3))
    ix.build_index(points.where(third == 0), path)
    for part in (1, 2, 2):
        ix.add_points(points.where(third == part), path)
    return path


def _rows(found):
    return {(r.q_id, r.rank): (r.p_key, round(r.score, 6)) for r in found.collect()}


def test_every_point_is_saved_once(spark, tables, saved):
    keys = [r.p_key for r in ix._stored(spark, saved).select("p_key").collect()]
    assert sorted(keys) == sorted(r.p_key for r in tables[0].collect())


def test_empty_index(spark, tables):
    path = tempfile.mkdtemp(prefix="index-test-") + "/index"
    ix.build_index(tables[0].limit(0), path)
    assert ix.search_index(tables[1], path).count() == 0


def test_search_requests_answered_from_the_saved_index(spark, sf001):
    exact = {(r.request_id, r.point_id): r.video_id for r in jobs.similarity_search(spark, sf001).collect()}
    found = {(r.request_id, r.point_id) for r in jobs.frame_index_update(spark, sf001).collect()}
    later = {r.video_id for r in spark.read.parquet(f"{sf001}/video_store.parquet").where("frames_processed_at is null").collect()}
    assert len(found) == len(exact) and len(found & exact.keys()) >= 0.9 * len(exact)
    added = {key for key, video in exact.items() if video in later}
    assert added and len(found & added) >= 0.9 * len(added)
