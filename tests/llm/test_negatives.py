"""Hard negatives compared with scoring all pairs, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from clipyard.llm.negatives import hard_negatives
from clipyard.session import ship_package

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(autouse=True, scope="module")
def shipped(spark):
    ship_package(spark)


def expected(rows, every, positives=5, negatives=3, low=50, high=95):
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows
              if i is not None and v and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, y in usable:
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in usable if j != i and len(w) == len(v))
        for p, j, _ in [r for r in ranked if r[2] == y][:positives]:
            hits = [(-n, k) for n, k, z in ranked if z != y and low * -p <= 100 * -n <= high * -p][:negatives]
            out += [(i, j, rank, k, -p, n) for rank, (n, k) in enumerate(hits, 1)]
    return sorted(out)


def mined(spark, rows, every, **settings):
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives(table, F.col("vec_id") % every == 0, **settings).collect()))


def vectors(seed, n, dims, labels, levels=None):
    rng = random.Random(seed)
    draw = (lambda: rng.choice(levels)) if levels else (lambda: rng.gauss(0.05, 0.3))
    return [(i, [float(f"{draw():.3f}") for _ in range(dims)], rng.randrange(labels), "x") for i in range(n)]


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 50)])
def test_equals_scoring_all_pairs(spark, blocks):
    rows = [(i, [x / 1.0 for x in v], y, s) for i, v, y, s in vectors(1, 400, 20, 3, levels=[k / 8 for k in range(-8, 9)])]
    assert mined(spark, rows, 20, block_anchors=blocks[0], block_points=blocks[1]) == expected(rows, 20)


def test_ties_and_few_dimensions(spark):
    rows = vectors(2, 200, 3, 2, levels=[-0.5, 0.0, 0.25, 0.5])
    assert mined(spark, rows, 10, positives=9, negatives=4) == expected(rows, 10, 9, 4)


def test_odd_rows_take_no_part(spark):
    rows = vectors(3, 60, 9, 2, levels=[0.25, 0.5, -0.25]) + [
        (100, None, 1, None), (101, [], 1, None), (102, [0.5] * 8 + [None], 1, None), (103, [0.5] * 8 + [math.nan], 0, None),
        (104, [0.5] * 8 + [math.inf], 0, None), (105, [0.5] * 9, None, None), (None, [0.5] * 9, 1, None), (110, [0.5, 0.5], 0, None)]
    assert mined(spark, rows, 10) == expected(rows, 10)


def test_one_label_and_empty_table(spark):
    assert mined(spark, vectors(4, 30, 4, 1), 10) == []
    assert mined(spark, [], 10) == []
