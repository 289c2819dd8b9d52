"""Components of similar texts compared with all pairs of sets, on made-up texts."""

import random

import numpy as np
import pytest

from clipyard.llm import jaccard
from clipyard.session import ship_package


@pytest.fixture(autouse=True, scope="module")
def shipped(spark):
    ship_package(spark)


def shingles(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, percent=90):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {}
    for (key, _), x in zip(rows, label):
        smallest[x] = min(key, smallest.get(x, key))
    return [(key, len(s), smallest[x]) for (key, _), s, x in zip(rows, sets, label)]


def found(spark, rows, **settings):
    table = spark.createDataFrame([(k, t, k, "s") for k, t in rows], "doc_id long, text string, n long, signatures string")
    return sorted(map(tuple, jaccard.similar_components(table.repartition(3), **settings).collect()))


def families(seed, n, copies, words, changes):
    """Texts with copies in which a few words are replaced, dropped or added."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(400)]
    for _ in range(n):
        text = [rng.choice(vocabulary) for _ in range(rng.choice(words))]
        for _ in range(rng.randrange(1, copies)):
            copy = list(text)
            for _ in range(rng.randrange(changes)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [rng.choice(vocabulary)] * rng.randrange(2)
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("task_ngrams", [1 << 22, 1500])
def test_equals_comparing_all_pairs(spark, task_ngrams):
    rows = families(3, 40, 12, [10, 14, 31, 60, 64, 130, 300], 5)
    want = expected(rows)
    assert len({c for _, _, c in want}) < len(rows) * 0.8
    assert found(spark, rows, task_ngrams=task_ngrams) == want


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "one two"), (7, "ONE\ttwo"), (8, "one two three"),
            (9, "x " * 500), (10, "x x x x"), (11, "É é"), (12, "é é"), (13, None), (14, "a b c d " * 400), (15, "b c d a " * 300)]
    assert found(spark, rows) == expected(rows)
    table = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (9, "A B C D")], "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_components(table).collect()), key=str)
    assert got == [(7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 2, None)]


def test_empty_table(spark):
    assert found(spark, []) == []


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for n in [9, 10, 11, 15, 16, 17, 18, 31, 33, 64, 70, 127, 129, 500, 1030, 5000]:
        for _ in range(60):
            whole = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
            gone = rng.integers(0, n // 10 + 1)
            more = rng.integers(0, max(1, int((n - gone) / 0.9 - n) + 1)) if (n - gone) / 0.9 >= n else 0
            other = np.unique(np.append(rng.permutation(whole)[gone:], rng.integers(0, 1 << 62, more).astype(np.uint64)))
            both = len(np.intersect1d(whole, other))
            if 100 * both >= 90 * (len(whole) + len(other) - both) and not np.array_equal(whole, other):
                assert len(np.intersect1d(*(jaccard.bucket_signatures(s, 90) for s in (whole, other))))
