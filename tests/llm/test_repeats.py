"""Removal of repeated text against a search of all strings, on made-up texts."""

import random

import numpy as np
import pytest

from clipyard.llm import repeats
from clipyard.session import ship_package


@pytest.fixture(autouse=True, scope="module")
def shipped(spark):
    ship_package(spark)


def brute_force(texts, length):
    first, out = {}, {}
    for key in sorted(texts):
        data = texts[key]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], key) < key:
                gone[i:i + length] = True
        out[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def corpus(rng):
    word = lambda: "".join(rng.choices("aeé nst", k=rng.randrange(1, 5)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (14, 30, 80, 300)]
    rows = {i: text(rng.choice([0, 3, 60, 200])) for i in range(120)}
    for i in rows:
        for _ in range(rng.randrange(3)):
            part = rng.choice(shared)
            low = rng.randrange(len(part) // 2)
            at = rng.randrange(len(rows[i]) + 1)
            rows[i] = rows[i][:at] + part[low:low + rng.randrange(20, len(part) + 20)] + rows[i][at:]
    return rows | {130: rows[5], 131: "x" * 300, 132: "y" + "x" * 130, 133: "ab" * 100, 134: "ba" * 60}


@pytest.mark.parametrize("block", [1 << 9, 1 << 22])
def test_removed_text_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rows = corpus(random.Random(block))
    odd = [(None, rows[5], 1), (200, None, 1), (201, "", 1), (5, rows[5], 1)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows.items()] + odd, "doc_id long, text string, spans int")
    got = repeats.remove_repeats(docs.repartition(5)).collect()
    assert len(got) == docs.count()
    want = brute_force({i: t.encode() for i, t in rows.items()} | {200: b"", 201: b""}, 50) | {None: rows[5].encode()}
    for r in got:
        assert bytes(r.kept) == want[r.doc_id]
        assert r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans)
    assert sum(len(r.spans) for r in got) > 40
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_few_texts_without_covered_blocks_are_taken_for_covered(spark):
    texts = spark.range(-5000, 5000).selectExpr("id", "cast(id as string) as text")
    listed = texts.where("id % 10 = 0").select("id")
    maybe = {r.id for r in repeats.maybe_listed(texts, listed).where("maybe").collect()}
    assert set(range(-5000, 5000, 10)) <= maybe and len(maybe) < 1100
    assert repeats.maybe_listed(texts, listed.limit(0)).where("not maybe").count() == 10_000


def test_every_string_is_in_the_surroundings_of_one_anchor():
    rng = np.random.default_rng(3)
    parts = [rng.integers(97, 123, n).astype(np.uint8).tobytes() for n in (50, 51, 400, 90, 3000)]
    parts += [parts[2][100:300], b"\0" * 200, b"ab" * 90, parts[4][:700]]
    text, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
    stretch, hashes, first, last = repeats.anchors(text, ends, 50)
    starts = [at for a, b in zip(first, last) for at in range(a, b)]
    assert starts == [at for end, part in zip(ends, parts) for at in range(end - len(part), end - 49)]
    assert all(ends[s] - len(parts[s]) <= a and b + 49 <= ends[s] for s, a, b in zip(stretch, first, last))
    named = {(text[at:at + 50], h) for h, a, b in zip(hashes, first, last) for at in range(a, b)}
    assert len(named) == len({string for string, _ in named})


@pytest.mark.parametrize("length", [10, 24, 50])
def test_classes_are_equal_prefixes(length):
    rng = np.random.default_rng(length)
    text = np.concatenate([rng.integers(0, 3, 300), np.tile(rng.integers(0, 3, 60), 4), np.zeros(90, int)]).astype(np.uint8)
    order, parted = repeats.common_prefix_classes(text, length)
    prefix = [bytes(np.roll(text, -i)[:length]) for i in order]
    assert prefix == sorted(prefix)
    assert parted.tolist() == [True] + [a != b for a, b in zip(prefix, prefix[1:])]
