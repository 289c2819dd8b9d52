"""URL filter, exact search, source mixing and WARC records on small made-up tables."""

import gzip
import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from clipyard.llm import mixing, topk, url_filters, warc
from clipyard.session import scratch_path, ship_package


@pytest.fixture(autouse=True, scope="module")
def shipped(spark):
    ship_package(spark)


RULES = (("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"))


def test_stated_url_rules(spark):
    cases = {
        "http://Example.ORG/es/1?x=/": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://sub.example.org/en#a/b": ("sub.example.org", "/en", "org/", "allow"),
        "https://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
        "https://shopcom/de/": ("shopcom", "/de/", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org?x=/y": ("a.org", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://y://a.org/b": ("y:", "//a.org/b", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(cases)], "page_id long, url string, tokens string")
    labels = spark.createDataFrame([], "url string, bad boolean")
    got = url_filters.filter_urls(pages, labels, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_mined_url_rules_equal_counting_all_token_sets(spark):
    rng = random.Random(8)
    urls = []
    for i in range(400):
        host, part = rng.choice(["a.net", "b.net", "c.info"]), rng.choice(["ads", "news", "shop"])
        bad = rng.random() < (0.95 if (host, part) in {("a.net", "ads"), ("b.net", "news")} else 0.1)
        urls.append((i, f"http://{host}/{part}/{i}", bad))
    table = spark.createDataFrame(urls, "page_id long, url string, bad boolean")
    got = {r.page_id: r.verdict for r in url_filters.filter_urls(table, table, min_support=0.02, min_confidence=0.7).collect()}
    tokens = {i: frozenset(["host:" + h for h in (u.split("/")[2], u.split("/")[2].split(".")[1])]
                           + ["path:" + u.split("/")[3], "path:0"]) for i, u, _ in urls}
    strong = set()
    for size in (1, 2, 3, 4):
        for items in {frozenset(c) for t in tokens.values() for c in itertools.combinations(sorted(t), size)}:
            labels = [bad for i, _, bad in urls if items <= tokens[i]]
            if sum(labels) >= 0.02 * len(urls) and sum(labels) / len(labels) >= 0.7:
                strong.add(items)
    assert got == {i: "block" if any(s <= tokens[i] for s in strong) else "allow" for i in got}
    assert set(got.values()) == {"allow", "block"}


@pytest.mark.parametrize("blocks", [(50, 7), (16_384, 4_096)])
def test_top_k_equals_brute_force(spark, blocks):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.26, 0.9]) for _ in range(3)], 0) for i in range(240)]
    rows += [(i, rows[5][1], 1) for i in range(240, 260)]
    bad = [(300, None, 1), (301, [], 1), (302, [1.0, None, 2.0], 1), (303, [math.nan, 0.0, 1.0], 1),
           (304, [math.inf, 0.0, 1.0], 1), (305, [9.0, 9.0], 1), (None, [9.0, 9.0, 9.0], 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, rank int")
    got = topk.exact_top_k(table, F.col("vec_id") % 20 == 0, k=9, block_points=blocks[0], block_queries=blocks[1])
    import numpy as np
    whole = {i: np.floor(64 * np.float32(v).astype(float)) for i, v, _ in rows}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:9]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_query_rows_take_no_neighbour_away(spark):
    rows = [(0, [9.0, 9.0])] * 3 + [(i, [float(i % 7), 1.0]) for i in range(1, 31)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk.exact_top_k(table, F.col("vec_id") == 0, k=20, scale=1.0).orderBy("rank").collect()
    want = sorted((-9 * (i % 7) - 9, i) for i in range(1, 31))[:20]
    assert [(-r.score, r.vec_id) for r in got] == want


def test_threshold_search_stops_before_reading_all_points():
    import numpy as np
    points = np.zeros((5000, 2))
    points[:30] = np.arange(30)[:, None] + 10
    lists = topk.SortedLists(np.arange(5000), points)
    query, row, score = lists.search(np.array([-1]), np.array([[1.0, 2.0]]), 5)
    assert row.tolist() == [29, 28, 27, 26, 25] and score.tolist() == [117, 114, 111, 108, 105]
    assert lists.bound(np.array([[1.0, 2.0]]), 6)[0] < score[-1]


@pytest.mark.parametrize("shares", [[1], [3, 1], [5, 4, 3, 2, 1, 1], [700, 200, 99, 1], [1] * 9])
def test_fair_slots_stay_within_one_block_of_every_share(shares):
    cycle, slots = sum(shares), mixing.fair_slots(shares, shares)
    assert sorted(s for own in slots for s in own) == list(range(cycle))
    for share, own in zip(shares, slots):
        for t in range(cycle + 1):
            assert abs(sum(s < t for s in own) - t * share / cycle) < 1


def test_mixing_keeps_every_row_and_follows_weights(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), i) for i in range(3000)] + [(None, "big", 1), (7, "big", 7)]
    table = spark.createDataFrame(rows, "doc_id long, source string, slot int")
    out = mixing.mix_sources(table, {"big": 0.5, "small": 0.3, None: 0.2}, block_rows=10)
    assert out.columns == ["doc_id", "source", "slot", "weight", "block", "slot_"]
    got = out.collect()
    assert sorted((str(r[0]), str(r[1]), r[2]) for r in got) == sorted((str(a), str(b), c) for a, b, c in rows)
    blocks = {(r.slot_, r.source, r.weight) for r in got}
    assert len({b[0] for b in blocks}) == len(blocks)
    last = min(max(b[0] for b in blocks if b[1] == s) for s in ("big", "small", None))
    for s in ("big", "small", None):
        weight = next(b[2] for b in blocks if b[1] == s)
        for t in range(last):
            assert abs(sum(b[0] < t for b in blocks if b[1] == s) - t * weight) < 1
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_mixing_follows_the_given_weights_on_a_long_schedule(spark):
    weights = {"big": 0.91, **{f"s{i}": 0.01 for i in range(9)}}
    rows = [(i, "big" if i % 100 < 91 else f"s{i % 100 - 91}") for i in range(20_000)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=1)
    order = {r.slot: r.source for r in out.collect()}
    assert sorted(order) == list(range(20_000))
    done = dict.fromkeys(weights, 0)
    for slot in range(20_000):
        done[order[slot]] += 1
        assert all(abs(100 * n - (slot + 1) * round(100 * weights[s])) < 100 for s, n in done.items())


PAGE = ('<html><head><title> A &amp; B </title><style>p{}</style></head><body><!-- <p>no --><p>One <b>two</b>'
        '<script>var t="</p>";</script><p>three<br>fo&uuml;r <a class=x href="/l?a=1&amp;b=2">link</a>')


def test_page_content():
    assert warc.page_content(PAGE) == ("A & B", "One two\nthree\nfoür link", ["/l?a=1&b=2"])
    assert warc.page_content("a < b <!-- open") == ("", "a < b", [])
    assert warc.page_content("1 <") == ("", "1 <", [])
    assert warc.page_content("<p>x < 5 and y</p><p>i<3 <b>z</b></ p><?php?><!x>.") == ("", "x < 5 and y\ni<3 z.", [])
    assert warc.page_content("<script>x" * 50_000)[1] == ""


@pytest.mark.parametrize(("html", "text", "links"), [
    ('<div onclick="if(a>b){go()}">Hello</div>', "Hello", []),
    ("<a title=\"a > b\" href='/x?a=1&amp;b=2'>go</a>", "go", ["/x?a=1&b=2"]),
    ('<a data-href="/no" HREF = /yes>go</a>', "go", ["/yes"]),
    ('<a title="see href=/no">go</a>', "go", []),
    ('<a title="never closed>go</a> on', "go on", []),
    ("<a " + "x" * 300_000 + " " * 300_000 + "href=/far>go</a>" + '<a b="' * 3, "go", ["/far"]),
])
def test_quoted_attribute_values(html, text, links):
    assert warc.page_content(html)[1:] == (text, links)


def test_warc_files_read_back_record_by_record(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", PAGE, "x"), (2, None, None, "x"), (3, "http://b.org/", "", None),
                                   (1, "http://a.org/", PAGE, "x")], "page_id long, url string, html string, block string")
    source = {r.record_id: r for r in warc.responses(pages).collect()}
    made = warc.derivatives(warc.responses(pages))
    path = scratch_path(spark, "warc")
    warc.write_warc(made, path)
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    found = []
    for data in (gzip.decompress(bytes(f.content)) for f in files):
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[size:size + 4] == b"\r\n\r\n"
            found.append((fields, rest[:size]))
            data = rest[size + 4:]
    assert len(found) == 8
    rows = {(r.record_id, r.block) for r in made.collect()}
    for fields, block in found:
        response = source[fields["WARC-Refers-To"]]
        assert (fields["WARC-Record-ID"], block.decode()) in rows
        assert fields["WARC-Target-URI"] == response.target_uri
        assert fields["WARC-Block-Digest"] == "sha1:" + hashlib.sha1(block).hexdigest()
        assert re.fullmatch(r"<urn:uuid:[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-a[0-9a-f]{3}-[0-9a-f]{12}>", fields["WARC-Record-ID"])
        if fields["WARC-Type"] == "metadata":
            assert f"source-payload-digest: {response.payload_digest}\r\n" in block.decode()
            assert "source-header: Content-Type: text/html; charset=utf-8\r\n" in block.decode()
