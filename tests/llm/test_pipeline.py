"""Personal data, and the corpus pipeline on a small made-up corpus."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from clipyard.llm import pii
from clipyard.session import ship_package

# All personal data in these tests is made up.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(autouse=True, scope="module")
def shipped(spark):
    ship_package(spark)


def plain_scan(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_full_mentions_equal_plain_patterns():
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@-+ (05_é", weights=[3, 6, 4, 3, 1, 1, 2, 1, 3, 3, 1, 1], k=rng.randrange(40)))
        assert pii.full_mentions(text) == plain_scan(text)
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")
    assert pii.full_mentions("a" * 400_000 + "1" * 400_000 + "@") == []


def test_messages_give_exact_marginals_on_a_tree():
    rng = np.random.default_rng(1)
    unary, edges, pair = rng.normal(size=(4, 3)), np.array([[0, 1], [2, 1], [1, 3]]), rng.normal(size=(3, 3, 3))
    joint = np.zeros((3,) * 4)
    for labels in np.ndindex(*joint.shape):
        joint[labels] = np.exp(sum(unary[i, x] for i, x in enumerate(labels))
                               + sum(p[labels[a], labels[b]] for p, (a, b) in zip(pair, edges)))
    want = [joint.sum(tuple(j for j in range(4) if j != i)) / joint.sum() for i in range(4)]
    assert np.allclose(pii.pass_messages(unary, edges, pair, rounds=60), want)


def test_tied_mentions_take_the_label_of_the_full_one(spark):
    call = "Call +1 (456) 555-2186 or write to jo.doe-7@mail.example.com. "
    texts = [call + "filler " * 200 + "Again: 456-555-2186, jo.doe-7; order 99887766.", None, "", "order 4565552186"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert spans[0] == [("email", "jo.doe-7@mail.example.com"), ("phone", "+1 (456) 555-2186"),
                        ("mention", "456-555-2186"), ("mention", "jo.doe-7")]
    assert spans[1] == spans[2] == spans[3] == []
    clean = {r.doc_id: r for r in pii.redact(docs).collect()}
    assert clean[0].text.startswith("Call [PHONE] or write to [EMAIL]. f")
    assert clean[0].text.endswith("Again: [MENTION], [MENTION]; order 99887766.")
    assert clean[0].n_chars == len(clean[0].text)
    assert (clean[1].text, clean[1].n_chars, clean[3].text) == (None, 1, texts[3])


def test_labels_are_learned_from_all_texts_in_any_order(spark):
    plain = [(i, "nothing private here") for i in range(10_500)]
    private = [(20_000 + i, f"jo.doe{i}@mail.example.com order 99887766 and 99887755") for i in range(300)]
    for rows in (plain + private, private + plain):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        found = pii.find_personal_data(docs).where("size(spans) > 0").collect()
        assert len(found) == 300
        assert all([s.kind for s in r.spans] == ["email"] for r in found)


def test_numbers_are_private_only_with_a_full_counterpart(spark):
    # made-up numbers: valid cards, one that fails the card test, digits inside a key, and a phone named again
    texts = [f"card 4111111111111111 order 41111111111111{i:02d} key a{i}f5550123456b7e" for i in range(12, 40)]
    texts.append("call +1 415 555 0123, later 415 555 0123 2nd floor, code 7654321")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == pii.MENTION]
             for r in pii.find_personal_data(docs).collect()}
    assert found.pop(len(texts) - 1) == ["415 555 0123"]
    assert not any(found.values())


def test_names_are_found_again_in_any_case_and_without_marks(spark):
    texts = ["maria1985@x.com, john.smith@x.com and a__b@x.com: ask maria1985... or John.Smith. Not maria1986, A__B is.",
             "Write to sales@shop.com or a@shop.com. " + "A sales team has a plan for a year of sales and a party. " * 5,
             "12345678@x.com is 12345678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == pii.MENTION]
             for r in pii.find_personal_data(docs).collect()}
    assert found == {0: ["maria1985", "John.Smith", "A__B"], 1: [], 2: ["12345678"]}


def test_pipeline_drops_planted_documents_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    text = lambda n: [word() for _ in range(n)]
    rows = {i: text(rng.choice([30, 80, 400])) for i in range(300)}
    for i in range(0, 120, 2):
        rows[i].insert(rng.randrange(20), rng.choice(["zzvile", "zzvilest"]))  # toxic
    item = text(14)
    rows[201] += item[2:12]
    rows[203] += item[:9]
    long = text(2000)
    rows |= {301: long, 302: long[:1999], 303: list(long)}
    rows[205].append("jo@mail.example.com")
    table = [(i, " ".join(w), "en", "big" if i % 3 else "small", 0) for i, w in rows.items()]
    table += [(400, None, None, None, None), (401, "", "en", "big", 0)]
    folder = str(tmp_path)
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    save("documents", table, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, 1, int(i < 120 and i % 2 == 0)) for i in range(200) if i % 5], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, " ".join(item))], "item_id long, text string")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) - set(out) == {*range(0, 120, 2), 201, 302, 303}
    assert {400, 401} & set(out) == {400}  # texts without words are copies of each other
    assert out[205].text.endswith("[EMAIL]")
    assert out[204].text == " ".join(rows[204])
