"""Token alignment compared with whole-text tokenizing and all pairs, on made-up texts."""

import os
import random
from collections import Counter
from functools import cache

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clipyard.llm import alignment
from clipyard.session import ship_package

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(autouse=True, scope="module")
def shipped(spark):
    ship_package(spark)


@cache
def models():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain_groups(text: str) -> list[tuple[list[int], list[int]]]:
    """Groups of the whole text, tokenized in one piece."""
    if not text:
        return []
    a, b = models()
    letters = alignment.byte_alphabet()
    tokens = [(0, i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(1, i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]
    spelled = (" " + text).encode()
    if any(b"".join(t[2] for t in side) != spelled for side in (tokens, pieces)):
        return []
    ends = []
    for side in (tokens, pieces):
        at, found = 0, []
        for _, i, spelling in side:
            at += len(spelling)
            found.append((at, i))
        ends.append(found)
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [tuple([i for e, i in side if low < e <= high] for side in ends) for low, high in zip([0, *cuts], cuts)]


def expected(texts: list[str | None]) -> list[tuple]:
    groups = [plain_groups(text or "") for text in texts]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    held = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    return [(sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(pairs.values()),
             sum(n for (a, b), n in pairs.items() if held[a, b] == best[a]), sum(n * held[p] for p, n in pairs.items()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found))
            for found, pairs in zip(groups, links)]


def aligned(spark, texts: list[str | None], slices: int = 3) -> list[tuple]:
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    got = alignment.align_tokens(rows.repartition(slices), *FILES).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    return [tuple(r[c] for c in (*alignment.TOTALS, "groups")) for r in got]


ODD = [None, "", " ", "   ", "a", " a", "a ", "a  b", "a   b\n\n c", "tab\tand\n newline \n", "\n", "don't  we'll 's",
       "x\x1c y!\x1c z", "no break   em", "plain ▁ mark", "▁", "<s> </s> <|endoftext|> <0x41>", "日本語の文 章です", "🙂🙂 é é",
       "1234 5678,90.12", "\x00 nul", "antidisestablishmentarianism " * 3, "aaaa" * 500, "ſ ﬁ ½", "\r\n \r\n", "end.　 Next"]


def test_odd_texts_equal_whole_text_tokenizing(spark):
    assert aligned(spark, ODD) == expected(ODD)


def test_random_texts_equal_whole_text_tokenizing(spark):
    rng = random.Random(5)
    parts = ["the", "Thé", "weiß", "3.14", "...", "\n", "\t", "", "it's", "don", "'t", "foo_bar", "Zürich", "ünï", " ", "漢字"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", " ", "", "\n"]) for _ in range(rng.randrange(40)))
             for _ in range(300)]
    assert aligned(spark, texts, slices=5) == expected(texts)


def test_empty_table(spark):
    assert aligned(spark, []) == []
