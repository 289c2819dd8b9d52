"""Secret scan: fixed token shapes, and guess-resistant values that stand in a credential context.

Keys with a known shape are found by pattern. Passwords have none, so any value that follows a
credential word is priced: the cheapest way for a guesser to assemble it from common words, dates,
repeats, keyboard walks and single brute-forced characters. Only values that stay expensive count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.text import SPAN_TYPE, span_lists, strings

#: Span kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "password")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = ("passw", "secret", "token", "api")

CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|login|credentials?|secret|token|(?:api|access|private)[ _-]?key)["']?"""
    r"""(\x20*(?:=>|[:=])\x20*|\x20+is\x20+|\x20+)["'`]?(?=[^\s"'`<>]{6})""", re.ASCII | re.IGNORECASE)
VALUE = re.compile(r"""[^\s"'`<>]+""", re.ASCII)
CONTEXT_WORDS = ("pass", "pwd", "login", "credential", "secret", "token", "key")

#: Words people build passwords from, most common first; the rank is the cost of guessing one.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "princess", "football",
    "baseball", "sunshine", "shadow", "iloveyou", "secret", "superman", "batman", "trustno", "hello", "freedom",
    "whatever", "michael", "jordan", "hunter", "summer", "winter", "spring", "autumn", "flower", "charlie",
    "love", "test", "guest", "root", "user", "pass", "example", "changeme", "default", "server", "database",
    "internet", "computer", "google", "soccer", "killer", "pepper", "ginger", "cookie", "cheese", "london",
    "correct", "horse", "battery", "staple", "please", "enter", "qwerty", "access", "system", "public", "private",
)

KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
KEYS = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d", re.ASCII)
DATE_LENGTHS = (4, 8, 10)
DATE_COST, YEAR_COST = math.log10(365 * 130), math.log10(130)
WALK_START, WALK_STEP, REPEAT_STEP = 2.0, 0.3, 0.1


def char_cost(char: str) -> float:
    """log10 of the guesses for one character taken from its own class."""
    if char.isascii():
        return 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)
    return 2.0


def neighbours(a: str, b: str) -> bool:
    """Whether a finger walks from key ``a`` to key ``b``: next to each other on the keyboard, but not the same."""
    if a == b or a not in KEYS or b not in KEYS:
        return False
    (row, column), (row_b, column_b) = KEYS[a], KEYS[b]
    return abs(row - row_b) <= 1 and abs(column - column_b) <= 1


def guess_cost(value: str, ranks: dict[str, float]) -> float:
    """log10 of the guesses for ``value`` under its cheapest segmentation; linear in its length.

    ``ranks`` maps lower-case words to their cost. A walk costs WALK_START for two keys and
    WALK_STEP for each further one, a repeat REPEAT_STEP for each character after its first.
    """
    lower = "".join(c.lower() if c.isascii() else c for c in value)
    lengths = sorted({len(w) for w in ranks})
    best, walk, repeat = [0.0], math.inf, math.inf
    for end in range(1, len(value) + 1):
        single = char_cost(value[end - 1])
        cost = best[end - 1] + single
        if end > 1:
            a, b = lower[end - 2], lower[end - 1]
            walk = min(walk + WALK_STEP, best[end - 2] + WALK_START) if neighbours(a, b) else math.inf
            repeat = min(repeat, best[end - 2] + single) + REPEAT_STEP if a == b else math.inf
            cost = min(cost, walk, repeat)
        for length in lengths:
            if length > end:
                break
            if (rank := ranks.get(lower[end - length:end])) is not None:
                cost = min(cost, best[end - length] + rank)
        for length in DATE_LENGTHS:
            if length <= end and DATE.fullmatch(lower, end - length, end):
                cost = min(cost, best[end - length] + (YEAR_COST if length == 4 else DATE_COST))
        best.append(cost)
    return best[-1]


def shaped_secrets(text: str) -> list[tuple[str, int, int]]:
    """Secrets with a known shape, leftmost and not overlapping within a kind."""
    lower = text.lower()
    found = []
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def guarded_values(text: str, ranks: dict[str, float], min_cost: float) -> list[tuple[str, int, int]]:
    """Values in a credential context that cost at least ``min_cost`` to guess.

    Without ``:`` or ``=`` before it, a value of letters alone is taken for an ordinary word. A value
    that is no secret, or that is a credential word with a value of its own, may be the context of the next.
    """
    lower = text.lower()
    if not any(w in lower for w in CONTEXT_WORDS):
        return []
    found, context = [], CONTEXT.search(text)
    while context:
        at, following = context.end(), CONTEXT.match(text, context.end())
        if not following:
            whole = VALUE.match(text, at)
            value = whole[0].rstrip(".,;:!?)]}")
            word = not re.search("[:=]", context[1]) and (value.isalpha() or value.isdigit())
            if not word and len(value) >= 6 and guess_cost(value, ranks) >= min_cost:
                found.append(("password", at, at + len(value)))
                at = whole.end()
        context = following or CONTEXT.search(text, at)
    return found


def find_secrets(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
                 words: Sequence[str] = COMMON_WORDS, min_cost: float = 8.0) -> DataFrame:
    """Columns ``keep`` and ``spans``: every secret of each whole text, by start, then by kind.

    ``words`` lists common password words, most common first. A value in a credential context
    is a secret from ``10 ** min_cost`` guesses on, unless a shaped secret already covers part
    of it. Spans count code points, end exclusive. Null and empty texts have no spans; repeated
    rows stay; columns outside ``keep`` are left out, so their names cannot clash.
    """
    ranks = {w: math.log10(rank + 2) for rank, w in enumerate(words)}

    def secrets_of(value: str) -> list[tuple[str, int, int]]:
        shaped = shaped_secrets(value)
        more = [s for s in guarded_values(value, ranks, min_cost)
                if not any(s[1] < end and start < s[2] for _, start, end in shaped)]
        return sorted(shaped + more, key=lambda s: (s[1], KINDS.index(s[0])))

    def scan(batch: pa.Array) -> pa.Array:
        return span_lists(secrets_of(value) for value in strings(batch))

    find = F.arrow_udf(scan, SPAN_TYPE).asNondeterministic()  # so that the scan is planned once
    return docs.select(*keep, find(text).alias("spans"))
