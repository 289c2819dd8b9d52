"""Personal data: e-mail and IP addresses, card and phone numbers, and their other mentions in a text.

Patterns find what is written in full. A second mention is often shorter: a phone number without its
country code, or only the name part of an address. A skip-chain conditional random field labels such
mentions. It chains the mentions of a document in order and also ties mentions of the same number or
name, however far apart; loopy message passing then lets tied mentions agree on a label.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.text import SPAN_TYPE, fresh_name, span_lists, strings

#: Kinds of personal data written in full, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Kind of further mentions, listed last.
MENTION = "mention"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Groups of digits that are tokens of their own, never digits out of a longer token such as a key.
NUMBER = re.compile(r"(?<!\w)[0-9]++(?!\w)(?:[\x20().-]{1,2}[0-9]++(?!\w))*")
MARKS = "._%+-"
TOKEN = re.compile(r"[\w.%+-]+")
PART = re.compile(r"[^\W_]++(?:[._%+-][^\W_]++)*")
NOT_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> list[tuple[str, int, int]]:
    """Leftmost e-mail addresses, found from their ``@`` so that long runs of letters cost no second look."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def full_mentions(text: str) -> list[tuple[str, int, int]]:
    """Personal data written in full, by kind, then by start."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def name_of(token: str) -> str:
    """What equal names share, however they are capitalized and whatever marks surround them."""
    return token.strip(MARKS).lower()


def named(text: str, names: set[str]) -> Iterator[tuple[int, int]]:
    """Spans of the tokens that are one of ``names``, whole or up to a run of marks such as dots."""
    for m in TOKEN.finditer(text):
        token = m[0]
        if name_of(token) in names:
            start = m.end() - len(token.lstrip(MARKS))
            yield start, start + len(token.strip(MARKS))
        elif not token.isalnum():
            yield from (part.span() for part in PART.finditer(text, *m.span()) if part[0].lower() in names)


@dataclass(frozen=True)
class Mention:
    """A possible mention; ``kind`` is known for those written in full, and ``key`` is shared by equal ones."""

    start: int
    end: int
    key: str
    kind: str | None = None


def shape(key: str) -> str:
    """What the field learns from: a number's length, that of a name which may be a plain word, or any other name."""
    return f"{'digits' if key.isdigit() else 'letters'} {min(len(key), 20)}" if key.isdigit() or key.isalpha() else "name"


def mentions(text: str, full: list[tuple[str, int, int]]) -> list[Mention]:
    """All possible mentions of a document that has some personal data in full, by start."""
    if not full:
        return []
    out = [Mention(a, b, name_of(text[a:b].split("@")[0]) if kind == "email" else NOT_DIGIT.sub("", text[a:b]), kind)
           for kind, a, b in full]
    taken = sorted((a, b) for _, a, b in full)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken])

    def free(start: int, end: int) -> bool:
        before = np.searchsorted(starts, end) - 1
        return before < 0 or reach[before] <= start

    out += [Mention(*m.span(), digits) for m in NUMBER.finditer(text)
            if len(digits := NOT_DIGIT.sub("", m[0])) >= 7 and free(*m.span())]
    names = {m.key for m in out if m.kind == "email"} - {""}
    if names:
        listed = {(m.start, m.end) for m in out}
        out += [Mention(a, b, name_of(text[a:b])) for a, b in named(text, names) if (a, b) not in listed and free(a, b)]
    return sorted(out, key=lambda m: (m.start, m.end))


@dataclass(frozen=True)
class Field:
    """Log potentials over the labels: no personal data, then KINDS."""

    shapes: dict[str, np.ndarray]
    other: np.ndarray
    number: np.ndarray
    chain: np.ndarray
    tie: np.ndarray


def label(mention: Mention) -> int:
    """Number of a mention's label as far as patterns tell it: 0 for no personal data, then KINDS."""
    return KINDS.index(mention.kind) + 1 if mention.kind else 0


def fit(counts: Iterable[tuple[str, int, int | None, int]], agreement: float, loose: float = 0.01) -> Field:
    """Piecewise estimate from how often a shape has a label and is followed by a mention with the next label.

    ``counts`` has rows of shape, label, next label (None at a document's end) and their number.
    Patterns give the labels, and shapes leave out what the patterns look for. ``agreement`` is how
    many times likelier equal labels are for tied mentions. A number that no pattern takes is private
    with the chance ``loose`` whatever its length, so only a tie to a full mention can make it so:
    cards and phones written in full say nothing about other numbers with as many digits.
    """
    n = len(KINDS) + 1
    by_shape: dict[str, np.ndarray] = {}
    steps, labels = np.ones((n, n)), np.ones(n)
    for name, own, following, times in counts:
        by_shape.setdefault(name, np.zeros(n))[own] += times
        labels[own] += times
        if following is not None:
            steps[own, following] += times
    share = labels / labels.sum()

    def log_share(found: np.ndarray) -> np.ndarray:
        smooth = found + share
        return np.log(smooth / smooth.sum())

    joint = steps / steps.sum()
    chain = np.log(joint / np.outer(joint.sum(1), joint.sum(0)))
    number = np.log([1 - loose, *[loose / len(KINDS)] * len(KINDS)])
    return Field({name: log_share(c) for name, c in by_shape.items()}, np.log(share), number, chain,
                 np.log(agreement) * np.eye(n))


def pass_messages(unary: np.ndarray, edges: np.ndarray, pair: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Label probabilities per node by damped loopy belief propagation; exact where ``edges`` form a forest.

    ``pair[e]`` holds the log potential of edge ``e`` with the labels of its first end in rows.
    """
    if not len(edges):
        scores = unary
    else:
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potential = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), unary.shape[1]))
        for _ in range(rounds):
            belief = unary + _gather(target, sent, len(unary))
            reached = (belief[source] - sent[back])[:, :, None] + potential
            top = reached.max(1, keepdims=True)
            fresh = np.log(np.exp(reached - top).sum(1)) + top[:, 0]
            sent = 0.3 * sent + 0.7 * (fresh - fresh.max(1, keepdims=True))
        scores = unary + _gather(target, sent, len(unary))
    chance = np.exp(scores - scores.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _gather(target: np.ndarray, sent: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(target, column, n) for column in sent.T], 1)


def ties(found: list[Mention]) -> list[tuple[int, int]]:
    """Each mention and the next one with the same name or the same last seven digits."""
    last: dict[str, int] = {}
    out = []
    for i, m in enumerate(found):
        key = m.key[-7:] if m.key.isdigit() else m.key
        if key in last:
            out.append((last[key], i))
        last[key] = i
    return out


def label_mentions(documents: list[list[Mention]], field: Field) -> list[list[tuple[str, int, int]]]:
    """Spans of the mentions that the field takes for personal data, per document, without those in full."""
    nodes = [m for document in documents for m in document]
    if not nodes:
        return [[] for _ in documents]
    unary = np.stack([field.number if m.key.isdigit() else field.shapes.get(shape(m.key), field.other) for m in nodes])
    known = np.array([label(m) for m in nodes])
    unary[known > 0] = -50.0
    unary[np.arange(len(nodes)), known] = np.where(known > 0, 0.0, unary[:, 0])
    edges, pairs, first = [], [], 0
    for document in documents:
        for kind, own in ((field.chain, list(pairwise(range(len(document))))), (field.tie, ties(document))):
            edges += [(first + a, first + b) for a, b in own]
            pairs += [kind] * len(own)
        first += len(document)
    chance = pass_messages(unary, np.array(edges, np.int64).reshape(-1, 2), np.array(pairs))
    private = iter((chance[:, 0] < 0.5) & (known == 0))
    return [[(MENTION, m.start, m.end) for m in document if next(private)] for document in documents]


def train(docs: DataFrame, text: str = "text", agreement: float = 10_000.0) -> Field:
    """Fit the field on all texts; only the number of each shape with its labels reaches the driver."""
    kind = pa.list_(pa.struct([("shape", pa.string()), ("label", pa.int32()), ("following", pa.int32())]))

    def steps(batch: pa.Array) -> pa.Array:
        out = []
        for value in strings(batch):
            found = mentions(value, full_mentions(value))
            labels = [*map(label, found), None]
            out.append([{"shape": shape(m.key), "label": a, "following": b} for m, (a, b) in zip(found, pairwise(labels))])
        return pa.array(out, kind)

    look = F.arrow_udf(steps, "array<struct<shape:string,label:int,following:int>>")
    counts = docs.select(F.explode(look(text)).alias("step")).groupBy("step.shape", "step.label", "step.following").count()
    return fit(map(tuple, counts.collect()), agreement)


def personal_spans(text: str | Column, field: Field) -> Column:
    """Column of all spans of personal data in each whole text, by kind, then by start."""

    def scan(batch: pa.Array) -> pa.Array:
        full, possible = [], []
        for value in strings(batch):
            full.append(full_mentions(value))
            possible.append(mentions(value, full[-1]))
        return span_lists(a + b for a, b in zip(full, label_mentions(possible, field)))

    return F.arrow_udf(scan, SPAN_TYPE).asNondeterministic()(text)


def find_personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``spans``; one row per row of ``docs``.

    Spans count code points, end exclusive. Null and empty texts have none. Columns outside ``keep``
    are left out, so their names cannot clash.
    """
    return docs.select(*keep, personal_spans(text, train(docs, text)).alias("spans"))


def redact(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, under the kind of the first. A column ``length`` gets the
    new number of characters where the text changed. Null texts stay null; all other columns stay.
    """
    field = train(docs, text)

    def mask(batch: pa.Array) -> pa.Array:
        column = [value.as_py() for value in batch]
        full = [full_mentions(value or "") for value in column]
        more = label_mentions([mentions(value or "", found) for value, found in zip(column, full)], field)
        out = []
        for value, spans in zip(column, (a + b for a, b in zip(full, more))):
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [value[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, value[at:]]) if spans else None)
        return pa.array(out, pa.string())

    new = fresh_name(docs, "redacted")
    changed = docs.withColumn(new, F.arrow_udf(mask, "string").asNondeterministic()(text))
    columns = {text: F.coalesce(new, text)}
    if length in docs.columns:
        columns[length] = F.when(F.col(new).isNull(), F.col(length)).otherwise(
            F.char_length(new)).cast(docs.schema[length].dataType)
    return changed.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])
