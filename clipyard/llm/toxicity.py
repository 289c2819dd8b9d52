"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight per term. The factorization machine also learns a short vector per
term, so two terms that are harmless alone can be toxic together. Terms are the distinct words of a
text and their beginnings, which catches inflected and compounded forms never seen in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.text import utf8, words

#: Hash buckets of terms, and how many leading bytes of a word make further terms.
BUCKETS = 1 << 22
PREFIXES = (4, 5, 6)
#: (text, term) pairs that training handles at once.
PAIRS = 1 << 20


def word_terms(word: bytes) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    return [crc32(word) % BUCKETS] + [crc32(b"^" + word[:n]) % BUCKETS for n in PREFIXES if len(word) >= n]


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of factor products`` of the terms present, as a logistic score."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def logits(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` texts; ``columns`` are positions in ``terms`` found in the texts ``rows``."""
        out = self.bias + np.bincount(rows, self.weights[columns], n)
        for factor in self.factors.T:
            value = factor[columns]
            out += 0.5 * (np.bincount(rows, value, n) ** 2 - np.bincount(rows, value ** 2, n))
        return out


def parts(rows: np.ndarray, n: int) -> list[tuple[slice, slice]]:
    """Slices of the ``n`` texts, each with the slice of its pairs; about ``PAIRS`` pairs, and never part of a text."""
    first = np.searchsorted(rows, np.arange(n + 1, dtype=rows.dtype))
    cuts = np.unique([0, *np.searchsorted(first, np.arange(0, len(rows), PAIRS)), n])
    return [(slice(a, b), slice(first[a], first[b])) for a, b in pairwise(cuts)]


def depends_alone(rows: np.ndarray, column: np.ndarray, m: int, label: np.ndarray, least: float) -> np.ndarray:
    """Which of ``m`` terms depend on the label by themselves, by a chi-square of at least ``least``."""
    n, share = len(label), label.mean()
    present, positive = np.zeros(m, np.int64), np.zeros(m)
    for _, pairs in parts(rows, n):
        present += np.bincount(column[pairs], minlength=m)
        np.add.at(positive, column[pairs], label[rows[pairs]])
    expected = present * share
    spread = expected * (1 - share) * (1 - present / n) + 1e-9
    chi_square = (positive - expected) ** 2 / spread
    return (present >= min(3, n)) & (chi_square >= least)


def depends_in_pairs(rows: np.ndarray, column: np.ndarray, m: int, label: np.ndarray, least: float, rank: int,
                     seed: int, steps: int = 12) -> np.ndarray:
    """Which of ``m`` terms depend on the label together with another term, even if neither does alone.

    A pair's dependence is the sum over the texts that hold both terms, positive for one label and negative
    for the other. The matrix of all pairs is never built: power iteration finds its ``rank`` strongest
    directions, and a term stands out if its part in one of them is at least ``least`` (of a unit vector).
    """
    n = len(label)
    split = parts(rows, n)
    weight = np.where(label > 0, 0.5 / label.sum(), -0.5 / (n - label.sum()))
    directions = np.random.default_rng(seed).normal(size=(m, min(rank, m)))
    for _ in range(steps):
        before = np.linalg.qr(directions)[0].T.copy()
        after = np.zeros_like(before)
        for texts, pairs in split:
            row, term, size = rows[pairs] - texts.start, column[pairs].astype(np.intp), texts.stop - texts.start
            share = (weight[texts] / np.maximum(np.bincount(row, minlength=size), 1))[row]
            for f, direction in enumerate(before):
                value = direction[term]
                others = np.bincount(row, value, size)[row] - value
                np.add.at(after[f], term, others * share)
        directions = after.T.copy()
    return (np.abs(np.linalg.qr(directions)[0]) >= least).any(1)


def fit(rows: np.ndarray, buckets: np.ndarray, label: np.ndarray, alone: float = 8.0, in_pairs: float = 0.2,
        rank: int = 4, epochs: int = 100, rate: float = 0.03, decay: float = 3e-4, seed: int = 7) -> FactorizationMachine:
    """Fit on texts given as (row, bucket) pairs, ordered by row, by full-batch Adam on the logistic loss.

    All terms are tested for dependence on the label, alone and in pairs. However many pass, all of
    them enter the model; the others would only add noise to long texts.

    Both labels weigh the same in the loss, however rare one is, so that rare toxic texts are not missed.

    Every pass goes over the pairs part by part, so beside the pairs themselves it needs little memory.
    """
    if len(label) == 0 or label.min() == label.max():
        share = float(np.clip(label.mean() if len(label) else 0.0, 1e-3, 1 - 1e-3))
        return FactorizationMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, rank)), np.log(share / (1 - share)))
    n = len(label)
    present = np.zeros(BUCKETS, bool)
    column = np.empty(len(buckets), np.int32)
    for _, pairs in parts(rows, n):
        present[buckets[pairs]] = True
    terms, place = np.flatnonzero(present), np.cumsum(present, dtype=np.int32)
    place -= 1
    for _, pairs in parts(rows, n):
        column[pairs] = place[buckets[pairs]]
    useful = (depends_alone(rows, column, len(terms), label, alone)
              | depends_in_pairs(rows, column, len(terms), label, in_pairs, rank, seed))
    kept = np.concatenate([useful[column[pairs]] for _, pairs in parts(rows, n)])
    rows, column, terms = rows[kept], (np.cumsum(useful, dtype=np.int32) - 1)[column[kept]], terms[useful]
    m, split = len(terms), parts(rows, n)
    importance = np.where(label > 0, 0.5 / label.sum(), 0.5 / (n - label.sum()))
    params = np.concatenate([[0.0], np.zeros(m), np.random.default_rng(seed).normal(0, 0.01, m * rank)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, epochs + 1):
        weights, factors = params[1:m + 1], params[m + 1:].reshape(rank, m)
        model = FactorizationMachine(terms, weights, factors.T, params[0])
        slope, error = np.zeros_like(params), np.empty(n)
        by_factor = slope[m + 1:].reshape(rank, m)
        for texts, pairs in split:
            row, term, size = rows[pairs] - texts.start, column[pairs].astype(np.intp), texts.stop - texts.start
            logits = np.clip(model.logits(row, term, size), -30, 30)
            error[texts] = (1 / (1 + np.exp(-logits)) - label[texts]) * importance[texts]
            share = error[texts][row]
            np.add.at(slope[1:m + 1], term, share)
            for f, factor in enumerate(factors):
                others = np.bincount(row, factor[term], size)[row] - factor[term]
                np.add.at(by_factor[f], term, share * others)
        slope[0] = error.sum()
        slope[1:] += decay * params[1:]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        params = params - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, params[1:m + 1], params[m + 1:].reshape(rank, m).T, float(params[0]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_rows: int = 12_000) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled texts, the first by a hash of the key.

    Only the bounded sample is broadcast and brought to the driver, as term buckets. Rows with a
    null label or key are left out; without both labels the model is the constant label share.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key), F.col(label).cast("int").alias("target"))
              .orderBy(F.xxhash64(key), key, "target").limit(max_rows))

    def terms_of(batch: pa.Array) -> pa.Array:
        return pa.array([sorted({t for w in set(words(value)) for t in word_terms(w)}) for value in utf8(batch)],
                        pa.list_(pa.int32()))

    hashed = F.arrow_udf(terms_of, "array<int>")
    table = (docs.select(key, text).join(F.broadcast(sample), key)
             .select("target", hashed(text).alias("terms")).toArrow())
    target = table["target"].to_numpy().astype(float)
    terms = table["terms"].combine_chunks() if len(target) else pa.array([], pa.list_(pa.int32()))
    del table  # the terms were copied
    sizes = np.diff(terms.offsets.to_numpy()) if len(target) else np.zeros(0, np.int64)
    return fit(np.repeat(np.arange(len(target), dtype=np.int32), sizes), terms.flatten().to_numpy(), target)


def score(text: str | Column, model: FactorizationMachine) -> Column:
    """Column with each whole text's toxicity from 0 to 1; null and empty texts get the bias alone."""
    place = {int(t): i for i, t in enumerate(model.terms)}

    def scores(batch: pa.Array) -> pa.Array:
        known: dict[bytes, tuple[int, ...]] = {}
        rows, columns = [], []
        for row, value in enumerate(utf8(batch)):
            found = set()
            for word in set(words(value)):
                if (hit := known.get(word)) is None:
                    hit = known[word] = tuple(place[t] for t in word_terms(word) if t in place)
                found.update(hit)
            rows += [row] * len(found)
            columns += sorted(found)
        logits = model.logits(np.asarray(rows, np.int64), np.asarray(columns, np.int64), len(batch))
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return F.arrow_udf(scores, "double").asNondeterministic()(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",), key: str = "doc_id",
                   text: str = "text", label: str = "toxic", max_rows: int = 12_000) -> DataFrame:
    """Columns ``keep`` and ``score``, learned from ``labels``; one row per row of ``docs``."""
    model = train(docs, labels, key, text, label, max_rows)
    return docs.select(*keep, score(text, model).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, key: str = "doc_id", text: str = "text",
               label: str = "toxic") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(score(text, train(docs, labels, key, text, label)) < threshold)
