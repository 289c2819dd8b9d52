"""Distributed model jobs: run a user-supplied model over rows in Arrow batches.

The model is given as a :class:`ModelSpec`: a name and a zero-argument factory. The factory
runs once per Python worker (the loaded model is cached in the worker process and reused
by every task it serves) and returns a callable that maps a list of inputs to a 2-D array
of outputs. Rows flow through ``mapInPandas`` in bounded slices of ``batch_size``, so a
partition never materialises more than one slice of model input at a time.

An output of the wrong length marks that row with an error instead of failing the task;
callers reject the whole video, which then stays pending for the next run.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.session import checkpoint_dir, ship_package

_LOADED: dict[str, Callable] = {}


@dataclass(frozen=True)
class ModelSpec:
    """A model to load once per worker: ``factory()`` returns ``model(list) -> 2-D array``."""

    name: str
    factory: Callable[[], Callable] = field(compare=False)
    dim: int = 0


def loaded_model(spec: ModelSpec) -> Callable:
    model = _LOADED.get(spec.name)
    if model is None:
        model = spec.factory()
        _LOADED[spec.name] = model
    return model


def _vectors_or_errors(outputs, n: int, dim: int) -> tuple[list, list]:
    vecs, errs = [], []
    for i in range(n):
        row = outputs[i]
        arr = None if row is None else np.asarray(row, dtype=np.float32).reshape(-1)
        if arr is None or (dim and arr.shape[0] != dim):
            vecs.append(None)
            errs.append("bad_dimension")
        else:
            vecs.append(arr)
            errs.append(None)
    return vecs, errs


def _outputs(model, inputs: list) -> tuple[list, list]:
    """Model output and error per input; when a batch raises, its inputs run one by one, so only the bad ones fail."""
    try:
        return list(model(inputs)), [None] * len(inputs)
    except Exception as exc:
        if len(inputs) == 1:
            return [None], [f"model_error: {type(exc).__name__}"]
    outputs, errors = zip(*(_outputs(model, [value]) for value in inputs))
    return [o[0] for o in outputs], [e[0] for e in errors]


def vectors_of(model: Callable, inputs: list, dim: int = 0) -> tuple[list, list]:
    """Vector and error per input: an input that raises, or whose output has another length than ``dim``, fails alone."""
    outputs, raised = _outputs(model, inputs)
    vectors, errors = _vectors_or_errors(outputs, len(inputs), dim)
    return vectors, [a or b for a, b in zip(raised, errors)]


def apply_model(df: DataFrame, input_col: str, spec: ModelSpec, output_col: str = "vector",
                batch_size: int = 32, normalize: bool = False) -> DataFrame:
    """Add ``output_col`` (array<float>) and ``error`` by running ``spec`` over ``input_col``.

    With ``normalize`` the output is divided by its Euclidean norm (computed in double);
    a zero output becomes a null vector with error ``zero_vector``.
    """
    ship_package(df.sparkSession)
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(output_col, T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ])

    def run(batches):
        model = loaded_model(spec)
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size].copy()
                vecs, errs = vectors_of(model, part[input_col].tolist(), spec.dim)
                if normalize:
                    fixed = []
                    for j, v in enumerate(vecs):
                        if v is None:
                            fixed.append(None)
                            continue
                        norm = float(np.sqrt(np.sum(v.astype(np.float64) ** 2)))
                        if norm == 0:
                            fixed.append(None)
                            errs[j] = "zero_vector"
                        else:
                            fixed.append((v.astype(np.float64) / norm).astype(np.float32))
                    vecs = fixed
                part[output_col] = vecs
                part["error"] = errs
                yield part

    return df.mapInPandas(run, out_schema)


def reject_groups(scored: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those of keys with no error and the failed keys with a reason.

    Failed keys are found with a grouped aggregate (map-side combined) and removed with an
    anti join, so one bad row rejects its whole video without gathering the video's rows.
    Model output is checkpointed first, so the model runs once even though both results
    read it.
    """
    checkpoint_dir(scored.sparkSession)
    scored = scored.checkpoint(eager=True)
    failed = (scored.where(F.col("error").isNotNull())
              .groupBy(key).agg(F.min("error").alias("reason")))
    good = scored.join(failed.select(key), key, "left_anti").drop("error")
    return good, failed


# Deterministic stand-in models ---------------------------------------------------------------
# They let every job run end to end without model weights; they say nothing about quality.

def hashing_text_model(dim: int = 384) -> Callable[[list], np.ndarray]:
    """Feature-hashing bag of words: lower-cased words hashed to signed buckets, unit length.

    Equal texts give equal vectors, texts sharing words get positive cosine, and an empty
    text gives a zero vector.
    """
    @functools.lru_cache(maxsize=1 << 16)
    def slot(word: str) -> tuple[int, float]:
        h = hashlib.blake2b(word.encode("utf-8"), digest_size=8).digest()
        return int.from_bytes(h[:4], "little") % dim, (1.0 if h[4] & 1 else -1.0)

    def encode(texts: list) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float64)
        for i, text in enumerate(texts):
            for word in (text or "").lower().split():
                bucket, sign = slot(word)
                out[i, bucket] += sign
            norm = np.linalg.norm(out[i])
            if norm > 0:
                out[i] /= norm
        return out.astype(np.float32)

    return encode


def random_projection_model(dim_in: int = 512, dim_out: int = 512, seed: int = 7) -> Callable[[list], np.ndarray]:
    """A fixed seeded linear map, applied row by row: a stand-in image model over features."""
    weights = np.random.default_rng(seed).standard_normal((dim_in, dim_out)) / np.sqrt(dim_in)

    def encode(rows: list) -> np.ndarray | list:
        out = []
        for r in rows:
            v = np.asarray(r, dtype=np.float64)
            out.append(v @ weights if v.shape[0] == dim_in else v)
        return out

    return encode


def colour_histogram_model() -> Callable[[list], np.ndarray]:
    """How many pixels of an RGB picture fall into each of 8 x 8 x 8 colours: an image model without weights."""
    def encode(pictures: list) -> np.ndarray:
        return np.array([np.bincount((picture >> 5).reshape(-1, 3).astype(np.int64) @ (64, 8, 1), minlength=512)
                         for picture in pictures], dtype=np.float32)

    return encode


TEXT_STAND_IN = ModelSpec("hashing-text-384", lambda: hashing_text_model(384), 384)
FRAME_STAND_IN = ModelSpec("projection-512", lambda: random_projection_model(512, 512), 512)
COLOUR_STAND_IN = ModelSpec("colours-512", colour_histogram_model, 512)
