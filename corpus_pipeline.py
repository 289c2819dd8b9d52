"""Turn crawled documents into a training corpus: filter, deduplicate, decontaminate, redact and mix.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/corpus")

The folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipyard.llm import decontaminate, mixing, pii, simhash, toxicity
from clipyard.llm.components import saved
from clipyard.llm.queries import read


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read as toxic to a model trained on the labelled ones."""
    return toxicity.drop_toxic(docs, read(spark, sf_dir, "labels"), threshold=0.3)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def benchmark_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark text."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, with every source at its target weight throughout."""
    return mixing.mix_sources(docs).orderBy("slot", "doc_id")


STAGES = [
    ("toxicity", toxicity_filter),
    ("simhash_near_dedup", near_duplicate_filter),
    ("benchmark_decontamination", benchmark_filter),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
