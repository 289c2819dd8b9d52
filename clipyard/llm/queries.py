"""The text operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm import (alignment, decontaminate, jaccard, mixing, pii, repeats, secrets, simhash, topk, toxicity,
                          url_filters, warc)
from clipyard.llm.text import count_kind, spans_text
from clipyard.session import ship_package
from clipyard.sources.tables import table_path

URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block"))
#: Number of the document a page shows, the last part of its path.
PAGE_DOCUMENT = r"/([0-9]{1,18})(?:\.html)?/?(?:[?#].*)?$"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: stated rules first, then rules mined from the labels of the pages' documents."""
    pages, labels = read(spark, folder, "pages"), read(spark, folder, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    document = F.regexp_extract("url", PAGE_DOCUMENT, 1).try_cast("long").alias("doc_id")
    labelled = pages.select("url", document).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return url_filters.filter_urls(pages, labelled, URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document of its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those with a known shape, and the spans of all."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    shaped = F.filter("spans", lambda s: s["kind"] != "password")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        digest(spans_text(shaped)).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    found = repeats.remove_repeats(read(spark, folder, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text WARC records of every fetched page."""
    return warc.derivatives(warc.responses(read(spark, folder, "pages")))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far benchmark texts occur in every document, by windows of 10 words."""
    found = decontaminate.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.filter(F.transform("phrases", lambda p: p["item"].cast("string")),
                                                   lambda item: item.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        digest(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near").cast("long").alias("n_near"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product of every vector whose id is divisible by 20, among all other vectors."""
    return topk.exact_top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is written in full, and the spans of all."""
    found = pii.find_personal_data(read(spark, folder, "documents"))
    full = F.filter("spans", lambda s: s["kind"] != pii.MENTION)
    return found.select("doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.KINDS],
                        digest(spans_text(full)).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of all documents: every source's blocks interleaved to its target weight."""
    return mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "source", "n_chars"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest are held out for testing."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(documents, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of 3-word shingles of every document, and the smallest document it is linked to by a similarity of 90%."""
    return jaccard.similar_components(read(spark, folder, "documents"), size=3, percent=90)


def align_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece tokenizer go together in every document.

    ``tokenizer_dir`` holds both tokenizers' files; it defaults to the environment variable ``TOKENIZER_DIR``.
    """
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(read(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                                   os.path.join(files, "piece_bpe_32k.model"),
                                   render=lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return found.withColumnRenamed("groups", "groups_sha256")
