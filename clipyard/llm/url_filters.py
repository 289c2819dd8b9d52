"""URL filter: stated host and path rules, and rules mined from labelled URLs.

FP-growth finds the combinations of URL tokens that often occur in labelled URLs. A combination
becomes a blocking rule if most of its URLs carry the bad label. Rules are then found for any URL
through an inverted index from each rule's rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.text import fresh_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Item that marks a transaction as bad; URL tokens all start with a kind and a colon.
BAD = "bad"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL, both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.coalesce(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.lit("")), F.coalesce(
        F.regexp_extract(url, parts, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its host, every parent domain and every path segment; digits read as ``0``."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    segments = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda s: s != "")
    return F.array_distinct(F.concat(domains, F.transform(segments, lambda s: F.concat(F.lit("path:"), s))))


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as ``(rule, verdict)``, or null.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the path starts with
    the rule's. Of rules of one length the first listed wins.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``tokens``, ``confidence`` and ``support`` of token combinations that mark bad URLs.

    ``labelled`` has ``tokens`` and a boolean ``bad``. A rule is pruned if leaving out one of its
    tokens gives another rule at least as confident.
    """
    items = labelled.where(F.col("bad").isNotNull()).select(
        F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = rules.where(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    shorter = rules.select(F.explode(F.transform("tokens", lambda t: F.array_except("tokens", F.array(t)))).alias("part"),
                           "tokens", "confidence")
    general = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    needless = shorter.join(general, "part").where("part_confidence >= confidence").select("tokens").distinct()
    return rules.join(needless, "tokens", "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct ``tokens`` with the ``confidence`` and tokens (``matched``) of its most confident rule.

    Rules are indexed under their rarest token among ``token_sets``, so a common token such as a
    top-level domain only leads to the rules that have nothing rarer.
    """
    posted = token_sets.select("tokens", F.explode("tokens").alias("token"))
    frequency = posted.groupBy("token").count()
    index = (rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(frequency, "token", "left")
             .groupBy("tokens", "confidence").agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
             .select("token", F.col("tokens").alias("matched"), "confidence"))
    return (posted.join(index, "token").where(F.size(F.array_except("matched", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "matched")).alias("best"))
            .select("tokens", "best.confidence", "best.matched"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = (), keep: Sequence[str] = ("page_id",),
                url: str = "url", bad: str = "bad", min_support: float = 0.002, min_confidence: float = 0.5) -> DataFrame:
    """Columns ``keep``, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` for every row of ``pages``.

    ``labels`` holds labelled URLs with a boolean column ``bad``. ``rules`` lists stated rules with
    their verdicts, ``allow`` or ``block``; where one fits, it decides and is named in ``rule``. Any
    other URL is blocked if a mined rule matches it, whose confidence is then given, and allowed if
    not. Null URLs and URLs without ``://`` have an empty host and path. Without labels nothing is
    mined. Repeated rows stay; other columns are left out.
    """
    host, path = host_and_path(url)
    known = labels.select(url_tokens(*host_and_path(url)).alias("tokens"), F.col(bad).alias("bad"))
    name = fresh_name(pages, "tokens")
    judged = pages.select(*keep, host.alias("host"), path.alias("path"), url_tokens(host, path).alias(name))
    mined = mine_rules(known, min_support, min_confidence)
    matched = match_rules(judged.select(F.col(name).alias("tokens")).distinct(), mined).select(
        F.col("tokens").alias("known"), "confidence")
    stated = stated_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(matched, judged[name] == matched["known"], "left").withColumn("stated", stated)
            .select(*keep, "host", "path", F.col("stated.rule").alias("rule"),
                    F.coalesce("stated.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    F.when(F.col("stated").isNull(), F.col("confidence")).alias("confidence")))
