"""Deciding by its URL whether a page is fetched.

Rules say what to do with hosts and paths that are known. For all other URLs,
gradient-boosted trees decide by how the URL is built: lengths, depth, share of
digits, entropy, parameters, and how rare its domain and its ending are among all
URLs. The URLs that rules decide are the labelled examples they learn from. A few
rules decide for whole domains, so the trees are not told how often a suffix is
blocked: they would repeat the rules for every host with that suffix.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.llm.decontamination import ASCII_UPPER
from pmforge.llm.storage import stored

# Labelled URLs the trees learn from; suffix statistics use all.
MAX_TRAINING_URLS = 20_000


class Rule(NamedTuple):
    """Blocks or allows a host with its subdomains, below a path that starts with ``/``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return tuple(
        F.coalesce(c, F.lit("")) for c in (F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()), path)
    )


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    def add(cases, rule):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        return cases.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    return reduce(add, sorted(rules, key=lambda r: -len(r.name)), F)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is built."""
    length = F.length(url)
    per_char = F.transform(
        F.array_distinct(F.split(url, "")),
        lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / F.greatest(length, F.lit(1)),
    )
    entropy = F.aggregate(per_char, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return {
        "url_length": length,
        "host_length": F.length(host),
        "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "host_labels": F.size(F.split(host, r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
    }


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    The longest fitting rule decides. Where none fits, ``rule`` is null and the
    trees decide; ``score`` is their probability that the URL is to be blocked.
    Without labelled URLs of both kinds there is nothing to learn, and they take
    the share of blocked ones for every URL (0 without any). Null URLs are
    judged like empty ones, repeated rows one by one; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    described = parsed.select(
        "page_id", "host", "path",
        matching_rule(F.col("host"), F.col("path"), rules).alias("match"),
        F.substring_index("host", ".", -2).alias("domain"),
        F.substring_index("host", ".", -1).alias("top"),
        *[column.cast("double").alias(name) for name, column in features.items()],
    ).withColumn("label", F.when(F.col("match").isNotNull(), (F.col("match.verdict") == "block").cast("double")))
    described = stored(described, "url-features")

    n, seen, blocked = described.agg(F.count("*"), F.count("label"), F.sum("label")).first()
    average = (blocked or 0.0) / max(seen, 1)
    for suffix in ("domain", "top"):
        # In powers of two, so that a suffix can't be told by its exact count.
        rarity = F.floor(F.log2(F.lit(n) / F.count("*"))).cast("double").alias(f"{suffix}_rarity")
        described = described.join(described.groupBy(suffix).agg(rarity), suffix)

    if 0 < average < 1:
        inputs = [*features, "domain_rarity", "top_rarity"]
        examples = (
            described.where("label is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(MAX_TRAINING_URLS)
        )
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=0)
        model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), trees]).fit(examples)
        scored = model.transform(described).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = described.withColumn("score", F.lit(float(average)))
    return scored.select(
        "page_id", "host", "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
