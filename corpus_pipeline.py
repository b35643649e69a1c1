"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the one before it left. Its result is
written as Parquet and read back, so a failure costs one stage at most. Once the
next stage is written, its folder below ``spark.checkpoint.dir`` may be deleted.

Null and empty texts pass as harmless, share no lines, are near-duplicates of
each other, hold no benchmark passage and are not taken into the mix. Repeated
rows are near-duplicates too. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pmforge.llm import decontamination, lines, mixing, simhash, toxicity
from pmforge.llm.jobs import read_table
from pmforge.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sources share."""
    return lines.without_widespread_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark stands."""
    return decontamination.without_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the final mix; ``taken`` says how many words of each it takes, repeats counted."""
    return mixing.mix_sources(mixing.with_sizes(docs)).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
