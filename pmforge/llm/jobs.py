"""Runnable jobs over the corpus tables: each takes ``(spark, tables_dir)``.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmforge.llm import decontamination, licenses, lines, mixing, search, simhash, toxicity, urls, vectors, warc
from pmforge.llm.storage import stored
from pmforge.session import scratch_folder

# Sites the crawl leaves out, and the parts of them it keeps.
CRAWL_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in passages of the benchmark."""
    documents, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contamination_report(documents, benchmark)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, reads the archive back and describes its records."""
    path = scratch_folder(spark, "web-archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.describe_records(warc.read_archive(spark, path))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to fetch, by their URLs."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), CRAWL_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents")).drop("spans")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), labels).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    sized = mixing.with_sizes(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "size")
    return mixing.mix_sources(stored(sized, "document-sizes")).drop("source")


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    cleaned = lines.without_widespread_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "n_chars", "text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return search.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
