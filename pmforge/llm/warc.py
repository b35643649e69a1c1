"""Web archive in which equal payloads are stored once.

An archive folder has two tables. ``payloads`` holds each distinct payload
under its SHA-256 digest. ``records`` holds the exact WARC header of every
record and the digest of its payload. Joining them gives back every record with its
full payload. In a WARC file, records that revisit another one carry none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
# Below this many bytes a revisit record would take more room than it saves.
MIN_REVISIT_BYTES = 100


def _digest(payload: str) -> Column:
    return F.sha2(F.col(payload).cast("binary"), 256)


def _header(captured_at: str) -> Column:
    """WARC header of a record; line ends inside a URL are percent-encoded."""
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": urn(F.col("page_id")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, urn(F.col("refers_to"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, "0").otherwise(F.col("n_bytes").cast("string")),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws(END, F.lit("WARC/1.1"), *lines)  # leaves out null fields


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under the new folder ``path``.

    Of the records whose payloads are equal and have at least
    ``MIN_REVISIT_BYTES`` bytes, the one with the smallest page id is the
    response and the others revisit it. Null pages have an empty payload, rows
    that repeat the smallest id are responses too, a record without id revisits
    one with an id, and other columns are ignored.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", _digest("payload")
    )
    # Equal payloads are folded where they are read, before any shuffle.
    hashed.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    described = hashed.select("page_id", "url", "digest", F.octet_length("payload").alias("n_bytes"))
    refers_to = F.when(
        (F.col("n_bytes") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")
    )
    (
        described.join(firsts, "digest")
        .withColumn("refers_to", refers_to)
        .select("page_id", "digest", _header(captured_at).alias("header"))
        .write.parquet(f"{path}/records")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive, rebuilt: ``page_id``, ``header`` and ``payload``.

    A stored payload that no longer has its digest ends the job with an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(_digest("payload") == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    )
    return (
        spark.read.parquet(f"{path}/records")
        .join(payloads.select("digest", intact.alias("payload")), "digest")
        .select("page_id", "header", "payload")
    )


def _field(name: str, value: str) -> Column:
    """First group of ``value`` in a header field; only CRLF ends a field, other line ends may stand in URLs."""
    return F.regexp_extract("header", rf"\r\n{name}: {value}(?:\r\n|\z)", 1)


def write_warc_files(records: DataFrame, path: str) -> None:
    """Records from :func:`read_archive` as plain WARC files for other tools."""
    payload = F.when(_field("WARC-Type", r"(\w+)") == "revisit", "").otherwise(F.col("payload"))
    lines = records.select(F.concat("header", F.lit(END + END), payload))
    lines.write.option("lineSep", END + END).text(path)


def describe_records(records: DataFrame) -> DataFrame:
    """What each record says: its payload's size and digest, its type and what it revisits."""
    refers_to = _field("WARC-Refers-To", r"<urn:page:(-?\d+)>")
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        _digest("payload").alias("payload_digest"),
        _field("WARC-Type", r"(\w+)").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )
