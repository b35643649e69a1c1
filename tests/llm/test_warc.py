"""Pages come back from the archive as they went in, with equal payloads stored once."""

import hashlib

import pytest

from pmforge.llm import warc
from pmforge.session import scratch_folder

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10


def test_archive_round_trip(spark):
    pages = [
        (7, "http://a/", LONG, "x"), (3, "http://b/", LONG, "x"), (9, "http://c/\r\nWARC-Type: fake", LONG, "x"),
        (1, None, "short", "x"), (2, "http://d/", "short", "x"), (4, "http://e/", None, "x"), (5, "http://f/", "", "x"),
        (6, "http://g/", "y" * 300_000, "x"), (3, "http://b/", LONG, "x"), (None, "http://h/", LONG, "x"),
    ]
    path = scratch_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, SCHEMA), path)
    records = warc.read_archive(spark, path)
    expected = []
    for page, _, html, _ in pages:
        body = (html or "").encode()
        first = 3 if html == LONG else page
        kind = ("response", None) if page == first else ("revisit", first)
        expected.append((page, len(body), hashlib.sha256(body).hexdigest(), *kind))
    found = warc.describe_records(records)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert spark.read.parquet(f"{path}/payloads").count() == 4

    warc.write_warc_files(records.where("page_id = 1"), f"{path}/files")
    (file,) = spark.read.format("binaryFile").load(f"{path}/files/*.txt").collect()
    assert bytes(file.content).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert bytes(file.content).endswith(b"Content-Length: 5\r\n\r\nshort\r\n\r\n")


def test_only_crlf_ends_a_header_field(spark):
    """URLs may hold any control or separator character, and what looks like a field after it."""
    signs = [chr(c) for c in [*range(32), 0x7F, *range(0x80, 0xA1), 0x2028, 0x2029]] + ["\r\n"]
    pages = [(i, f"http://a/{sign}WARC-Refers-To: <urn:page:98>{sign}WARC-Type: fake", LONG if i % 2 else f"{i}", "x") for i, sign in enumerate(signs)]
    path = scratch_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, SCHEMA), path)
    records = warc.read_archive(spark, path)
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.describe_records(records).collect()}
    assert found == {i: ("revisit", 1) if i % 2 and i > 1 else ("response", None) for i in range(len(signs))}

    warc.write_warc_files(records.where("page_id = 3"), f"{path}/files")
    (file,) = spark.read.format("binaryFile").load(f"{path}/files/*.txt").collect()
    assert bytes(file.content).endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")


def test_damage_is_found(spark):
    path = scratch_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "text", "")], SCHEMA), path)
    payloads = spark.read.parquet(f"{path}/payloads").selectExpr("digest", "'changed' AS payload").collect()
    spark.createDataFrame(payloads).write.mode("overwrite").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.describe_records(warc.read_archive(spark, path)).collect()


def test_empty_table(spark):
    path = scratch_folder(spark, "test-archive")
    warc.write_archive(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archive(spark, path).count() == 0
