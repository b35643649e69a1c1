"""The stages of the corpus pipeline on documents made up for the test, insults and benchmark passages included."""

import random
import zlib

import pytest

import corpus_pipeline
from pmforge.session import scratch_folder

FOOTER = "Read our terms of use and our privacy notice"


@pytest.fixture(scope="module")
def folder(spark):
    """600 documents of six sites; every tenth is toxic, and some at the end are copied, copy the benchmark or have no text."""
    rng = random.Random(0)
    words = lambda n: " ".join(f"w{rng.randrange(3_000)}" for _ in range(n))
    passage = words(30)
    rows = [(i, f"{words(60)}{' grumpf' if i % 10 == 0 else ''}\n{FOOTER}", f"site{i % 6}") for i in range(1, 600)]
    rows += [(1000 + i, rows[i + 1][1], "site1") for i in range(4)]
    rows += [(2000, f"{words(40)} {passage} {words(40)}", "site2"), (3000, None, "site3"), (3001, "", None), (3002, "", None)]
    path = scratch_folder(spark, "test-corpus")
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents = documents.selectExpr("doc_id", "text", "'en' AS lang", "source", "cast(length(text) AS long) AS n_chars")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(1, 600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = {r.doc_id: r.text for r in docs.collect()}
    texts = lambda df: {r.doc_id: r.text for r in df.collect()}
    stages = dict(corpus_pipeline.STAGES)

    harmless = texts(stages["toxicity"](spark, docs, folder))
    held_out = {i for i in every if zlib.crc32(str(i).encode()) % 3 == 1}
    assert held_out and harmless == {i: t for i, t in every.items() if "grumpf" not in (t or "")}

    lines = stages["line dedup"](spark, docs, folder)
    assert lines.columns == docs.columns
    assert [i for i, text in texts(lines).items() if FOOTER in (text or "")] == [1]

    distinct = texts(stages["near-duplicates"](spark, docs, folder))
    assert set(every) - set(distinct) == {1000, 1001, 1002, 1003, 3001, 3002}

    assert set(every) - set(texts(stages["decontamination"](spark, docs, folder))) == {2000}

    mixed = stages["mixing"](spark, docs, folder).collect()
    assert {r.source for r in mixed} == {f"site{i}" for i in range(6)}
    assert sum(r.taken for r in mixed) == pytest.approx(sum(len((t or "").split()) for t in every.values()), abs=6)


def test_all_stages_in_a_row(spark, folder):
    left = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in left]
    assert len(ids) == len(set(ids)) > 250 and not {1000, 2000, 3000, 3001} & set(ids)
    assert not any("grumpf" in r.text for r in left) and sum(FOOTER in r.text for r in left) <= 1
