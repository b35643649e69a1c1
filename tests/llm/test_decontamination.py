"""Benchmark windows found in documents, against a search of every word position."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pmforge.llm import decontamination as d

LOWER = str.maketrans(d.ASCII_UPPER, d.ASCII_UPPER.lower())


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    rows = []
    for doc, text, _ in documents:
        w, hit, items = words(text), set(), set()
        for n in {len(window) for window in windows}:
            for i in range(len(w) - n + 1):
                found = windows.get(tuple(w[i : i + n]), ())
                hit.update(range(i, i + n) if found else ())
                items.update(found)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        rows.append((doc, len(w), len(hit), len(items), digest, bool(hit)))
    return sorted(rows, key=repr)


def corpus(odd_texts):
    """Random words from a small vocabulary, so that short windows also occur by chance."""
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 14, 25, 25] * 2)]
    items = [item for item in items if len(item[1]) > 10] + [(90, "Zebra"), (91, None), (92, "..."), (93, items[-1][1])]
    documents = [(i, text(rng.randrange(60)), "s") for i in range(60)]
    for i in range(40):
        item = rng.choice(items[:16])[1]
        documents.append((100 + i, f"{text(rng.randrange(12))} {item.upper().replace(' ', ', ')}! {text(rng.randrange(12))}", "s"))
    documents += [(200 + i, t, None) for i, t in enumerate(odd_texts)]
    return documents + [documents[70], (None, "a zebra", None), (5, documents[71][1], "s")], items


def test_report_equals_search_of_every_position(spark, make_documents, odd_texts):
    documents, items = corpus(odd_texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = d.contamination_report(make_documents(documents), benchmark).collect()
    assert sorted(map(tuple, found), key=repr) == expected(documents, items)


def test_shuffled_seeds_and_windows_give_the_same(spark, make_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(d, "BROADCAST_SEEDS", 0)
    monkeypatch.setattr(d, "BROADCAST_BYTES", 0)
    test_report_equals_search_of_every_position(spark, make_documents, odd_texts)


def test_contaminated_documents_or_spans_go(spark, make_documents):
    passage = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    documents = make_documents([(1, f"Before, {passage.title()}. After!", "s"), (2, "clean, as it was", "s"), (3, None, "s")])
    kept = d.without_contaminated_documents(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    cut = d.without_contaminated_spans(documents, benchmark)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before, After!", 2: "clean, as it was", 3: None}


def test_empty_tables(spark, make_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    report = d.contamination_report(make_documents([(1, "a b", "s")]), none).first()
    assert (report.n_words, report.n_hit, report.contaminated) == (2, 0, False)
    assert d.contamination_report(make_documents([]), none.union(spark.range(1).select("id", F.lit("x y")))).count() == 0
