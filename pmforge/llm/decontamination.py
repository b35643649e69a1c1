"""Finding benchmark passages in training documents, and removing them.

A benchmark item is cut into windows of ten consecutive words. A document is
contaminated where a whole window occurs in it. Looking up every word position
of the corpus would cost ten times its text, so the search has two steps:

1. Seeds. A document is cut into blocks of five words, one after the other.
   Wherever a ten-word window occurs, it covers one such block completely. The
   blocks are looked up in a broadcast hash set of all five-word runs of the
   benchmark; this discards nearly all of the corpus within the scan.
2. Verification. For each block found, the windows that can cover it are cut
   from the words around it and compared in full with the benchmark's windows.

An item shorter than ten words is one window of its own length, with blocks
half as long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.llm.storage import row_key, stored

WINDOW_WORDS = 10
# A hash set of this many seeds takes about 100 MB on every executor, and so do windows of this many
# bytes with the items they stand in. What is larger is joined by shuffling instead.
BROADCAST_SEEDS = 2_000_000
BROADCAST_BYTES = 100_000_000

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Before A-Z is lowered.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), with one space between them."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())
    return F.trim(F.regexp_replace(lowered, NOT_WORD, " "))


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _block_words(window_words: int) -> int:
    """Longest block of which one always lies whole inside a window, wherever that starts."""
    return (window_words + 1) // 2


def _runs(words: Column, length: Column | int) -> Column:
    """Every run of ``length`` consecutive words, joined by spaces."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: ``window``, ``n`` (its words) and ``items`` (their ids)."""
    words = benchmark.select("item_id", F.split(spaced_words(F.col("text")), " ").alias("words"))
    words = words.where(F.get("words", F.lit(0)) != "")
    n = F.least(F.size("words"), F.lit(window_words))
    return (
        words.select("item_id", n.alias("n"), F.explode(_runs(F.col("words"), n)).alias("window"))
        .groupBy("window", "n")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )


def _blocks(spaced: str, size: int) -> Column:
    """Consecutive blocks of ``size`` words, each with its trailing space; the last may be shorter."""
    return F.regexp_extract_all(F.col(spaced), F.lit(rf"(?:[^ ]++ ?+){{1,{size}}}+"), F.lit(0))


def _with_neighbours(blocks: str, size: int) -> Column:
    def around(block, i):
        before = F.when(i > 0, F.get(F.col(blocks), i - 1)).otherwise("")
        after = F.coalesce(F.get(F.col(blocks), i + 1), F.lit(""))
        return F.struct(
            F.lit(size).alias("size"),
            i.alias("block"),
            F.xxhash64(F.rtrim(block)).alias("seed"),
            F.concat(before, block, after).alias("around"),
        )

    return F.transform(F.col(blocks), around)


def window_occurrences(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every place where a benchmark window stands in a document.

    Returns ``document`` (see :func:`pmforge.llm.storage.row_key`), ``start``
    (its first word, from 0), ``n`` (words) and ``items`` (ids as strings).
    """
    windows = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most window_words values
    sizes = sorted({_block_words(n) for n in lengths})
    block_words = F.floor((F.col("n") + 1) / 2).cast("int")
    seeds = windows.select(
        F.explode(_runs(F.split("window", " "), block_words)).alias("run")
    ).select(F.xxhash64("run").alias("seed")).distinct()
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    # Each string takes up to 16 bytes besides its text.
    size = F.octet_length("window") + F.octet_length(F.array_join("items", "")) + 16 * (F.size("items") + 1)
    if windows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] <= BROADCAST_BYTES:
        windows = F.broadcast(windows)

    texts = documents.select(row_key("doc_id", "text").alias("document"), spaced_words(F.col("text")).alias("spaced"))
    cut = texts.select("document", *[_blocks("spaced", size).alias(f"blocks_{size}") for size in sizes])
    rows = [_with_neighbours(f"blocks_{size}", size) for size in sizes]
    if not rows:  # a benchmark without words
        return texts.where(F.lit(False)).select(
            "document", F.lit(0).alias("start"), F.lit(0).alias("n"), F.array(F.lit("")).alias("items")
        )
    found = cut.select("document", F.inline(F.concat(*rows))).join(seeds, "seed", "left_semi")

    # The first block inside a window starts at most size - 1 words after it,
    # so each occurrence is met once.
    shifts = reduce(
        lambda rest, n: rest.when(F.col("size") == n, F.array(*[
            F.struct(F.lit(shift).alias("shift"), F.lit(length).alias("n"))
            for length in lengths if _block_words(length) == n for shift in range(n)
        ])),
        sizes, F,
    )
    first = F.when(F.col("block") > 0, F.col("size")).otherwise(0) - F.col("shift")
    candidates = (
        found.select("document", "size", "block", F.split(F.rtrim("around"), " ").alias("words"), F.inline(shifts))
        .where((first >= 0) & (first + F.col("n") <= F.size("words")))
        .select(
            "document",
            (F.col("block") * F.col("size") - F.col("shift")).alias("start"),
            "n",
            F.array_join(F.slice("words", first + 1, F.col("n")), " ").alias("window"),
        )
    )
    return candidates.join(windows, ["window", "n"]).select("document", "start", "n", "items")


def _covered(spans: str) -> Column:
    """Words covered by spans (start, n), sorted by start."""
    def add(state, span):
        end = span.start + span.n
        return F.struct(
            F.greatest(state.end, end).alias("end"),
            (state.words + F.greatest(F.lit(0), end - F.greatest(state.end, span.start))).alias("words"),
        )

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(F.col(spans), start, add, lambda state: state.words.cast("long"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per contaminated document: ``document``, ``spans``, ``n_hit`` and ``items``.

    A document's occurrences are folded where its text was read, so what is
    shuffled and held per document is bounded by that document's own length.
    """
    return (
        window_occurrences(documents, benchmark, window_words)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .withColumn("n_hit", _covered("spans"))
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in benchmark windows.

    One row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence), ``n_items`` and ``items_sha256`` (items with an occurring
    window, and the digest of their sorted, comma-joined ids) and
    ``contaminated``. Null and empty texts have no words. Items without words
    are ignored, repeated items count once per id, an empty benchmark
    contaminates nothing, and columns beside those read are left out.
    """
    hits = contaminated_documents(documents, benchmark, window_words).select("document", "n_hit", "items")
    texts = documents.select(
        "doc_id", row_key("doc_id", "text").alias("document"), word_count(F.col("text")).alias("n_words")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return texts.join(hits, "document", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` less those in which a benchmark window occurs, columns unchanged."""
    hits = contaminated_documents(documents, benchmark).select(F.col("document").alias("_contaminated"))
    return documents.join(hits, row_key("doc_id", "text") == F.col("_contaminated"), "left_anti")


def without_contaminated_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the words of benchmark windows cut out of their texts.

    A word goes together with the separators after it. Texts without a hit
    stay exactly as they are; all columns but ``text`` are unchanged.
    """
    hits = contaminated_documents(documents, benchmark).select(
        F.col("document").alias("_contaminated"), F.col("spans").alias("_spans")
    )
    pieces = F.regexp_extract_all("text", F.lit(WORD + SEPARATORS), F.lit(0))
    kept = F.filter(
        pieces, lambda _, i: ~F.exists("_spans", lambda s: (s.start <= i) & (i < s.start + s.n))
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    joined = documents.join(hits, row_key("doc_id", "text") == F.col("_contaminated"), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in documents.columns])
