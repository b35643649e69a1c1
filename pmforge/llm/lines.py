"""Removing lines that many sites share, such as menus and notices.

A HyperLogLog sketch per line estimates on how many sites it stands. The
sketches are filled where the text is read and merge in the aggregation, so a
line on a billion pages costs a few kilobytes. Sketches err by a few percent:
lines estimated near the limit get an exact count.

Short lines repeat by chance, too. They are taken for part of a menu, a header or a
footer only next to another shared line, or at the top or bottom of their text.
Program code shares most of its lines with other programs and stays whole.

The document with the smallest id keeps the line, wherever it stands there, so a
text that was copied to many sites is not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmforge.llm.storage import row_key, stored

MIN_SITES = 5
SKETCH_BITS = 12
# Six standard errors of a sketch with 2^12 registers.
NEAR = 0.10
# Lines of fewer words are short.
SHORT_WORDS = 5
# A line of program code ends like one, calls something or assigns a value.
CODE_LINE = r"(?m)^.*(?:[{};:][ \t\r]*$|\w\(.*\)|=).*$"
TEXT_LINE = r"(?m)^.*[\p{L}\p{N}].*$"


def _is_code(text: str) -> Column:
    """Whether a third or more of at least three lines are program code."""
    lines = F.regexp_count(text, F.lit(TEXT_LINE))
    return (lines >= 3) & (3 * F.regexp_count(text, F.lit(CODE_LINE)) >= lines)


def _line_keys(documents: DataFrame) -> DataFrame:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(i.alias("pos"), F.trim(line, F.lit(" \t\r")).alias("line"))
    )
    lines = documents.select(
        row_key("doc_id", "text").alias("document"), F.col("source").alias("site"),
        F.filter(trimmed, lambda l: F.rlike(l.line, F.lit(r"[\p{L}\p{N}]"))).alias("lines"),
    ).select("document", "site", F.size("lines").alias("n"), F.posexplode("lines").alias("nth", "line"))
    # Two hashes, so that no two lines of a corpus share a key by chance.
    key = F.struct(F.xxhash64("line.line").alias("a"), F.xxhash64(F.lit(1), "line.line").alias("b"))
    inside = (F.col("nth") > 0) & (F.col("nth") < F.col("n") - 1)
    short = F.regexp_count("line.line", F.lit(r"\S+")) < SHORT_WORDS
    return lines.select("document", "site", "nth", "line.pos", (inside & short).alias("doubtful"), key.alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines that stand on at least ``min_sites`` sites: ``line`` and ``first``, the document that keeps it."""
    spread = stored(
        lines.groupBy("line").agg(
            F.min("document").alias("first"),
            F.count("*").alias("n"),
            F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
        )
        .where(F.col("n") >= min_sites)
        .select("line", "first", F.hll_sketch_estimate("sites").alias("estimate")),
        "line-spread",
    )
    near = spread.where(F.col("estimate").between(min_sites * (1 - NEAR) - 1, min_sites * (1 + NEAR) + 1))
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .where(F.col("site").isNotNull())
        .groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("*").alias("n_sites"))
        .where(F.col("n_sites") >= min_sites)
    )
    certain = spread.where(F.col("estimate") > min_sites * (1 + NEAR) + 1)
    return certain.select("line", "first").union(near.join(exact, "line").select("line", "first"))


def without_widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without the lines that at least ``min_sites`` sources share.

    Adds ``n_lines`` and ``n_removed``; ``text`` is what remains and ``n_chars``,
    where there is one, its length. Every document row stays, even if nothing of
    its text does. Lines are compared without white space around them. Lines
    without letters or digits are left alone, and so are program code and short
    lines by themselves within a text. Null texts have no lines and stay null,
    documents without source don't count as a site, and an exact repeat of the
    row that keeps a line keeps it too. An input column with the name of a result
    column is replaced.
    """
    lines = stored(_line_keys(documents), "line-keys")
    shared = widespread_lines(lines, min_sites)
    in_text = Window.partitionBy("document").orderBy("nth")
    beside = F.coalesce(*[F.max("nth").over(in_text.rangeBetween(i, i)) for i in (-1, 1)]).isNotNull()
    removed = (
        lines.join(shared, "line")
        .withColumn("beside", beside)
        .where((F.col("document") != F.col("first")) & (F.col("beside") | ~F.col("doubtful")))
        .groupBy("document").agg(F.collect_set("pos").alias("_removed"))
        .withColumnRenamed("document", "_document")
    )
    joined = documents.drop("n_lines", "n_removed").join(
        removed, row_key("doc_id", "text") == F.col("_document"), "left"
    )
    joined = joined.withColumn("_removed", F.when(F.col("_removed").isNotNull() & ~_is_code("text"), F.col("_removed")))
    kept = F.array_join(
        F.transform(
            F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_removed")),
            lambda i: F.get("_lines", i),
        ),
        "\n",
    )
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    cleaned = joined.withColumn("_lines", F.split("text", "\n")).select(
        *[text.alias("text") if c == "text" else F.col(c) for c in joined.columns if c not in ("_document", "_removed")],
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        )
    return cleaned
