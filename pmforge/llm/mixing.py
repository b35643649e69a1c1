"""Mixing sources to target weights, to the word.

Every document gets a hash-random key. Within its source the documents are
lined up by that key, and the running total of their words tells which of them
fall below the source's budget. Documents wholly below it are taken, the one on
the edge is taken up to the edge. A budget above the source's size takes all
of it once or twice and cuts the last pass.

The running total is distributed: the leading bits of the key split each
source into equal key ranges, sums are taken per range, and the total before a
range is added to the totals inside it. With about as many ranges as a range
has documents, no task holds a large part of a source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmforge.llm.storage import stored

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of each source: adds ``target`` to rows of ``source`` and ``source_size``.

    The budgets add up to all words and are shared by weight; the weights go
    round the sources in code point order, a null source last. No budget
    exceeds ``max_epochs`` times its source; what it leaves is shared among the
    others by weight. So each budget is the smaller of its limit and
    weight x level, where the level is the greatest share per weight met when
    the sources are capped one by one, tightest limit first.
    """
    # One row per source: far fewer than documents, and only numbers and names.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limits = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(max_epochs))
    capped = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(capped), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(capped), F.lit(0.0))
    )
    return (
        limits.withColumn("_share", share)
        .withColumn("_level", F.max("_share").over(everything))
        .withColumn("target", F.least(F.col("_limit"), F.col("_weight") * F.col("_level")))
        .drop("_weight", "_limit", "_share", "_level")
    )


def with_sizes(documents: DataFrame) -> DataFrame:
    """``documents`` with ``size``, the number of words of the text between white space; 0 for a null text."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++"))
    return documents.withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """``documents`` of :func:`with_sizes` with ``source_size``, ``target`` and ``taken``.

    ``taken`` is how many of a document's words the mix takes, repeats counted;
    over a source they add up to its target, rounded. The same documents and
    seed give the same mix.

    Documents without words are never taken. Documents without source are a
    source of their own. Exact repeats are documents of their own; which of
    them is cut at the edge makes no difference. An input column with the name
    of a result column is replaced.
    """
    n = documents.count()
    bits = max(4, math.ceil(math.log2(n + 1) / 2))
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = (
        documents.drop("source_size", "target", "taken")
        .withColumn("_key", key)
        .withColumn("_range", F.shiftrightunsigned("_key", 64 - bits))
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    )
    ranges = stored(
        sized.groupBy("_source", "_range").agg(F.sum("size").alias("_words"), F.min("source").alias("source")), "key-ranges"
    )
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    sizes = ranges.groupBy("_source").agg(F.min("source").alias("source"), F.sum("_words").alias("source_size"))
    budgets = source_targets(sizes, weights, max_epochs).drop("source")
    plan = ranges.select("_source", "_range", "_before").join(budgets, "_source")

    inside = Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size")
    before = F.col("_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    edge = budget - passes * F.col("source_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), edge - F.col("_running")))
    return (
        sized.join(plan, ["_source", "_range"])
        .withColumn("_running", before)
        .withColumn("taken", taken.cast("long"))
        .drop("_key", "_range", "_source", "_before", "_running")
    )
