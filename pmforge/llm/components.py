"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b``; repeated, reversed and self links
    are fine, links with a null end are ignored. Returns ``node`` and
    ``component`` for every node with a link to another node; an empty table
    gives an empty result.

    Alternating large-star and small-star steps hook every node to the
    smallest neighbour of a node it touches, which needs a number of rounds
    logarithmic in the size of a component. Links never outgrow the input and
    stay in tables; only a count and a hash per round reach the caller. No step
    gathers the neighbours of one node: minima are folded before each shuffle,
    and the join on a node with many larger neighbours can be split. They are merge joins,
    as a broadcast in every round would fill the caller's memory.
    """
    current = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "component-links",
    )
    before, now = None, _fingerprint(current)
    while now != before and now[0]:
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        lowest = stored(lowest, "component-minima")  # a table can be joined in parts, an aggregate cannot
        large = (
            both.where(F.col("v") > F.col("u")).join(lowest.hint("merge"), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest.hint("merge"), "u").where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest)
        )
        current = stored(small.distinct(), "component-links")
        before, now = now, _fingerprint(current)
    roots = current.select("v").distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", "v")
    )
