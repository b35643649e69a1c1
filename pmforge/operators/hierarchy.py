"""Schedule hierarchies: root ancestor and depth by following parent pointers.

A schedule names its parent in ``parent``; following parents leads to a root
(a schedule with no parent), to a parent that names no schedule (a broken
chain), or round a loop (a cycle). Chains are resolved by pointer jumping:
every unresolved schedule holds a pointer to an ancestor and the number of
steps to it, and each round replaces the pointer by the ancestor's own
pointer, doubling the distance covered. A schedule resolves as soon as its
pointer reaches a resolved schedule, so ``log2(depth)`` rounds resolve every
chain that ends. Each round is one join of the unresolved rows with the
current state, so no chain is ever gathered in one task.

Termination: while some unresolved chain still ends, the unresolved
schedule nearest its end points at a resolved one and resolves in the next
round, so the number of unresolved rows strictly falls. When a round
resolves nothing, every remaining chain leads into a loop: those rows are
cycles. Each round writes its rows to a table; resolved rows stay where they
were written and only the others take part in the next round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.operators.schedules import per_year
from pmforge.session import scratch_folder
from pmforge.sources.sinks import write_table

OK, BROKEN, CYCLE = "OK", "BROKEN", "CYCLE"


def root_ancestors(pm: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Root, depth and chain status of every schedule row.

    ``pm`` has codes in canonical form. Returns ``pmnum, root_pmnum, depth,
    status`` plus the ``carry`` columns of the row. ``status`` is ``OK``,
    ``BROKEN`` or ``CYCLE``; root and depth are null unless ``OK``.
    """
    folder = scratch_folder(pm.sparkSession, "hierarchy")
    known = pm.select(F.col("pmnum").alias("parent")).distinct().withColumn("_known", F.lit(True))
    is_root = F.col("parent").isNull()
    rows = pm.select("pmnum", "parent", *carry).join(known, "parent", "left").select(
        "pmnum",
        *carry,
        F.when(is_root, F.lit(OK)).when(F.col("_known").isNull(), F.lit(BROKEN)).alias("status"),
        F.when(is_root, F.col("pmnum")).alias("root_pmnum"),
        F.when(is_root, F.lit(0)).when(F.col("_known"), F.lit(1)).alias("depth"),
        F.col("parent").alias("anc"),
    )
    resolved: list[DataFrame] = []
    before = None
    while True:
        written = write_table(rows, f"{folder}/{len(resolved)}")
        resolved.append(written.where(F.col("status").isNotNull()))
        pending = written.where(F.col("status").isNull())
        left = pending.count()
        if left in (0, before):
            break
        before = left
        ancestors = reduce(DataFrame.unionByName, [*resolved, pending]).select(
            F.col("pmnum").alias("anc"),
            F.col("status").alias("a_status"),
            F.col("root_pmnum").alias("a_root"),
            F.col("depth").alias("a_depth"),
            F.col("anc").alias("a_anc"),
        )
        # Broken chains have no depth, which carries over in the sum.
        rows = pending.join(ancestors, "anc").select(
            "pmnum",
            *carry,
            F.col("a_status").alias("status"),
            F.col("a_root").alias("root_pmnum"),
            (F.col("depth") + F.col("a_depth")).alias("depth"),
            F.col("a_anc").alias("anc"),
        )
    loops = pending.withColumn("status", F.lit(CYCLE)).withColumn("depth", F.lit(None).cast("int"))
    return reduce(DataFrame.unionByName, [*resolved, loops]).select(
        "pmnum", "root_pmnum", "depth", "status", *carry
    )


def hierarchy_consistency(pm: DataFrame, pmforecastjp: DataFrame) -> DataFrame:
    """Stored root ancestors of forecast plan rows against the computed roots."""
    stored = pmforecastjp.select("pmnum", "rootancestor").distinct()
    roots = root_ancestors(pm).where(F.col("status") == OK).select(
        "pmnum", F.col("root_pmnum").alias("computed_root")
    )
    joined = stored.join(roots, "pmnum", "left")
    return joined.select(
        "pmnum",
        "rootancestor",
        "computed_root",
        F.coalesce(F.col("computed_root") == F.col("rootancestor"), F.lit(False)).alias("agrees"),
    )


def hierarchy_hours_rollup(pm: DataFrame) -> DataFrame:
    """Members, summed duration and yearly hours of each resolved hierarchy."""
    rated = pm.withColumn("per_year", per_year())
    resolved = root_ancestors(rated, carry=("estdur", "per_year")).where(F.col("status") == OK)
    return resolved.groupBy("root_pmnum").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("estdur").cast("decimal(28,4)").alias("member_estdur"),
        F.coalesce(
            F.sum(F.col("per_year") * F.col("estdur").cast("double")), F.lit(0.0)
        ).alias("hours_per_year"),
    )
