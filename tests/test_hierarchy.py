"""Root ancestors by pointer jumping against walking each chain in Python."""

from __future__ import annotations

from pyspark.sql import types as T

from pmforge.operators import hierarchy

SCHEMA = T.StructType([T.StructField("pmnum", T.StringType()), T.StructField("parent", T.StringType())])


def walk(rows):
    parent = dict(rows)
    out = {}
    for start in parent:
        seen, cur, steps = {start}, start, 0
        while True:
            p = parent[cur]
            if p is None:
                out[start] = (cur, steps, "OK")
                break
            if p not in parent:
                out[start] = (None, None, "BROKEN")
                break
            if p in seen:
                out[start] = (None, None, "CYCLE")
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def test_chains_breaks_and_loops(spark):
    chain = [(f"C{i}", f"C{i - 1}" if i else None) for i in range(40)]
    rows = chain + [
        ("R", None), ("A", "R"), ("B", "A"),
        ("X", "MISSING"), ("Y", "X"), ("E", ""),
        ("L1", "L2"), ("L2", "L3"), ("L3", "L1"), ("T", "L1"),
        ("SELF", "SELF"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["pmnum"]: (r["root_pmnum"], r["depth"], r["status"])
           for r in hierarchy.root_ancestors(df).collect()}
    assert got == walk(rows)
    assert got["C39"] == ("C0", 39, "OK")
    assert got["T"][2] == "CYCLE" and got["E"][2] == "BROKEN"
