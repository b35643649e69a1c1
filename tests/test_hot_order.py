"""Checks on bookings made up for the test, most of which belong to one work order."""

from __future__ import annotations

from pmforge.operators.bookings import orphan_bookings
from pmforge.sources.tables import SCHEMAS


def test_orphans_beside_a_standing_order(spark):
    orders = spark.createDataFrame([("WO1",), ("WO2",)], "wonum string")
    refs = ["wo1 "] * 5_000 + ["WO2", "GONE", "gone ", None]
    fields = [f.name for f in SCHEMAS["labtrans"].fields]
    rows = [tuple({"labtransid": i, "refwo": ref}.get(f) for f in fields) for i, ref in enumerate(refs)]
    found = orphan_bookings(spark.createDataFrame(rows, SCHEMAS["labtrans"]), orders)
    assert {(r.labtransid, r.refwo) for r in found.collect()} == {(5_001, "GONE"), (5_002, "gone ")}
