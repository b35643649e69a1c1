"""Upserted tables: the latest batch of a key wins, replays change nothing, NULL is a key."""

from __future__ import annotations

import tempfile

from pmforge.sources.sinks import create_upsert_table, read_upserted, upsert_batch_writer

SCHEMA = "refwo string, bookings bigint"


def _rows(df):
    return sorted((r.refwo or "~", r.bookings) for r in df.collect())


def test_latest_batch_wins_and_replays_are_idempotent(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    create_upsert_table(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert read_upserted(spark, path, ("refwo",)).count() == 0

    write = upsert_batch_writer(path, ("refwo",))
    write(spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], SCHEMA), 0)
    write(spark.createDataFrame([("A", 5), (None, 4)], SCHEMA), 1)
    # A batch replayed after a failure rewrites the same rows.
    write(spark.createDataFrame([("A", 5), (None, 4)], SCHEMA), 1)
    assert _rows(read_upserted(spark, path, ("refwo",))) == [("A", 5), ("B", 2), ("~", 4)]

    only = spark.createDataFrame([("B",)], "refwo string")
    assert _rows(read_upserted(spark, path, ("refwo",), only=only)) == [("B", 2)]


def test_full_batches_bound_how_far_back_a_read_goes(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    create_upsert_table(spark, path, spark.createDataFrame([], SCHEMA).schema)
    write = upsert_batch_writer(path, ("refwo",), full_every=3)
    expected = {}
    for batch in range(8):
        changed = [(f"K{batch}", batch), ("A", batch), (None, -batch)]
        expected |= {key or "~": value for key, value in changed}
        rows = spark.createDataFrame(changed, SCHEMA)
        write(rows, batch)
        if batch == 6:  # replayed after it was stored
            write(rows, batch)
        for known in (None, batch):
            got = read_upserted(spark, path, ("refwo",), batch_id=known, full_every=3)
            assert _rows(got) == sorted(expected.items())
    folders = {f.split("upsert_batch=")[1].split("/")[0] for f in got.inputFiles()}
    assert folders == {"6", "7"}
