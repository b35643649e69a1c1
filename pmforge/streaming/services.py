"""Alerts for due services that nobody worked on, kept current as labour bookings stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pmforge.functions import date_bound
from pmforge.operators.actuals import work_bookings
from pmforge.sources.sinks import create_upsert_table, read_upserted, upsert_batch_writer
from pmforge.sources.tables import normalise_codes
from pmforge.streaming.runner import start

GRACE_DAYS = 14
KEYS = ("pmnum", "due_date")
SERVICES_SCHEMA = T.StructType(
    [
        T.StructField("pmnum", T.StringType()),
        T.StructField("due_date", T.TimestampNTZType()),
        T.StructField("missed", T.BooleanType()),
    ]
)


def _fortnight(moment: str) -> F.Column:
    return F.floor(F.unix_date(F.to_date(moment)) / GRACE_DAYS).cast("int")


def _alert_time() -> F.Column:
    return F.timestamp_add("DAY", F.lit(GRACE_DAYS), "due_date")


def served_due_dates(labtrans: DataFrame, orders: DataFrame, due: DataFrame) -> DataFrame:
    """Due dates near which work was booked on an order of their schedule, and entered in time.

    The work lies at most ``GRACE_DAYS`` before or after the due date, and was entered by the end of these
    days. Bookings meet the due dates of their own and the neighbouring fortnights only; of those that
    tell the same moment, the one entered first decides.
    """
    worked = (
        work_bookings(labtrans)
        .join(orders.select(F.col("wonum").alias("refwo"), "pmnum"), "refwo")
        .groupBy("pmnum", "transdate").agg(F.min("enterdate").alias("enterdate"))
        .withColumn("fortnight", _fortnight("transdate"))
    )
    own = _fortnight("due_date")
    near = due.select(*KEYS, F.explode(F.sequence(own - 1, own + 1)).alias("fortnight"))
    return (
        worked.join(near, ["pmnum", "fortnight"])
        .where(
            (F.col("transdate") >= F.timestamp_add("DAY", F.lit(-GRACE_DAYS), "due_date"))
            & (F.col("transdate") <= _alert_time())
            & (F.col("enterdate") <= _alert_time())
        )
        .select(*KEYS)
        .distinct()
    )


def missed_services(
    labtrans_stream: DataFrame, workorder: DataFrame, due: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep in ``table`` which of the ``due`` dates no booking of the stream serves.

    The first micro-batch lists all due dates, and each clears those that its bookings serve. A booking
    that arrives late clears its due dates too, if it was entered in time. Clearing a date again changes
    nothing, so redelivered bookings and replayed batches need no state. ``due`` may reach into the
    future; :func:`missed_service_alerts` tells what is missed at a given date.
    """
    create_upsert_table(labtrans_stream.sparkSession, table, SERVICES_SCHEMA)
    orders = workorder.where(F.col("pmnum").isNotNull())
    store = upsert_batch_writer(table, KEYS)

    def update(bookings: DataFrame, batch_id: int) -> None:
        served = served_due_dates(normalise_codes(bookings, "labtrans"), orders, due).withColumn("missed", F.lit(False))
        if batch_id == 0:
            served = due.join(served, list(KEYS), "left").select(*KEYS, F.col("missed").isNull().alias("missed"))
        store(served, batch_id)

    return start(labtrans_stream.writeStream.foreachBatch(update), checkpoint, available_now)


def missed_service_alerts(spark: SparkSession, table: str, as_of: dt.date) -> DataFrame:
    """Due dates that were still without work when their alert time came, until ``as_of``."""
    missed = read_upserted(spark, table, KEYS).where("missed").select(*KEYS, _alert_time().alias("alert_time"))
    return missed.where(F.col("alert_time") <= date_bound(as_of))
