"""Each schedule's latest status, kept current from the stream of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pmforge.operators.status import latest_status as latest_status_of
from pmforge.sources.sinks import create_upsert_table, upsert_batch_writer
from pmforge.sources.tables import normalise_codes
from pmforge.streaming.runner import start

LATEST_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("pmnum", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("changedate", T.TimestampNTZType()),
    ]
)


def latest_status(
    pmstatus_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each schedule's latest status into ``table``, keyed by ``pmnum``.

    The state per schedule is the greatest ``(changedate, status)`` seen so
    far, so changes arriving out of date order never overwrite a later one
    and repeated rows change nothing.
    """
    create_upsert_table(pmstatus_stream.sparkSession, table, LATEST_STATUS_SCHEMA)
    latest = latest_status_of(normalise_codes(pmstatus_stream, "pmstatus"))
    writer = latest.writeStream.outputMode("update").foreachBatch(upsert_batch_writer(table, ("pmnum",)))
    return start(writer, checkpoint, available_now)
