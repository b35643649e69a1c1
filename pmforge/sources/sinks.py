"""Writing job results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return a scan of it.

    The write replaces what is at ``path`` (with ``partition_by``, only the
    partitions present in ``df``), so a re-run after a failure gives the
    same table. Reading the table back returns a DataFrame whose lineage
    starts at the written files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# -- keyed tables kept current by a stream ------------------------------------
#
# A streaming aggregation in update mode emits, per micro-batch, the new value
# of every key it touched. Plain parquet cannot update rows in place, so such a
# table is kept as a log: each micro-batch's changed rows go into their own
# ``upsert_batch=<id>`` folder, and readers take each key's row from its
# greatest batch. Every ``FULL_EVERY``th batch stores the current row of every
# key instead, so that no reader has to go further back than that. Writing a
# batch overwrites only its own folder, so a batch that Spark replays after a
# failure rewrites the same rows and nothing is counted twice. A table format
# with ``MERGE`` would replace this.

UPSERT_BATCH = "upsert_batch"
FULL_EVERY = 50


def upsert_batch_writer(path: str, keys: tuple[str, ...], full_every: int = FULL_EVERY):
    """A ``foreachBatch`` function storing each batch's changed rows under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id > 0 and batch_id % full_every == 0:
            log = _log_until(batch.sparkSession, path, batch_id - 1, full_every)
            rows = _latest_rows(log.unionByName(batch.withColumn(UPSERT_BATCH, F.lit(batch_id))), keys)
        rows.write.mode("overwrite").parquet(f"{path}/{UPSERT_BATCH}={batch_id}")

    return write


def create_upsert_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Give an upserted table an empty first batch, so it can be read before any data."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{UPSERT_BATCH}=-1")


def read_upserted(
    spark: SparkSession,
    path: str,
    keys: tuple[str, ...],
    only: DataFrame | None = None,
    batch_id: int | None = None,
    full_every: int = FULL_EVERY,
) -> DataFrame:
    """Current rows of an upserted table: per key, the row of its latest batch.

    A NULL key is a key like any other. The read is one aggregation on the
    keys, partial before the shuffle, so a key updated in many batches is
    folded where its rows are stored. With ``only`` (a DataFrame of key
    columns), rows of other keys are dropped before that aggregation.

    A stream that reads its own table passes the ``batch_id`` it has just
    written, which saves listing the table. Batches before the last two full
    ones are never read and may be deleted.
    """
    if batch_id is None:
        batch_id = _newest_batch(spark, path)
    log = _log_until(spark, path, batch_id, full_every)
    if only is not None:
        log = log.join(only.select(*keys).distinct(), list(keys), "left_semi")
    return _latest_rows(log, keys)


def _newest_batch(spark: SparkSession, path: str) -> int:
    """Greatest batch of a log, from the names of its folders alone."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return max(int(name.removeprefix(f"{UPSERT_BATCH}=")) for name in names if name.startswith(f"{UPSERT_BATCH}="))


def _log_until(spark: SparkSession, path: str, batch_id: int, full_every: int) -> DataFrame:
    """The log up to ``batch_id``, from the last full batch before it.

    ``batch_id`` itself is not taken for that full batch, as it may still be
    being written while another job reads the table.
    """
    start = max(-1, (batch_id - 1) // full_every * full_every)
    folders = [f"{path}/{UPSERT_BATCH}={b}" for b in range(start, batch_id + 1)]
    return spark.read.option("basePath", path).parquet(*folders)


def _latest_rows(log: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != UPSERT_BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(UPSERT_BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
