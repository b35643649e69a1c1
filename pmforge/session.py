"""Spark session settings the jobs are designed for, and shared folders."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution (runtime broadcast of small
# join sides, coalescing of small shuffle partitions, splitting of skewed
# ones), UTC session time and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Scan splits of 256 MB keep the booking table's tasks few and long enough;
    # shuffles start from many partitions and adaptive execution merges them
    # towards 128 MB, so one setting suits both small and 100 TB inputs.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (deduplicated booking ids, open aggregates) can outgrow
    # executor memory; RocksDB keeps it on local disk, backed up to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "pmforge", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or keep streaming state do so under it,
    so it must be on storage every executor can reach. No other folder is known
    to be, so a session without the setting is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pmforge/{purpose}/{uuid.uuid4().hex}"


# Rows that one task sorts or joins at most, on average.
ROWS_PER_TASK = 500_000


def partitions_for(*tables: DataFrame) -> int:
    """Number of partitions for a shuffle of the rows of stored ``tables``.

    Rows that compress well are large in memory, so partitions merged by their bytes would outgrow a task.
    """
    spark = tables[0].sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(usual, math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK))
