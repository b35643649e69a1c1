"""Reports kept as tables, one result for each run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pmforge.session import checkpoint_root, scratch_folder
from pmforge.sources.sinks import write_table


def _results_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/pmforge/reports/{name}"


def report_path(spark: SparkSession, name: str, run_date: dt.date) -> str:
    """Folder that holds a report's result for ``run_date``."""
    return f"{_results_path(spark, name)}/run_date={run_date}"


def publish_report(
    df: DataFrame,
    name: str,
    run_date: dt.date,
    partition_by: tuple[str, ...] = (),
    in_order: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write ``df`` as the report's result for ``run_date`` and return it.

    ``in_order`` sorts the rows and may drop or rewrite the columns it needed for that. The rows are
    computed into a scratch table first. Only then do they replace the earlier result of that run date,
    so a run that fails on the way leaves it as it was; other run dates are never touched.
    """
    spark = df.sparkSession
    rows = write_table(df, scratch_folder(spark, f"report-rows/{name}"))
    result = in_order(rows) if in_order else rows
    writer = result.write.mode("overwrite")
    if partition_by and not rows.isEmpty():  # without rows there are no partitions to keep the columns in
        writer = writer.partitionBy(*partition_by)
    writer.parquet(report_path(spark, name, run_date))
    return result


def publish_in_place(df: DataFrame, name: str, run_date: dt.date) -> DataFrame:
    """Write ``df`` as the report's result for ``run_date``, rows in the order they have, and return it.

    For large reports: rows are written once, without a scratch table. Spark keeps them apart until all are
    written and only then replaces that run date's partition. The returned rows are worked out anew when used.
    """
    spark = df.sparkSession
    written = Observation()
    dated = df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn("run_date", F.lit(run_date))
    writer = dated.write.mode("overwrite").partitionBy("run_date").option("partitionOverwriteMode", "dynamic")
    writer.parquet(_results_path(spark, name))
    if not written.get["rows"]:  # without rows there is no partition that could replace the earlier one
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(report_path(spark, name, run_date))
    return df


def read_report(spark: SparkSession, name: str, run_date: dt.date, ordered: bool = False) -> DataFrame:
    """The result of a report for ``run_date``; with ``ordered``, its rows in the order they were written."""
    stored = spark.read.parquet(report_path(spark, name, run_date))
    return stored.orderBy("_metadata.file_name", "_metadata.row_index") if ordered else stored
