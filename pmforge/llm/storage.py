"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    What follows starts from the written files: nothing before them runs
    twice, and losing an executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_column: str, text_column: str) -> Column:
    """Identity of a document row: its id with a hash of its text.

    Rows that repeat an id with another text stay apart, exact repeats share
    one key, and null ids compare equal inside the struct.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
