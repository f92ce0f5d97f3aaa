"""Writing logs, keyed tables and quarantines.

Every write here overwrites its target folder, so running a job again over
the same input leaves the same files: reruns after a failure are harmless.
Keyed tables are written rebalanced on the key, which clusters each key in
one file group while letting adaptive execution split a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_log(df: DataFrame, path: str, order: Sequence[str] = ("seq",)) -> str:
    """Write records as a log: rows sorted by log position within each file."""
    df.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return path


def write_keyed_table(df: DataFrame, path: str, key: Sequence[str],
                      partition_by: Sequence[str] = ()) -> str:
    """Write a table clustered on ``key`` (one row per key is the caller's job)."""
    out = df.hint("rebalance", *key).sortWithinPartitions(*key)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_quarantine(df: DataFrame, path: str) -> str:
    """Write rejected records, with their reason, for follow-up."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_written(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read back a folder written by this module (schema from ``like`` if given)."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)
