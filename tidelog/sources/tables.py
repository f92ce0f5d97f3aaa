"""Reading a changelog as a table (last record per key wins).

A changelog holds upserts keyed by ``key``; a null value is a tombstone that
deletes the key.  ``latest_per_key`` keeps each key's newest record and, by
default, drops the key when that record is a tombstone; with
``keep_tombstones=True`` it is log compaction: the result is still a log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "key", order: str = "seq",
                   keep_tombstones: bool = False,
                   value: str = "value") -> DataFrame:
    """Newest record per non-null key, by ``order``.

    Implemented as ``max_by`` over a struct of all columns, which Spark runs
    as a partial (map-side) aggregate: a key with millions of versions costs
    one row per input partition in the shuffle, so hot keys do not skew it.
    The struct keeps a tombstone's null value, so a delete wins over an older
    live value.
    """
    other = [c for c in df.columns if c != key]
    newest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in other]), F.col(order)).alias("_r"))
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in other])
    )
    if not keep_tombstones:
        newest = newest.filter(F.col(value).isNotNull())
    return newest.select(*df.columns)


def as_table(df: DataFrame, key: str = "key", order: str = "seq",
             value: str = "value") -> DataFrame:
    """Read a keyed changelog as a table: the live rows only."""
    return latest_per_key(df, key=key, order=order, keep_tombstones=False, value=value)


def compact_log(df: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """Log compaction: the last record per key, tombstones kept."""
    return latest_per_key(df, key=key, order=order, keep_tombstones=True)


def previous_in_log(order_cols: Sequence[str]) -> Column:
    """Ordering struct for ``max_by``/``min_by`` over several columns."""
    return F.struct(*[F.col(c) for c in order_cols])
