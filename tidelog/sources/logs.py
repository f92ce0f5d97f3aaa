"""Landed keyed logs: declared schemas and record-level reads.

A log landed from a keyed message topic has one row per record:
``seq`` (position in the log, higher is later), ``log_time`` (when the log
accepted it), ``key`` and ``value`` as UTF-8 text.  A record landed twice
repeats its whole row, ``seq`` included, so ``seq`` identifies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("log_time", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# Transactions carry the sender's message id; a retry repeats it.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("log_time", T.TimestampType(), False),
    T.StructField("msg_id", T.StringType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

LOG_SCHEMAS = {
    "text_lines": RECORD_SCHEMA,
    "colour_votes": RECORD_SCHEMA,
    "user_profiles": RECORD_SCHEMA,
    "user_purchases": RECORD_SCHEMA,
    "bank_transactions": TRANSACTION_SCHEMA,
}


def log_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA,
             source: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read a landed log with its declared schema (no inference) from files of format ``source``."""
    return spark.read.schema(schema).format(source).options(**(options or {})).load(path)


def read_named_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_log(spark, log_path(tables_dir, name), LOG_SCHEMAS[name])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: drop the whole-row copies a re-landing added.

    Copies repeat the whole row and ``seq`` is unique per record, so distinct
    rows are distinct records, and the shuffle is even whatever the key skew.
    Project the columns a job needs before calling this, so the shuffle
    carries only those.
    """
    return df.distinct()


def read_records(spark: SparkSession, tables_dir: str, name: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Read a named log, keep ``columns`` (all by default), one row per seq."""
    df = read_named_log(spark, tables_dir, name)
    if columns is not None:
        df = df.select(*columns)
    return distinct_records(df)
