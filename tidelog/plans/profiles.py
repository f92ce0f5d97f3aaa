"""The user-profile changelog: live table, compaction, versions, deletes.

Profiles are keyed by user name (exact, case-sensitive, untrimmed); a null
value is a tombstone that deletes the user.  Records with a null key are
ignored.  Latest-per-key reads are partial ``max_by`` aggregates, so users
with thousands of versions do not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.scan import Running, running, seq_block_width
from tidelog.session import run_folder
from tidelog.sources.logs import distinct_records, read_named_log
from tidelog.sources.sinks import read_written, write_log, write_quarantine
from tidelog.sources.tables import as_table, compact_log

PROFILES = "user_profiles"
ROWS_PER_BLOCK = 4_000_000


def live_profiles(changelog: DataFrame) -> DataFrame:
    """``key, value, seq``: each user's newest profile, deleted users absent."""
    return as_table(changelog.select("key", "value", "seq")).select("key", "value", "seq")


def compacted(changelog: DataFrame) -> DataFrame:
    """``seq, log_time, key, value``: the last record per key, tombstones kept."""
    return compact_log(changelog.select("seq", "log_time", "key", "value")) \
        .select("seq", "log_time", "key", "value")


def versions(changelog: DataFrame, width: int | None = None) -> DataFrame:
    """``key, seq, value, is_delete, next_seq``: each record with the seq of
    the same key's next record (its validity ends there)."""
    rows = changelog.filter(F.col("key").isNotNull()).select(
        "key", "seq", "value", (-F.col("seq")).alias("_back"))
    block = None if width is None else F.floor(F.col("_back") / F.lit(width))
    nexts = running(rows, ["key"], ["_back"], [Running("next_seq", "min", "seq", inclusive=False)],
                    block=block)
    return nexts.select("key", "seq", "value", F.col("value").isNull().alias("is_delete"),
                        "next_seq")


def deleted(changelog: DataFrame) -> DataFrame:
    """``key, deleted_seq, versions`` of users whose newest record is a tombstone.

    ``versions`` counts distinct seqs of live values, so copies of a record
    count once without a de-duplication pass over the whole log: only the
    key and seq of live records reach the distinct aggregation.
    """
    per_key = changelog.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.col("value").isNull(), F.col("seq")).alias("_deleted"),
        F.max("seq").alias("deleted_seq"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("seq"))).alias("versions"))
    return per_key.filter(F.col("_deleted")).select("key", "deleted_seq", "versions")


def _changelog(spark: SparkSession, tables_dir: str,
               columns=("seq", "key", "value")) -> DataFrame:
    return distinct_records(read_named_log(spark, tables_dir, PROFILES).select(*columns))


def _newest_first(spark: SparkSession, tables_dir: str,
                  columns=("seq", "key", "value")) -> DataFrame:
    """The changelog for jobs that keep only each key's newest record.

    Copies of a record are the same row with the same seq, so they cannot
    change which record is newest: these jobs skip the de-duplication
    shuffle and go straight to the per-key partial aggregate.
    """
    return read_named_log(spark, tables_dir, PROFILES).select(*columns)


def live_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_profiles(_newest_first(spark, tables_dir))


def compact_profile_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the changelog into a new folder and read the compacted log."""
    out = run_folder(spark, "compact_profile_log")
    log = compacted(_newest_first(spark, tables_dir, ("seq", "log_time", "key", "value")))
    write_log(log, f"{out}/profiles")
    return read_written(spark, f"{out}/profiles", log)


def profile_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    width = seq_block_width(read_named_log(spark, tables_dir, PROFILES).select("seq"),
                            ROWS_PER_BLOCK)
    return versions(_changelog(spark, tables_dir), width)


def deleted_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deleted(_newest_first(spark, tables_dir))


def ingest_user_profiles_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the changelog once per record, tombstones kept, null keys quarantined."""
    out = out or run_folder(spark, "ingest_user_profiles")
    records = distinct_records(read_named_log(spark, tables_dir, PROFILES))
    write_quarantine(records.filter(F.col("key").isNull())
                     .withColumn("reason", F.lit("null_key")), f"{out}/quarantine")
    kept = records.filter(F.col("key").isNotNull()).withColumn(
        "is_delete", F.col("value").isNull())
    write_log(kept, f"{out}/profiles")
    return read_written(spark, f"{out}/profiles", kept)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed logs registered as views under their names.
# DuckDB's max_by skips null values (it would revive deleted users), so the
# newest record is picked with row_number().

_NEWEST = """
WITH rec AS (SELECT DISTINCT seq, log_time, key, value FROM user_profiles WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM rec)"""

LIVE_PROFILES_SQL = _NEWEST + """
SELECT key, value, seq FROM ranked WHERE rn = 1 AND value IS NOT NULL"""

COMPACTED_PROFILES_SQL = _NEWEST + """
SELECT seq, log_time, key, value FROM ranked WHERE rn = 1"""

PROFILE_VERSIONS_SQL = """
WITH rec AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL)
SELECT key, seq, value, value IS NULL AS is_delete,
       lead(seq) OVER (PARTITION BY key ORDER BY seq) AS next_seq
FROM rec"""

DELETED_PROFILES_SQL = _NEWEST + """
SELECT r.key, r.seq AS deleted_seq,
       (SELECT count(*) FROM rec x WHERE x.key = r.key AND x.value IS NOT NULL) AS versions
FROM ranked r WHERE r.rn = 1 AND r.value IS NULL"""

LANDED_PROFILES_SQL = """
SELECT DISTINCT seq, log_time, key, value, value IS NULL AS is_delete
FROM user_profiles WHERE key IS NOT NULL"""
