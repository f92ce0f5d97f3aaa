"""Purchases enriched with user profiles.

Two readings of "the user's profile":

* **as of the purchase**: the profile record with the same key and the
  highest seq not above the purchase's (profiles first on equal seq); a
  tombstone there means the user is deleted.  This is what a live job sees
  when both logs are consumed in log order, and later profile changes never
  revise an earlier purchase (``tidelog.operators.joins.asof_lookup``).
* **final**: the live profile table after the whole changelog, which is
  what a replay against a fully loaded lookup table sees.

Purchases with a null value are dropped; a null key never has a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.enrichment import format_enrichment
from tidelog.operators.joins import asof_lookup, lookup
from tidelog.operators.scan import seq_block_width
from tidelog.plans.profiles import PROFILES, live_profiles
from tidelog.session import run_folder
from tidelog.sources.logs import distinct_records, read_named_log
from tidelog.sources.sinks import read_written, write_log, write_quarantine

PURCHASES = "user_purchases"
ROWS_PER_BLOCK = 4_000_000


def purchases_as_of(purchases: DataFrame, profiles: DataFrame,
                    width: int | None = None) -> DataFrame:
    """``seq, key, value, profile, state``: each purchase with its as-of profile."""
    found = asof_lookup(purchases.select("seq", "key", "value"),
                        profiles.select("seq", "key", "value"), width=width,
                        found_as="profile")
    return found.withColumnRenamed("_state", "state")


def enriched(asof: DataFrame) -> DataFrame:
    """``seq, key, value, matched``: the enriched purchase text."""
    return asof.select("seq", "key", format_enrichment(F.col("value"), F.col("profile")).alias("value"),
                       (F.col("state") == "found").alias("matched"))


def without_profile(asof: DataFrame) -> DataFrame:
    """``seq, key, reason`` of purchases that found no live profile."""
    reason = (F.when(F.col("key").isNull(), F.lit("null_key"))
              .when(F.col("state") == "deleted", F.lit("deleted"))
              .otherwise(F.lit("no_profile_yet")))
    return asof.filter(F.col("state") != "found").select("seq", "key", reason.alias("reason"))


def drift(asof: DataFrame, final: DataFrame) -> DataFrame:
    """Purchases whose as-of profile differs from the key's final profile."""
    both = lookup(asof.select("seq", "key", F.col("profile").alias("asof_profile")), final,
                  found_as="final_profile")
    return both.filter(~F.col("asof_profile").eqNullSafe(F.col("final_profile"))) \
        .select("seq", "key", "asof_profile", "final_profile")


def enriched_with_final(purchases: DataFrame, final: DataFrame, how: str = "left") -> DataFrame:
    """``seq, key, value``: purchases enriched with the final profile table."""
    joined = lookup(purchases.select("seq", "key", "value"), final, how=how, found_as="profile")
    return joined.select("seq", "key", format_enrichment(F.col("value"), F.col("profile")).alias("value"))


def as_processed(purchases: DataFrame, profiles: DataFrame,
                 visibility_lag_ms: int = 2000, width_us: int | None = None) -> DataFrame:
    """Enrichment as a live job with a separately loaded profile copy behaves.

    The copy applies a profile change ``visibility_lag_ms`` after the log
    accepted it, and a purchase is enriched when the log accepts it, so a
    change landing just before a purchase may not be seen yet.  Positions
    are log-time microseconds, then seq; ties go to the profile.
    ``width_us`` cuts log time into blocks of that many microseconds for
    the two-level running aggregate (``None``: one block).
    """
    lag_us = visibility_lag_ms * 1000
    # Position: visibility time, then seq, so changes visible at the same
    # microsecond apply in log order.
    p = purchases.select(F.struct(F.unix_micros("log_time").alias("at"), F.col("seq")).alias("_at"),
                         "seq", "key", "value")
    v = profiles.select(F.struct((F.unix_micros("log_time") + F.lit(lag_us)).alias("at"),
                                 F.col("seq")).alias("_at"), "key", "value")
    found = asof_lookup(p, v, order="_at", width=width_us, block_field="at", found_as="profile")
    return found.select("seq", "key", format_enrichment(F.col("value"), F.col("profile")).alias("value"),
                        (F.col("_state") == "found").alias("matched"))


# ---------------------------------------------------------------- jobs

def _purchases(spark: SparkSession, tables_dir: str, columns=("seq", "key", "value")) -> DataFrame:
    rows = read_named_log(spark, tables_dir, PURCHASES).select(*columns)
    return distinct_records(rows).filter(F.col("value").isNotNull())


def _profiles(spark: SparkSession, tables_dir: str, columns=("seq", "key", "value")) -> DataFrame:
    return distinct_records(read_named_log(spark, tables_dir, PROFILES).select(*columns))


def _final_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live profile table.  Copies of a profile record cannot change
    which record is a key's newest, so the changelog is read without the
    de-duplication shuffle."""
    return live_profiles(read_named_log(spark, tables_dir, PROFILES).select("seq", "key", "value"))


def _width(spark: SparkSession, tables_dir: str) -> int | None:
    seqs = read_named_log(spark, tables_dir, PURCHASES).select("seq").unionByName(
        read_named_log(spark, tables_dir, PROFILES).select("seq"))
    return seq_block_width(seqs, ROWS_PER_BLOCK)


def purchases_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All purchases with the profile current at each, as ``purchases_as_of`` gives them."""
    # Purchases are kept once per seq; copies of a profile record are equal
    # rows at the same position, so they cannot change which version is
    # current and the profile log skips the de-duplication shuffle.
    profiles = read_named_log(spark, tables_dir, PROFILES).select("seq", "key", "value")
    return purchases_as_of(_purchases(spark, tables_dir), profiles, _width(spark, tables_dir))


def enrich_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the purchases once, enrich as of each purchase, and write the
    left log (every purchase) and the inner log (matched ones) from it."""
    out = run_folder(spark, "enrich_purchases")
    left = enriched(purchases_with_profiles(spark, tables_dir))
    write_log(left, f"{out}/enriched_left")
    written = read_written(spark, f"{out}/enriched_left", left)
    write_log(written.filter(F.col("matched")).drop("matched"), f"{out}/enriched_inner")
    return written


def enrich_purchases_left_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(purchases_with_profiles(spark, tables_dir)).drop("matched")


def enrich_purchases_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(purchases_with_profiles(spark, tables_dir)).filter(F.col("matched")).drop("matched")


def purchases_without_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_profile(purchases_with_profiles(spark, tables_dir))


def enrichment_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift(purchases_with_profiles(spark, tables_dir), _final_profiles(spark, tables_dir))


def purchases_final_profile_left_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_with_final(_purchases(spark, tables_dir),
                               _final_profiles(spark, tables_dir), how="left")


def purchases_final_profile_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_with_final(_purchases(spark, tables_dir),
                               _final_profiles(spark, tables_dir), how="inner")


def purchases_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _purchases(spark, tables_dir).filter(F.col("key").isNotNull())
    return rows.groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))


def enrich_purchases_as_processed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = read_named_log(spark, tables_dir, PURCHASES).select("log_time").unionByName(
        read_named_log(spark, tables_dir, PROFILES).select("log_time"))
    width_us = seq_block_width(times.select(F.unix_micros("log_time").alias("at")),
                               ROWS_PER_BLOCK, order="at")
    return as_processed(_purchases(spark, tables_dir, ("seq", "log_time", "key", "value")),
                        _profiles(spark, tables_dir, ("seq", "log_time", "key", "value")),
                        width_us=width_us)


def ingest_user_purchases_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land purchases once per record; records without a payload are quarantined."""
    out = out or run_folder(spark, "ingest_user_purchases")
    records = distinct_records(read_named_log(spark, tables_dir, PURCHASES))
    write_quarantine(records.filter(F.col("value").isNull())
                     .withColumn("reason", F.lit("null_value")), f"{out}/quarantine")
    kept = records.filter(F.col("value").isNotNull())
    write_log(kept, f"{out}/purchases")
    return read_written(spark, f"{out}/purchases", kept)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed logs registered as views under their names.
# The as-of profile is an ASOF LEFT JOIN: the profile record with the greatest
# seq not above the purchase's.

_ASOF = """
WITH p AS (SELECT DISTINCT seq, key, value FROM user_purchases WHERE value IS NOT NULL),
r AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
a AS (SELECT p.seq, p.key, p.value, r.seq AS profile_seq, r.value AS profile
      FROM p ASOF LEFT JOIN r ON p.key = r.key AND p.seq >= r.seq)"""

_FORMAT = """'Purchase=' || value || ',UserInfo=' || coalesce('[' || profile || ']', 'null')"""

ENRICHED_ASOF_SQL = _ASOF + f"""
SELECT seq, key, {_FORMAT} AS value, profile IS NOT NULL AS matched FROM a"""

ENRICHED_ASOF_LEFT_SQL = _ASOF + f"""
SELECT seq, key, {_FORMAT} AS value FROM a"""

ENRICHED_ASOF_INNER_SQL = _ASOF + f"""
SELECT seq, key, {_FORMAT} AS value FROM a WHERE profile IS NOT NULL"""

UNMATCHED_PURCHASES_SQL = _ASOF + """
SELECT seq, key, CASE WHEN key IS NULL THEN 'null_key'
                      WHEN profile_seq IS NULL THEN 'no_profile_yet'
                      ELSE 'deleted' END AS reason
FROM a WHERE profile IS NULL"""

_FINAL = """
WITH p AS (SELECT DISTINCT seq, key, value FROM user_purchases WHERE value IS NOT NULL),
rec AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM rec),
live AS (SELECT key, value FROM ranked WHERE rn = 1 AND value IS NOT NULL)"""

ENRICHED_FINAL_LEFT_SQL = _FINAL + """
SELECT p.seq, p.key, 'Purchase=' || p.value || ',UserInfo=' || coalesce('[' || l.value || ']', 'null') AS value
FROM p LEFT JOIN live l ON p.key = l.key"""

ENRICHED_FINAL_INNER_SQL = _FINAL + """
SELECT p.seq, p.key, 'Purchase=' || p.value || ',UserInfo=[' || l.value || ']' AS value
FROM p JOIN live l ON p.key = l.key"""

ENRICHMENT_DRIFT_SQL = _ASOF.replace("WITH p AS", "WITH live AS (SELECT key, value FROM ("
                                     "SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn "
                                     "FROM (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL)"
                                     ") WHERE rn = 1 AND value IS NOT NULL),\np AS") + """
SELECT a.seq, a.key, a.profile AS asof_profile, l.value AS final_profile
FROM a LEFT JOIN live l ON a.key = l.key
WHERE a.profile IS DISTINCT FROM l.value"""

PURCHASES_PER_USER_SQL = """
SELECT key, count(*) AS purchases
FROM (SELECT DISTINCT seq, key, value FROM user_purchases)
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key"""

LANDED_PURCHASES_SQL = """
SELECT DISTINCT seq, log_time, key, value FROM user_purchases WHERE value IS NOT NULL"""
