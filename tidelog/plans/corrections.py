"""Correcting an enriched purchase log that has already been written.

Two things are learned only after a purchase was enriched: that the user has
been deleted, so the profile text must go from the log, and that a user's first
profile came after the purchase, so it can be completed.  Neither adds or
removes purchases.

The log lies in chunks of neighbouring positions, with an index that says which
chunks hold purchases of a key, with and without a profile.  A correction looks
its keys up there, rewrites the chunks found and no others, and swaps the log's
manifest at the end.  Done again, it finds nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.enrichment import format_enrichment
from tidelog.operators.scan import seq_block_width
from tidelog.plans.profiles import PROFILES
from tidelog.plans.purchases import ENRICHED_ASOF_LEFT_SQL, PURCHASES, purchases_with_profiles
from tidelog.session import run_folder
from tidelog.sources.buckets import BucketTable, hash_bucket, range_bucket
from tidelog.sources.logs import read_named_log

ROWS_PER_CHUNK = 500_000

# ``purchase_chars``: how much of the value is the purchase, so that the rest can be replaced.
ENRICHED_LOG = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("matched", T.BooleanType()), T.StructField("profile_seq", T.LongType()),
    T.StructField("purchase_chars", T.IntegerType())])
CHUNKS_OF_KEYS = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("chunk", T.IntegerType()),
    T.StructField("matched", T.BooleanType()), T.StructField("first_seq", T.LongType())])


class EnrichedLog:
    """An enriched purchase log under ``folder`` in chunks of ``width`` positions."""

    def __init__(self, spark: SparkSession, folder: str, width: int) -> None:
        self.chunk = range_bucket("seq", width)
        self.log = BucketTable(spark, f"{folder}/log", ENRICHED_LOG, self.chunk)
        self.index = BucketTable(spark, f"{folder}/index", CHUNKS_OF_KEYS, hash_bucket("key", buckets=256))

    def _entries(self, rows: DataFrame) -> DataFrame:
        return (rows.filter("key is not null").groupBy("key", self.chunk.alias("chunk"), "matched")
                .agg(F.min("seq").alias("first_seq")))

    def write(self, purchases: DataFrame) -> None:
        """Write the log from purchases with their ``profile`` and ``state`` (``purchases_as_of``)."""
        self.log.replace(purchases.select(
            "seq", "key", format_enrichment(F.col("value"), F.col("profile")).alias("value"),
            (F.col("state") == "found").alias("matched"), F.lit(None).cast("long").alias("profile_seq"),
            F.char_length("value").alias("purchase_chars")), set(), 0)
        self.index.replace(self._entries(self.log.read()), set(), 0)

    def correct(self, corrections: DataFrame, matched: bool) -> set[int]:
        """Give purchases another profile text; returns the chunks rewritten.

        ``corrections`` has one row per key: ``key, before, profile, _profile_seq``.  It
        holds for the key's purchases below ``before`` that were found with a profile
        or without one, as ``matched`` says.  A null ``profile`` leaves none.
        """
        keys = self.index.touched(corrections)
        known = self.index.read(keys)
        found = known.filter(F.col("matched") == matched).join(corrections, "key").filter("first_seq < before") \
            .select("key", "chunk").distinct().persist()
        chunks = {r[0] for r in found.select("chunk").distinct().collect()}  # numbers of chunks only
        if chunks:
            version = self.log.versions()[-1][0] + 1
            rows = self.log.read(chunks).join(corrections, "key", "left")
            hit = (F.col("matched") == matched) & (F.col("seq") < F.col("before"))
            purchase = F.expr("substring(value, length('Purchase=') + 1, purchase_chars)")
            new = {"value": format_enrichment(purchase, F.col("profile")), "matched": F.col("profile").isNotNull(),
                   "profile_seq": F.col("_profile_seq")}
            rows = rows.select("seq", "key", "purchase_chars", *[
                F.when(hit, column).otherwise(F.col(name)).alias(name) for name, column in new.items()])
            self.log.replace(rows, chunks, version)
            # The index follows the log: if it is behind after a failure, the correction is found and made again.
            changed = self._entries(self.log.read(chunks)).join(found, ["key", "chunk"], "left_semi")
            self.index.replace(known.join(found, ["key", "chunk"], "left_anti").unionByName(changed), keys, version)
        found.unpersist()
        return chunks

    def erase_deleted(self, changelog: DataFrame) -> list[str]:
        """Erase the profile text of users who were deleted after their purchases.

        Files that this run has written and replaced are deleted.  Returns those of
        earlier runs that still hold erased text, for the log's owner to delete.
        """
        deletions = changelog.filter("key is not null and value is null").groupBy("key").agg(F.max("seq").alias("before"))
        self.correct(deletions.select("key", "before", F.lit(None).cast("string").alias("profile"),
                                      F.lit(None).cast("long").alias("_profile_seq")), matched=True)
        self.log.drop_replaced(keep=1)
        return self.log.replaced()

    def complete_late(self, changelog: DataFrame) -> None:
        """Complete purchases made before their user's first profile, unless the user was ever deleted."""
        firsts = changelog.filter("key is not null").groupBy("key").agg(
            F.min("seq").alias("before"), F.min_by("value", "seq").alias("profile"),
            F.count_if(F.col("value").isNull()).alias("_deletions"))
        self.correct(firsts.filter("_deletions = 0").select(
            "key", "before", "profile", F.col("before").alias("_profile_seq")), matched=False)


# ---------------------------------------------------------------- jobs

def _written_log(spark: SparkSession, tables_dir: str, job: str) -> tuple[EnrichedLog, DataFrame]:
    """The left enriched log, written anew, and the profile changelog."""
    purchases = purchases_with_profiles(spark, tables_dir)
    log = EnrichedLog(spark, run_folder(spark, job), seq_block_width(
        read_named_log(spark, tables_dir, PURCHASES).select("seq"), ROWS_PER_CHUNK))
    log.write(purchases)
    return log, read_named_log(spark, tables_dir, PROFILES).select("seq", "key", "value")


def erase_deleted_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched purchase log without profile text of users deleted since."""
    log, changelog = _written_log(spark, tables_dir, "erase_deleted_profiles")
    log.erase_deleted(changelog)
    return log.log.read().select("seq", "key", "value")


def complete_late_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched purchase log, completed with first profiles that came after a purchase."""
    log, changelog = _written_log(spark, tables_dir, "complete_late_profiles")
    log.complete_late(changelog)
    return log.log.read().select("seq", "key", "value", "profile_seq")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed logs registered as views under their names.

ERASED_PURCHASES_SQL = f"""
WITH gone AS (SELECT key, max(seq) AS seq FROM user_profiles WHERE value IS NULL AND key IS NOT NULL GROUP BY key),
bought AS (SELECT DISTINCT seq, value AS purchase FROM user_purchases)
SELECT l.seq, l.key, CASE WHEN g.seq > l.seq THEN 'Purchase=' || b.purchase || ',UserInfo=null' ELSE l.value END AS value
FROM ({ENRICHED_ASOF_LEFT_SQL}) l JOIN bought b ON b.seq = l.seq LEFT JOIN gone g ON g.key = l.key"""

COMPLETED_PURCHASES_SQL = f"""
WITH firsts AS (SELECT key, min(seq) AS seq, arg_min(value, seq) AS profile FROM user_profiles
                WHERE key IS NOT NULL GROUP BY key HAVING count(*) = count(value)),
bought AS (SELECT DISTINCT seq, value AS purchase FROM user_purchases)
SELECT l.seq, l.key, CASE WHEN f.seq > l.seq THEN 'Purchase=' || b.purchase || ',UserInfo=[' || f.profile || ']'
                          ELSE l.value END AS value, CASE WHEN f.seq > l.seq THEN f.seq END AS profile_seq
FROM ({ENRICHED_ASOF_LEFT_SQL}) l JOIN bought b ON b.seq = l.seq LEFT JOIN firsts f ON f.key = l.key"""
