"""Reports on the logs themselves: hot keys, copies, changes, rejects and restatements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.transactions import utc_day
from tidelog.operators.joins import asof_lookup
from tidelog.operators.scan import Running, running, seq_block_width
from tidelog.plans import balances, colours, profiles, words
from tidelog.sources.logs import LOG_SCHEMAS, distinct_records, read_named_log, read_records

ROWS_PER_BLOCK = 4_000_000
TOP_KEYS = 20


def top_keys(keys: DataFrame, log: str, limit: int = TOP_KEYS) -> DataFrame:
    """The most frequent values of ``key``: ``log, rank, key, records, share``."""
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records").alias("total"))
    top = counts.orderBy(F.desc("records"), "key").limit(limit)
    rank = F.row_number().over(Window.partitionBy(F.lit(log)).orderBy(F.desc("records"), "key"))
    return top.crossJoin(F.broadcast(total)).select(  # at most ``limit`` rows beside one
        F.lit(log).alias("log"), rank.alias("rank"), "key", "records", (F.col("records") / F.col("total")).alias("share"))


def landing_copies(records: DataFrame, log: str) -> DataFrame:
    """Per day, the records that landed more than once and their rows beyond the first."""
    once = records.groupBy("seq").agg(utc_day(F.min("log_time")).alias("day"), F.count(F.lit(1)).alias("rows"))
    return once.groupBy("day").agg(
        F.count_if(F.col("rows") > 1).alias("repeated_records"), F.sum(F.col("rows") - 1).alias("extra_copies"),
    ).select(F.lit(log).alias("log"), "day", "repeated_records", "extra_copies")


def profile_changes(changelog: DataFrame, width: int) -> DataFrame:
    """Per day, how many profiles were created, updated, sent again unchanged, and deleted."""
    records = changelog.filter("key is not null").withColumn("_now", F.struct("value"))
    records = running(records, ["key"], ["seq"], [Running("_before", "last", "_now", inclusive=False)],
                      block=F.floor(F.col("seq") / F.lit(width)))
    before, now = F.col("_before.value"), F.col("value")
    return records.groupBy(utc_day(F.col("log_time")).alias("day")).agg(
        F.count_if(now.isNotNull() & before.isNull()).alias("creations"),
        F.count_if(now.isNotNull() & before.isNotNull() & (now != before)).alias("updates"),
        F.count_if(now.isNotNull() & before.isNotNull() & (now == before)).alias("resends"),
        F.count_if(now.isNull() & before.isNotNull()).alias("deletes"))


def version_purchases(purchases: DataFrame, changelog: DataFrame, width: int) -> DataFrame:
    """Purchases per profile record that was current when they were made."""
    seqs = changelog.withColumn("value", F.when(F.col("value").isNotNull(), F.col("seq")))
    found = asof_lookup(purchases.filter("value is not null"), seqs, width=width, found_as="version_seq")
    return (found.filter("version_seq is not null").groupBy("key", "version_seq")
            .agg(F.count(F.lit(1)).alias("purchases")))


def vote_reject_summary(records: DataFrame) -> DataFrame:
    """Rejected and filtered votes per day and reason."""
    votes = colours.parsed_votes(records, ("seq", "log_time", "value")).filter("status <> 'valid'")
    reason = (F.when(F.col("value").isNull(), "null_value").when(F.col("status") == "rejected", "missing_field")
              .when(F.col("value").contains(","), "other_colour").otherwise("no_comma"))
    return votes.groupBy(utc_day(F.col("log_time")).alias("day"), reason.alias("reason"), "status").agg(
        F.count(F.lit(1)).alias("votes"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def overview(live: DataFrame, purchases: DataFrame, votes: DataFrame) -> DataFrame:
    """Each customer's live profile, number of purchases and favourite colour."""
    bought = purchases.filter("key is not null and value is not null").groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))
    customers = live.select("key", F.col("value").alias("profile")).join(bought, "key", "full_outer")
    chosen = colours.latest_vote(votes).select("user", "colour")
    return (customers.join(chosen, F.lower("key") == F.col("user"), "left")
            .select("key", "profile", F.coalesce("purchases", F.lit(0)).alias("purchases"), "colour"))


def restated_balances(rows: DataFrame) -> DataFrame:
    """Balances at the end of each day an account has records dated, as known then and as known now.

    ``rows`` has ``key, amount, time_ms, log_time``.  A record logged after its
    day counts in the closing balance from the day it was logged.
    """
    dated = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time_ms") / 86_400_000).cast("int"))
    days = rows.select("key", "amount", dated.alias("dated"), utc_day(F.col("log_time")).alias("logged"))
    known = F.greatest("dated", "logged")
    both = (days.select("key", "amount", F.explode(F.array(
                F.struct(F.col("dated").alias("day"), F.lit(True).alias("restated")),
                F.struct(known.alias("day"), F.lit(False).alias("restated")))).alias("at"))
            .groupBy("key", "at.day").agg(
                F.sum(F.when(F.col("at.restated"), F.col("amount")).otherwise(0)).alias("restated"),
                F.sum(F.when(~F.col("at.restated"), F.col("amount")).otherwise(0)).alias("closing"),
                F.count_if("at.restated").alias("dated"), F.count_if(~F.col("at.restated")).alias("known")))
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return both.select("key", "day", "dated", F.sum("closing").over(upto).alias("closing_balance"),
                       F.sum("restated").over(upto).alias("restated_balance"),
                       (F.sum("dated").over(upto) - F.sum("known").over(upto)).alias("late_records")) \
        .filter("dated > 0").drop("dated")


def key_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = {name: read_records(spark, tables_dir, name, ["seq", "key"]).filter("key is not null").select("key")
            for name in ("bank_transactions", "user_profiles", "user_purchases")}
    lines = read_records(spark, tables_dir, "text_lines", ["seq", "key", "value"])
    keys["text_lines"] = words.tokens(lines).select(F.col("word").alias("key"))
    votes = read_records(spark, tables_dir, "colour_votes", ["seq", "value"])
    keys["colour_votes"] = colours.valid_votes(votes).select(F.col("user").alias("key"))
    return reduce(DataFrame.unionByName, [top_keys(df, log) for log, df in keys.items()])


def landing_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        landing_copies(read_named_log(spark, tables_dir, log).select("seq", "log_time"), log) for log in LOG_SCHEMAS])


def profile_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_named_log(spark, tables_dir, profiles.PROFILES)
    return profile_changes(distinct_records(log), seq_block_width(log.select("seq"), ROWS_PER_BLOCK))


def version_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = read_records(spark, tables_dir, "user_purchases", ["seq", "key", "value"])
    changelog = read_named_log(spark, tables_dir, profiles.PROFILES).select("seq", "key", "value")
    return version_purchases(purchases, changelog, seq_block_width(changelog.select("seq"), ROWS_PER_BLOCK))


def vote_reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_reject_summary(read_records(spark, tables_dir, colours.VOTES, ["seq", "log_time", "value"]))


def customer_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    changelog = read_named_log(spark, tables_dir, profiles.PROFILES).select("seq", "key", "value")
    purchases = read_records(spark, tables_dir, "user_purchases", ["seq", "key", "value"])
    votes = colours.valid_votes(read_named_log(spark, tables_dir, colours.VOTES).select("seq", "value"))
    return overview(profiles.live_profiles(changelog), purchases, votes)


def balance_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_named_log(spark, tables_dir, balances.TRANSACTIONS)
    return restated_balances(balances.decoded(records, ("seq", "key", "log_time")))
