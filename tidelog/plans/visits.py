"""Visits: what a user does in one go, over all logs.

A user's purchases, colour votes and profile changes are put in order of log time;
a pause of half an hour or more parts two visits.  Both the pause before an
activity and the start of its visit are running aggregates per user
(``tidelog.operators.scan``), so that a user with a third of all activities is
spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import lowercase_text
from tidelog.operators.scan import Running, running, seq_block_width
from tidelog.plans.colours import LANDED_VOTES_SQL, VOTES, valid_votes
from tidelog.plans.profiles import PROFILES
from tidelog.plans.purchases import PURCHASES
from tidelog.sources.logs import read_records

PAUSE_MINUTES = 30
ROWS_PER_BLOCK = 4_000_000
KINDS = ("purchases", "votes", "profile_changes")


def visits(activities: DataFrame, pause_minutes: int = PAUSE_MINUTES,
           rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``user, started, ended, purchases, votes, profile_changes`` per visit.

    ``activities`` has ``user, log_time, seq, kind``; ``kind`` is one of ``KINDS``.
    """
    rows = activities.select("user", "kind", "seq", F.unix_micros("log_time").alias("at"))
    block = F.floor(F.col("at") / F.lit(seq_block_width(rows.select("at"), rows_per_block, "at")))
    order = ["at", "kind", "seq"]
    paused = running(rows, ["user"], order, [Running("before", "max", "at", inclusive=False)], block=block)
    first = F.col("before").isNull() | (F.col("at") - F.col("before") >= pause_minutes * 60_000_000)
    marked = paused.withColumn("start", F.when(first, F.col("at")))
    placed = running(marked, ["user"], order, [Running("visit", "max", "start")], block=block)
    return placed.groupBy("user", "visit").agg(
        F.max("at").alias("last"), *[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
    ).select("user", F.timestamp_micros("visit").alias("started"), F.timestamp_micros("last").alias("ended"), *KINDS)


def user_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of all users; names that differ only in case are one user."""
    bought = read_records(spark, tables_dir, PURCHASES, ["seq", "log_time", "key", "value"]).filter("value is not null")
    changed = read_records(spark, tables_dir, PROFILES, ["seq", "log_time", "key"])
    voted = valid_votes(read_records(spark, tables_dir, VOTES, ["seq", "log_time", "value"]), ("seq", "log_time"))
    named = [rows.filter("key is not null").select(lowercase_text("key").alias("user"), "log_time", "seq")
             for rows in (bought, changed)]
    return visits(reduce(DataFrame.unionByName, [
        rows.select("user", "log_time", "seq", F.lit(kind).alias("kind"))
        for kind, rows in zip(KINDS, (named[0], voted, named[1]))]))


# DuckDB over the landed logs registered as views under their names.
USER_VISITS_SQL = f"""
WITH activity AS (
  SELECT lower(key) AS user, log_time, 'purchase' AS kind
  FROM (SELECT DISTINCT * FROM user_purchases) WHERE key IS NOT NULL AND value IS NOT NULL
  UNION ALL SELECT lower(key), log_time, 'change' FROM (SELECT DISTINCT * FROM user_profiles) WHERE key IS NOT NULL
  UNION ALL SELECT user, log_time, 'vote' FROM ({LANDED_VOTES_SQL})),
paused AS (SELECT *, CASE WHEN log_time - lag(log_time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM activity WINDOW w AS (PARTITION BY user ORDER BY log_time, kind)),
placed AS (SELECT *, sum(fresh) OVER (PARTITION BY user ORDER BY log_time, fresh DESC ROWS UNBOUNDED PRECEDING) AS visit
           FROM paused)
SELECT user, min(log_time) AS started, max(log_time) AS ended, count_if(kind = 'purchase') AS purchases,
       count_if(kind = 'vote') AS votes, count_if(kind = 'change') AS profile_changes
FROM placed GROUP BY user, visit"""
