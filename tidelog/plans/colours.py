"""Favourite colour: users' latest valid vote, counted per colour.

A vote line is ``user,colour``; it is valid when the colour, lower-cased, is
exactly red, green or blue (``tidelog.functions.votes``).  Valid votes are
re-keyed by user and read as a table (the latest vote per user wins), then
regrouped by colour and counted.  Regrouping a table retracts: when a user
changes colour the old colour loses one, so a colour can fall to zero and
keeps its row.

Votes per user and users per colour are partial aggregates, so hot users
and the three colour groups do not skew the shuffle; the running updates use
the two-level running aggregate of ``tidelog.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.transactions import instant_literal
from tidelog.functions.votes import vote_parts
from tidelog.operators.scan import Running, running, seq_block_width
from tidelog.operators.sketches import approx_distinct
from tidelog.session import run_folder
from tidelog.sources.logs import distinct_records, read_named_log
from tidelog.sources.sinks import read_written, write_keyed_table, write_quarantine
from tidelog.sources.tables import latest_per_key

VOTES = "colour_votes"
ROWS_PER_BLOCK = 4_000_000
AS_OF = "2026-03-16T00:00:00Z"


# ---------------------------------------------------------------- plans

def parsed_votes(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``keep`` columns plus ``user, colour, status, reason`` per record."""
    p = vote_parts(F.col("value"))
    return records.select(*keep, *[p[k].alias(k) for k in ("user", "colour", "status", "reason")])


def valid_votes(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``keep`` columns plus ``user, colour`` of valid votes."""
    return parsed_votes(records, keep).filter(F.col("status") == "valid") \
        .select(*keep, "user", "colour")


def vote_rejects(records: DataFrame) -> DataFrame:
    """``seq, value, reason`` of votes that cannot be parsed at all."""
    return parsed_votes(records, ("seq", "value")).filter(F.col("status") == "rejected") \
        .select("seq", "value", "reason")


def latest_vote(votes: DataFrame) -> DataFrame:
    """``user, colour, seq``: each user's valid vote with the highest seq."""
    return latest_per_key(votes.select("user", "colour", "seq"), key="user",
                          value="colour").select("user", "colour", "seq")


def colour_counts(votes: DataFrame) -> DataFrame:
    """``colour, count``: users whose latest valid vote is the colour, as text.

    Every colour with at least one valid vote has a row, zero included.
    """
    current = latest_vote(votes).groupBy("colour").agg(F.count(F.lit(1)).alias("n"))
    seen = votes.groupBy("colour").agg(F.lit(0).cast("bigint").alias("n"))
    return current.unionByName(seen).groupBy("colour").agg(F.sum("n").alias("n")) \
        .select("colour", F.col("n").cast("string").alias("count"))


def colour_deltas(votes: DataFrame, width: int | None = None) -> DataFrame:
    """``seq, sub, colour, delta``: what each valid vote does to the counts.

    A user's previous colour comes from a running "last" per user.  A change
    gives ``sub 0`` -1 on the old colour and ``sub 1`` +1 on the new; a first
    vote only the +1; a repeat of the current colour a single 0.  Both rows
    come from one pass over the votes (one window, then ``inline``).
    """
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    prev = running(votes.select("seq", "user", "colour"), ["user"], ["seq"],
                   [Running("previous", "last", "colour", inclusive=False)], block=block)
    changed = F.col("previous").isNotNull() & (F.col("previous") != F.col("colour"))
    raised = F.struct(F.lit(1).alias("sub"), F.col("colour").alias("colour"),
                      F.when(F.col("previous").isNull() | changed, F.lit(1)).otherwise(F.lit(0))
                      .cast("bigint").alias("delta"))
    lowered = F.struct(F.lit(0).alias("sub"), F.col("previous").alias("colour"),
                       F.lit(-1).cast("bigint").alias("delta"))
    rows = F.when(changed, F.array(lowered, raised)).otherwise(F.array(raised))
    return prev.select("seq", F.inline(rows))


def colour_updates(votes: DataFrame, width: int | None = None) -> DataFrame:
    """``seq, sub, colour, count``: the colour counts each vote emits, in order."""
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    counted = running(colour_deltas(votes, width), ["colour"], ["seq", "sub"],
                      [Running("n", "sum", "delta")], block=block)
    return counted.select("seq", F.col("sub").cast("int").alias("sub"), "colour",
                          F.col("n").cast("string").alias("count"))


def colour_changelog(votes: DataFrame, commit_seconds: int = 30) -> DataFrame:
    """Keyed upserts a continuously running colour job publishes per commit.

    For each commit interval of log time in which a colour was touched, one
    update with the colour's count as of the interval's end.  ``votes``
    must carry ``log_time``.
    """
    deltas = colour_deltas(votes).join(votes.select("seq", "log_time"), "seq")
    commit = F.floor(F.unix_micros("log_time") / F.lit(commit_seconds * 1_000_000))
    per_commit = deltas.groupBy("colour", commit.alias("commit_id")).agg(F.sum("delta").alias("d"))
    w = Window.partitionBy("colour").orderBy("commit_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_commit.select(
        "commit_id",
        F.timestamp_micros((F.col("commit_id") + 1) * F.lit(commit_seconds * 1_000_000)).alias("commit_time"),
        "colour", F.sum("d").over(w).cast("string").alias("count"))


def distinct_voters(votes: DataFrame) -> DataFrame:
    return votes.agg(approx_distinct("user").alias("voters"))


# ---------------------------------------------------------------- jobs

def _records(spark: SparkSession, tables_dir: str, columns=("seq", "value")) -> DataFrame:
    return distinct_records(read_named_log(spark, tables_dir, VOTES).select(*columns))


def _width(spark: SparkSession, tables_dir: str) -> int | None:
    return seq_block_width(read_named_log(spark, tables_dir, VOTES).select("seq"), ROWS_PER_BLOCK)


def parse_colour_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_votes(_records(spark, tables_dir)).select("seq", "user", "colour", "status")


def colour_vote_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_rejects(_records(spark, tables_dir))


def ingest_colour_votes_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land valid votes re-keyed by user; rejects go to a quarantine."""
    out = out or run_folder(spark, "ingest_colour_votes")
    records = _records(spark, tables_dir, ("seq", "log_time", "value"))
    write_quarantine(vote_rejects(records), f"{out}/quarantine")
    votes = valid_votes(records, keep=("seq", "log_time"))
    write_keyed_table(votes, f"{out}/votes", ["user"])
    return read_written(spark, f"{out}/votes", votes)


def _keyed_vote_log(spark: SparkSession, tables_dir: str, out: str,
                    columns=("seq", "value")) -> DataFrame:
    """Write valid votes keyed by user to an intermediate log and read it back.

    The jobs reading this log keep each user's newest vote, which copies of
    a record (equal rows at the same seq) cannot change, so the votes skip
    the de-duplication shuffle; the quarantine keeps one row per record.
    """
    records = read_named_log(spark, tables_dir, VOTES).select(*columns)
    write_quarantine(vote_rejects(_records(spark, tables_dir)), f"{out}/quarantine")
    votes = valid_votes(records, keep=tuple(c for c in columns if c != "value"))
    write_keyed_table(votes, f"{out}/votes_by_user", ["user"])
    return read_written(spark, f"{out}/votes_by_user", votes)


def favourite_colour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish colour counts: votes re-keyed by user through an intermediate
    log, read back as a table, regrouped by colour; written keyed by colour."""
    out = run_folder(spark, "favourite_colour")
    votes = _keyed_vote_log(spark, tables_dir, out)
    counts = colour_counts(votes)
    write_keyed_table(counts, f"{out}/colours", ["colour"])
    return read_written(spark, f"{out}/colours", counts)


def favourite_colour_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    # Newest vote per user only: copies of a record need not be removed.
    records = read_named_log(spark, tables_dir, VOTES) \
        .filter(F.col("log_time") < instant_literal(as_of)).select("seq", "value")
    return colour_counts(valid_votes(records))


def favourite_colour_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_updates(valid_votes(_records(spark, tables_dir)), _width(spark, tables_dir))


def favourite_colour_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    votes = valid_votes(_records(spark, tables_dir, ("seq", "log_time", "value")),
                        keep=("seq", "log_time"))
    return colour_changelog(votes)


def latest_vote_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid votes through a user-keyed intermediate log, read back as a table."""
    out = run_folder(spark, "latest_vote_per_user")
    return latest_vote(_keyed_vote_log(spark, tables_dir, out))


def distinct_voters_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a vote add no voter, so the records need no de-duplication.
    records = read_named_log(spark, tables_dir, VOTES).select("seq", "value")
    return distinct_voters(valid_votes(records))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed logs registered as views under their names.

_PARSED_VOTES = """
WITH rec AS (SELECT DISTINCT seq, log_time, value FROM colour_votes),
f AS (SELECT seq, log_time, value,
             CASE WHEN value IS NULL THEN NULL
                  WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
      FROM rec),
parsed AS (
  SELECT seq, log_time, value,
         CASE WHEN len(fields) >= 2 THEN lower(replace(fields[1], chr(304), 'i' || chr(775))) END AS user,
         CASE WHEN len(fields) >= 2 THEN lower(replace(fields[2], chr(304), 'i' || chr(775))) END AS colour,
         CASE WHEN value IS NULL THEN 'rejected'
              WHEN strpos(value, ',') > 0 AND len(fields) < 2 THEN 'rejected'
              WHEN strpos(value, ',') = 0 THEN 'filtered'
              WHEN lower(fields[2]) IN ('red', 'green', 'blue') THEN 'valid'
              ELSE 'filtered' END AS status
  FROM f)"""

PARSED_VOTES_SQL = _PARSED_VOTES + """
SELECT seq, user, colour, status FROM parsed"""

VOTE_REJECTS_SQL = _PARSED_VOTES + """
SELECT seq, value, CASE WHEN value IS NULL THEN 'null_value' ELSE 'missing_field' END AS reason
FROM parsed WHERE status = 'rejected'"""

LANDED_VOTES_SQL = _PARSED_VOTES + """
SELECT seq, log_time, user, colour FROM parsed WHERE status = 'valid'"""

LATEST_VOTES_SQL = _PARSED_VOTES + """,
ranked AS (SELECT user, colour, seq, row_number() OVER (PARTITION BY user ORDER BY seq DESC) AS rn
           FROM parsed WHERE status = 'valid')
SELECT user, colour, seq FROM ranked WHERE rn = 1"""

COLOUR_COUNTS_SQL = _PARSED_VOTES + """,
ranked AS (SELECT user, colour, row_number() OVER (PARTITION BY user ORDER BY seq DESC) AS rn
           FROM parsed WHERE status = 'valid'),
colours AS (SELECT DISTINCT colour FROM parsed WHERE status = 'valid')
SELECT c.colour, CAST(count(r.user) AS VARCHAR) AS count
FROM colours c LEFT JOIN ranked r ON r.colour = c.colour AND r.rn = 1
GROUP BY c.colour"""

COLOUR_COUNTS_AS_OF_SQL = COLOUR_COUNTS_SQL.replace(
    "FROM colour_votes)", "FROM colour_votes WHERE log_time < TIMESTAMPTZ '2026-03-16 00:00:00+00')")

COLOUR_UPDATES_SQL = _PARSED_VOTES + """,
v AS (SELECT seq, user, colour, lag(colour) OVER (PARTITION BY user ORDER BY seq) AS prev
      FROM parsed WHERE status = 'valid'),
d AS (SELECT seq, 0 AS sub, prev AS colour, -1 AS delta FROM v WHERE prev IS NOT NULL AND prev <> colour
      UNION ALL
      SELECT seq, 1 AS sub, colour, CASE WHEN prev IS NULL OR prev <> colour THEN 1 ELSE 0 END FROM v)
SELECT seq, CAST(sub AS INTEGER) AS sub, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY seq, sub
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS count
FROM d"""
