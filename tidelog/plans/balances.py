"""Account balances from the transaction log.

A transaction record is keyed by account and carries a JSON payload with an
amount and the instant the money moved (``tidelog.functions.transactions``).
A balance folds an account's decoded records into a count, a 64-bit sum of
amounts and the latest of the epoch and the record instants; it is published
as compact JSON ``{"count":C,"balance":B,"time":"T"}``.  Records with a null
key are skipped; undecodable ones are rejects with a reason.

Decoding happens before the copies a re-landing added are dropped, so the
de-duplication shuffle carries a few numeric columns instead of the JSON.
Totals are partial aggregates, so a hot account costs one row per input
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.transactions import (balance_json, decode_payloads, instant_literal,
                                            utc_day)
from tidelog.operators.scan import Running, running, seq_block_width
from tidelog.operators.sketches import approx_quantiles
from tidelog.session import run_folder
from tidelog.sources.buckets import BucketTable, hash_bucket
from tidelog.sources.logs import distinct_records, read_named_log
from tidelog.sources.sinks import read_written, write_keyed_table

TRANSACTIONS = "bank_transactions"
ROWS_PER_BLOCK = 4_000_000
AS_OF = "2026-03-16T00:00:00Z"


# ---------------------------------------------------------------- decoding

def with_decoded(records: DataFrame, keep: tuple[str, ...] = ("seq", "key")) -> DataFrame:
    """``keep`` columns plus ``amount``, ``time_ms`` and ``reason`` (null when
    the payload decodes)."""
    return decode_payloads(records.select(*keep, "value")).select(
        *keep, "amount", "time_ms", "reason")


def decoded(records: DataFrame, keep: tuple[str, ...] = ("seq", "key")) -> DataFrame:
    """Records with a non-null key that decode, one row per ``seq``.

    Whether a record decodes is an aggregate of its copies, not a grouping
    column: a filter on it stays above the aggregate, where one on ``reason``
    would move down to the scan and repeat the decoding for each of its parts.
    """
    rows = with_decoded(records.filter(F.col("key").isNotNull()), keep)
    return (rows.groupBy(*keep, "amount", "time_ms").agg(_rejected().alias("_rejected"))
            .filter(F.col("_rejected") == 0).drop("_rejected"))


def _rejected() -> Column:
    return F.max(F.col("reason").isNotNull().cast("int"))


def rejects(records: DataFrame) -> DataFrame:
    """``seq, key, value, reason`` of non-null-key records that do not decode."""
    rows = decode_payloads(records.filter(F.col("key").isNotNull()).select("seq", "key", "value"))
    return (rows.groupBy("seq", "key", "value", "reason").agg(_rejected().alias("_rejected"))
            .filter(F.col("_rejected") == 1).drop("_rejected"))


def reject_summary(reject_rows: DataFrame) -> DataFrame:
    return reject_rows.groupBy("key", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"))


def first_of_each_message(records: DataFrame) -> DataFrame:
    """Drop sender retries: per non-null ``msg_id`` only the lowest ``seq``.

    Records without a message id are all kept (once per ``seq``).  The
    per-id minimum is a partial aggregate, so an id resent many times does
    not skew the shuffle; it also removes re-landed copies.
    """
    cols = [c for c in records.columns if c != "msg_id"]
    with_id = records.filter(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(
        F.min_by(F.struct(*cols), F.col("seq")).alias("_r")).select("msg_id", "_r.*")
    without_id = distinct_records(records.filter(F.col("msg_id").isNull()))
    return with_id.select(*records.columns).unionByName(without_id.select(*records.columns))


# ---------------------------------------------------------------- balances

def balance_totals(rows: DataFrame) -> DataFrame:
    """``key, count, balance, time_ms`` per account from decoded rows."""
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"),
        F.greatest(F.max("time_ms"), F.lit(0)).cast("bigint").alias("time_ms"))


def balance_records(totals: DataFrame) -> DataFrame:
    """``key, value``: the compact JSON of each account's totals."""
    return totals.select("key", balance_json(F.col("count"), F.col("balance"),
                                             F.col("time_ms")).alias("value"))


def balance_state(totals: DataFrame) -> DataFrame:
    """``key, count, balance, time``: totals typed, time cut to milliseconds."""
    return totals.select("key", "count", "balance",
                         F.timestamp_millis("time_ms").alias("time"))


def balance_updates(rows: DataFrame, width: int | None = None) -> DataFrame:
    """``seq, key, value``: the account's JSON after each record in log order."""
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    run = running(rows, ["key"], ["seq"], [
        Running("_count", "count", "seq"), Running("_balance", "sum", "amount"),
        Running("_time", "max", "time_ms")], block=block)
    return run.select("seq", "key", balance_json(
        F.col("_count"), F.col("_balance"), F.greatest(F.col("_time"), F.lit(0))).alias("value"))


def late_records(rows: DataFrame, width: int | None = None) -> DataFrame:
    """Records dated before an earlier-logged record of the same account.

    ``prior_ms`` is the latest instant among the account's earlier records
    (the epoch when none, or all are before it).
    """
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    run = running(rows, ["key"], ["seq"], [Running("_prior", "max", "time_ms", inclusive=False)],
                  block=block)
    prior = F.greatest(F.coalesce(F.col("_prior"), F.lit(0)), F.lit(0)).cast("bigint")
    return run.select("seq", "key", "time_ms", prior.alias("prior_ms")) \
        .filter(F.col("time_ms") < F.col("prior_ms")) \
        .withColumn("lag_ms", F.col("prior_ms") - F.col("time_ms"))


def running_low(rows: DataFrame, width: int | None = None) -> DataFrame:
    """Per account: lowest running balance, first seq reaching it, final balance."""
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    run = running(rows, ["key"], ["seq"], [Running("_bal", "sum", "amount")], block=block)
    return run.groupBy("key").agg(
        F.min("_bal").alias("low_balance"),
        F.min_by("seq", F.struct("_bal", "seq")).alias("low_seq"),
        F.sum("amount").alias("final_balance"))


def daily_snapshots(rows: DataFrame) -> DataFrame:
    """Per account and active UTC day: totals over records up to that day.

    Days are aggregated first (partial aggregates); the cumulative window then
    runs over at most one row per day per account.
    """
    per_day = rows.groupBy("key", utc_day(F.col("log_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("time_ms").alias("t"))
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "key", "day", F.sum("n").over(w).alias("count"), F.sum("s").over(w).alias("balance"),
        F.timestamp_millis(F.greatest(F.max("t").over(w), F.lit(0))).alias("time"))


def balance_changelog(rows: DataFrame, commit_seconds: int = 30) -> DataFrame:
    """Keyed upserts a continuously running balance job publishes per commit.

    For each commit interval of log time in which an account changed, one
    update with the account's absolute totals as of the interval's end.
    """
    commit = F.floor(F.unix_micros("log_time") / F.lit(commit_seconds * 1_000_000))
    per_commit = rows.groupBy("key", commit.alias("commit_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("time_ms").alias("t"))
    w = Window.partitionBy("key").orderBy("commit_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_commit.select(
        "commit_id",
        F.timestamp_micros((F.col("commit_id") + 1) * F.lit(commit_seconds * 1_000_000)).alias("commit_time"),
        "key", balance_json(F.sum("n").over(w), F.sum("s").over(w),
                            F.greatest(F.max("t").over(w), F.lit(0))).alias("value"))


def top_accounts(totals: DataFrame, limit: int = 10) -> DataFrame:
    ordered = totals.orderBy(F.desc("balance"), F.asc("key")).limit(limit)
    w = Window.orderBy(F.desc("balance"), F.asc("key"))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "key", "balance", "count")


def balance_percentiles(totals: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    qs = totals.agg(approx_quantiles("balance", probabilities).alias("q"))
    return qs.select(F.posexplode("q").alias("i", "balance")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("balance").cast("bigint").alias("balance"))


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_log(spark, tables_dir, TRANSACTIONS)


def _width(raw: DataFrame) -> int | None:
    return seq_block_width(raw.select("seq"), ROWS_PER_BLOCK)


def decode_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(_raw(spark, tables_dir)).select("seq", "key", "amount", "time_ms")


def transaction_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(_raw(spark, tables_dir))


def transaction_reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_summary(rejects(_raw(spark, tables_dir)))


def transaction_retry_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_of_each_message(_raw(spark, tables_dir).select("seq", "msg_id", "key", "value"))


LANDED_COLUMNS = ("seq", "log_time", "msg_id", "key", "amount", "time_ms")


def land_transactions(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Decode the log once and land it: typed records and the quarantine.

    Records with a non-null key are decoded, kept once per seq, and written
    in one pass to ``folder`` split by ``status``: ``status=typed`` holds
    ``seq, log_time, msg_id, key, amount, time_ms`` of the records that
    decode, ``status=rejected`` the others with their value and reason.
    The JSON is parsed once for both outputs.  Returns the two tables read
    back from the folder.
    """
    rows = with_decoded(raw.filter(F.col("key").isNotNull()),
                        keep=("seq", "log_time", "msg_id", "key", "value"))
    rejected = F.col("reason").isNotNull()
    landed = distinct_records(rows.select(
        *LANDED_COLUMNS[:4], F.when(rejected, F.col("value")).alias("value"),
        "amount", "time_ms", "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("typed")).alias("status")))
    landed.sortWithinPartitions("seq").write.mode("overwrite").partitionBy("status").parquet(folder)
    written = raw.sparkSession.read.schema(landed.schema).parquet(folder)
    typed = written.filter(F.col("status") == "typed").select(*LANDED_COLUMNS)
    quarantine = written.filter(F.col("status") == "rejected") \
        .select("seq", "log_time", "msg_id", "key", "value", "reason")
    return typed, quarantine


def ingest_transactions_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land decoded transactions once per record; rejects go to a quarantine."""
    typed, _ = land_transactions(_raw(spark, tables_dir), out or run_folder(spark, "ingest_transactions"))
    return typed


def bank_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the balance table keyed by account: land the log once
    (typed records and the quarantine of rejects), then fold the typed
    records per account and write the table keyed by account."""
    out = run_folder(spark, "bank_balance")
    typed, _ = land_transactions(_raw(spark, tables_dir), f"{out}/landed")
    table = balance_records(balance_totals(typed))
    write_keyed_table(table, f"{out}/balances", ["key"])
    return read_written(spark, f"{out}/balances", table)


def bank_balance_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    before = _raw(spark, tables_dir).filter(F.col("log_time") < instant_literal(as_of))
    return balance_records(balance_totals(decoded(before)))


def bank_balance_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return balance_updates(decoded(raw), _width(raw))


def bank_balance_without_retries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The first copy of a message is the only one that can count, even when
    # it has no key or does not decode.
    rows = with_decoded(_raw(spark, tables_dir), keep=("seq", "msg_id", "key"))
    firsts = first_of_each_message(rows).filter(
        F.col("key").isNotNull() & F.col("reason").isNull())
    return balance_records(balance_totals(firsts))


def late_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return late_records(decoded(raw), _width(raw))


def running_balance_low_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return running_low(decoded(raw), _width(raw))


def daily_balance_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_snapshots(decoded(_raw(spark, tables_dir), keep=("seq", "log_time", "key")))


def bank_balance_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_changelog(decoded(_raw(spark, tables_dir), keep=("seq", "log_time", "key")))


def top_accounts_by_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_accounts(balance_totals(decoded(_raw(spark, tables_dir))))


def balance_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_percentiles(balance_totals(decoded(_raw(spark, tables_dir))))


def balance_upsert_job(spark: SparkSession, tables_dir: str, cut: str = AS_OF) -> DataFrame:
    """Write balances for records before ``cut``, then merge the later ones
    as keyed upserts (twice: the second merge changes nothing)."""
    # Copies of a record share its log time, so the cut is applied before
    # decoding and copy removal, and reaches the scan.
    raw = _raw(spark, tables_dir)
    late = F.col("log_time") >= instant_literal(cut)
    first, second = (balance_totals(decoded(raw.filter(rows))) for rows in (~late, late))
    table = BucketTable(spark, run_folder(spark, "balance_upsert"), first.schema, hash_bucket("key"))
    table.replace(first, set(), 0)
    for _ in range(2):
        table.merge(second, ["key"], [F.sum("count").alias("count"), F.sum("balance").alias("balance"),
                                      F.max("time_ms").alias("time_ms")], 1)
    return balance_records(table.read())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed logs registered as views under their names.

_DECODED = """
WITH rec AS (SELECT DISTINCT seq, log_time, msg_id, key, value FROM bank_transactions),
j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                     THEN value END AS obj FROM rec),
f AS (SELECT *, json_extract(obj, '$.amount') AS a, json_extract(obj, '$.time') AS t,
             json_extract_string(obj, '$.amount') AS a_text, json_extract_string(obj, '$.time') AS t_text
      FROM j),
typed AS (
  SELECT *,
    CASE json_type(a)
      WHEN 'BIGINT' THEN CAST(a AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(a AS BIGINT)
      WHEN 'DOUBLE' THEN CAST(trunc(CAST(a AS DOUBLE)) AS BIGINT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(a_text, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?')
                               THEN CAST(trunc(CAST(a_text AS DOUBLE)) AS BIGINT) ELSE 0 END
      WHEN 'BOOLEAN' THEN CASE WHEN CAST(a AS BOOLEAN) THEN 1 ELSE 0 END
      ELSE 0 END AS amount,
    CASE WHEN json_type(t) = 'VARCHAR'
          AND regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?Z')
          AND TRY_CAST(substr(t_text, 1, 19) AS TIMESTAMP) IS NOT NULL
         THEN epoch_ms(TRY_CAST(substr(t_text, 1, 19) AS TIMESTAMP))
              + CASE WHEN substr(t_text, 20, 1) = '.'
                     THEN CAST(rpad(regexp_extract(t_text, '\\.([0-9]+)Z', 1), 3, '0')[1:3] AS BIGINT)
                     ELSE 0 END
    END AS time_ms
  FROM f),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN obj IS NULL THEN 'bad_json'
         WHEN a IS NULL THEN 'missing_amount'
         WHEN t IS NULL THEN 'missing_time'
         WHEN time_ms IS NULL THEN 'bad_time' END AS reason
  FROM typed WHERE key IS NOT NULL),
good AS (SELECT seq, log_time, msg_id, key, amount, time_ms FROM classified WHERE reason IS NULL)"""


def _iso(ms: str) -> str:
    return (f"(strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN ({ms}) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(({ms}) % 1000 AS VARCHAR), 3, '0') END"
            f" || 'Z')")


def _json(count: str, balance: str, ms: str) -> str:
    return (f"""'{{"count":' || CAST({count} AS VARCHAR) || ',"balance":' || CAST({balance} AS VARCHAR)"""
            f""" || ',"time":"' || {_iso(ms)} || '"}}'""")


DECODED_TRANSACTIONS_SQL = _DECODED + """
SELECT seq, key, amount, time_ms FROM good"""

TRANSACTION_REJECTS_SQL = _DECODED + """
SELECT seq, key, value, reason FROM classified WHERE reason IS NOT NULL"""

REJECT_SUMMARY_SQL = _DECODED + """
SELECT key, reason, count(*) AS rejects, min(seq) AS first_seq, max(seq) AS last_seq
FROM classified WHERE reason IS NOT NULL GROUP BY key, reason"""

LANDED_TRANSACTIONS_SQL = _DECODED + """
SELECT seq, log_time, msg_id, key, amount, time_ms FROM good"""

BALANCES_SQL = _DECODED + f"""
SELECT key, {_json('count(*)', 'CAST(sum(amount) AS BIGINT)', 'greatest(max(time_ms), 0)')} AS value
FROM good GROUP BY key"""

BALANCE_STATE_SQL = _DECODED + """
SELECT key, count(*) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       make_timestamp(greatest(max(time_ms), 0) * 1000) AS time
FROM good GROUP BY key"""

BALANCES_AS_OF_SQL = BALANCES_SQL.replace(
    "FROM bank_transactions)",
    "FROM bank_transactions WHERE log_time < TIMESTAMPTZ '2026-03-16 00:00:00+00')")

BALANCE_UPDATES_SQL = _DECODED + f""",
r AS (SELECT seq, key,
             count(*) OVER w AS c, sum(amount) OVER w AS b, max(time_ms) OVER w AS t
      FROM good WINDOW w AS (PARTITION BY key ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, key, {_json('c', 'CAST(b AS BIGINT)', 'greatest(t, 0)')} AS value FROM r"""

BALANCES_WITHOUT_RETRIES_SQL = _DECODED + f""",
firsts AS (SELECT * FROM good g WHERE g.msg_id IS NULL OR g.seq =
             (SELECT min(r.seq) FROM rec r WHERE r.msg_id = g.msg_id))
SELECT key, {_json('count(*)', 'CAST(sum(amount) AS BIGINT)', 'greatest(max(time_ms), 0)')} AS value
FROM firsts GROUP BY key"""

RETRY_DEDUP_SQL = """
WITH rec AS (SELECT DISTINCT seq, msg_id, key, value FROM bank_transactions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY seq) AS rn FROM rec)
SELECT seq, msg_id, key, value FROM ranked WHERE msg_id IS NULL OR rn = 1"""

LATE_TRANSACTIONS_SQL = _DECODED + """,
p AS (SELECT seq, key, time_ms,
             greatest(coalesce(max(time_ms) OVER (PARTITION BY key ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS prior_ms
      FROM good)
SELECT seq, key, time_ms, prior_ms, prior_ms - time_ms AS lag_ms FROM p WHERE time_ms < prior_ms"""

RUNNING_LOW_SQL = _DECODED + """,
r AS (SELECT seq, key, amount, sum(amount) OVER (PARTITION BY key ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal FROM good)
SELECT key, CAST(min(bal) AS BIGINT) AS low_balance, arg_min(seq, (bal, seq)) AS low_seq,
       CAST(sum(amount) AS BIGINT) AS final_balance
FROM r GROUP BY key"""

DAILY_SNAPSHOTS_SQL = _DECODED + """,
d AS (SELECT key, DATE '1970-01-01' + CAST(epoch_us(log_time) // 86400000000 AS INTEGER) AS day,
             count(*) AS n, sum(amount) AS s, max(time_ms) AS t FROM good GROUP BY ALL)
SELECT key, day, CAST(sum(n) OVER w AS BIGINT) AS count, CAST(sum(s) OVER w AS BIGINT) AS balance,
       make_timestamptz(greatest(max(t) OVER w, 0) * 1000) AS time
FROM d WINDOW w AS (PARTITION BY key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TOP_ACCOUNTS_SQL = _DECODED + """,
t AS (SELECT key, CAST(sum(amount) AS BIGINT) AS balance, count(*) AS count FROM good GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, key) AS INTEGER) AS rank, key, balance, count
FROM t ORDER BY balance DESC, key LIMIT 10"""
