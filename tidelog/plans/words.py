"""Word counting over text lines.

Lines are lower-cased with the Unicode default case mapping and cut at every
run of characters other than ASCII letters, digits and underscore (see
``tidelog.functions.text``).  The plans here give the per-line tokens, the
word table (totals as decimal text), the per-token running counts a keyed
count emits, rankings and bounded-memory estimates, and the jobs that land
lines and publish the word table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.text import line_tokens, lowercase_text
from tidelog.functions.transactions import instant_literal
from tidelog.operators.scan import Running, running, seq_block_width
from tidelog.operators.sketches import approx_distinct
from tidelog.session import run_folder
from tidelog.sources.buckets import BucketTable, hash_bucket
from tidelog.sources.logs import distinct_records, log_path, read_named_log
from tidelog.sources.sinks import read_written, write_keyed_table, write_log, write_quarantine

TEXT_LINES = "text_lines"
# Lines per block of the two-level running count: a hot word's rows within
# one block are what a single task sorts.
LINES_PER_BLOCK = 200_000


# ---------------------------------------------------------------- plans

def lowercase_lines(lines: DataFrame) -> DataFrame:
    """``seq, key, value`` with value lower-cased; nulls stay null."""
    return lines.select("seq", "key", lowercase_text("value").alias("value"))


def token_lists(lines: DataFrame) -> DataFrame:
    """``seq, words``: each non-null line's tokens in order."""
    return lines.filter(F.col("value").isNotNull()) \
        .select("seq", line_tokens("value").alias("words"))


def tokens(lines: DataFrame) -> DataFrame:
    """``seq, pos, word``: one row per token, ``pos`` 0-based in its line."""
    return lines.filter(F.col("value").isNotNull()) \
        .select("seq", F.posexplode(line_tokens("value")).alias("pos", "word"))


def word_totals(token_rows: DataFrame) -> DataFrame:
    """``word, n``: occurrences per word (partial aggregation map-side)."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, count``: each word's total as decimal text."""
    return word_totals(tokens(lines)).select("word", F.col("n").cast("string").alias("count"))


def word_count_updates(lines: DataFrame, width: int | None = None) -> DataFrame:
    """``seq, pos, word, count``: the word's running count after each token.

    ``width`` cuts the log into ``seq`` blocks for the two-level running
    count (``None``: one block).
    """
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    counted = running(tokens(lines), ["word"], ["seq", "pos"],
                      [Running("n", "count", "word")], block=block)
    return counted.select("seq", "pos", "word", F.col("n").cast("string").alias("count"))


def top_words(lines: DataFrame, limit: int = 100) -> DataFrame:
    """``rank, word, count``: most frequent words, ties by word code points."""
    ordered = word_totals(tokens(lines)).orderBy(F.desc("n"), F.asc("word")).limit(limit)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "word",
                          F.col("n").alias("count"))


def distinct_words_estimate(lines: DataFrame) -> DataFrame:
    """``distinct_words``: HyperLogLog estimate of the distinct tokens.

    Copies of a line add no new word, so this needs no de-duplication and
    no shuffle: partial sketches merge in one final task.
    """
    return tokens(lines).agg(approx_distinct("word").alias("distinct_words"))


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """``word, share`` for every word making up at least ``min_share`` of tokens."""
    totals = word_totals(tokens(lines))
    everything = totals.agg(F.sum("n").alias("all"))
    return (totals.crossJoin(F.broadcast(everything))  # one row
            .select("word", (F.col("n") / F.col("all")).alias("share")).filter(F.col("share") >= min_share))


def word_changelog(lines: DataFrame, commit_seconds: int = 30) -> DataFrame:
    """Keyed updates a continuously running word count publishes.

    Log time is cut into commit intervals; for every word that changed in an
    interval, one update carries its total as of the interval's end, the way
    a keyed count with a record cache flushes at each commit.
    """
    commit = F.floor(F.unix_micros("log_time") / F.lit(commit_seconds * 1_000_000))
    toks = lines.filter(F.col("value").isNotNull()).select(
        commit.alias("commit_id"), F.explode(line_tokens("value")).alias("word"))
    per_commit = toks.groupBy("word", "commit_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("word").orderBy("commit_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_commit.select(
        "commit_id",
        F.timestamp_micros((F.col("commit_id") + 1) * F.lit(commit_seconds * 1_000_000)).alias("commit_time"),
        "word", F.sum("n").over(w).cast("string").alias("count"))


def document_lines(documents: DataFrame) -> DataFrame:
    """Documents as lines: ``doc_id`` is the order, ``text`` the value."""
    return documents.select(F.col("doc_id").alias("seq"), F.lit(None).cast("string").alias("key"),
                            F.col("text").alias("value"))


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, tables_dir: str, columns=("seq", "key", "value")) -> DataFrame:
    return distinct_records(read_named_log(spark, tables_dir, TEXT_LINES).select(*columns))


def lowercase_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lowercase_lines(_lines(spark, tables_dir))


def line_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens(_lines(spark, tables_dir, ("seq", "value")))


def line_token_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_lists(_lines(spark, tables_dir, ("seq", "value")))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the word table: read the landed log with its declared schema,
    quarantine null lines, write one row per word keyed by word."""
    out = run_folder(spark, "word_count")
    raw = read_named_log(spark, tables_dir, TEXT_LINES)
    write_quarantine(distinct_records(raw.filter(F.col("value").isNull())
                                      .select("seq", "log_time", "key"))
                     .withColumn("reason", F.lit("null_value")), f"{out}/quarantine")
    table = word_count(distinct_records(raw.select("seq", "value")))
    write_keyed_table(table, f"{out}/words", ["word"])
    return read_written(spark, f"{out}/words", table)


def word_count_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(log_path(tables_dir, "documents")).select("doc_id", "text")
    return word_count(document_lines(docs))


def word_count_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_named_log(spark, tables_dir, TEXT_LINES)
    width = seq_block_width(raw.select("seq"), LINES_PER_BLOCK)
    return word_count_updates(distinct_records(raw.select("seq", "value")), width)


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_lines(spark, tables_dir, ("seq", "value")))


def distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_words_estimate(read_named_log(spark, tables_dir, TEXT_LINES).select("seq", "value"))


def frequent_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_words(_lines(spark, tables_dir, ("seq", "value")))


def word_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_changelog(_lines(spark, tables_dir, ("seq", "log_time", "value")))


def ingest_text_lines_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the line log once per record; null lines go to the quarantine."""
    out = out or run_folder(spark, "ingest_text_lines")
    records = distinct_records(read_named_log(spark, tables_dir, TEXT_LINES))
    write_quarantine(records.filter(F.col("value").isNull())
                     .withColumn("reason", F.lit("null_value")), f"{out}/quarantine")
    kept = records.filter(F.col("value").isNotNull())
    write_log(kept, f"{out}/lines")
    return read_written(spark, f"{out}/lines", kept)


def word_count_upsert_job(spark: SparkSession, tables_dir: str,
                          cut: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Write the word table for lines before ``cut``, then merge the lines at
    or after it as keyed upserts (twice: the second merge changes nothing)."""
    # Copies of a record share its log time, so the cut is applied before
    # the copies are removed and reaches the scan.
    raw = read_named_log(spark, tables_dir, TEXT_LINES).select("seq", "log_time", "value")
    late = F.col("log_time") >= instant_literal(cut)
    first, second = (word_totals(tokens(distinct_records(raw.filter(rows)))) for rows in (~late, late))
    table = BucketTable(spark, run_folder(spark, "word_count_upsert"), first.schema, hash_bucket("word"))
    table.replace(first, set(), 0)
    for _ in range(2):
        table.merge(second, ["word"], [F.sum("n").alias("n")], 1)
    table = table.read()
    return table.select("word", F.col("n").cast("string").alias("count"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed logs registered as views under their
# names; tests compare the jobs above with them.  DuckDB lower-cases U+0130
# to a bare 'i', so it is mapped to 'i' + U+0307 first, as the Unicode default
# full case mapping does.

_TOKENS_OF_V = """CASE WHEN v = '' OR regexp_matches(v, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
       THEN list_prepend('', regexp_extract_all(v, '[A-Za-z0-9_]+'))
       ELSE regexp_extract_all(v, '[A-Za-z0-9_]+') END"""

_LINE_TOKEN_LISTS = f"""
WITH rec AS (SELECT DISTINCT seq, value FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT seq, lower(replace(value, chr(304), 'i' || chr(775))) AS v FROM rec)
SELECT seq, {_TOKENS_OF_V} AS words FROM low"""

LINE_TOKEN_LISTS_SQL = _LINE_TOKEN_LISTS

LINE_TOKENS_SQL = f"""
WITH lists AS ({_LINE_TOKEN_LISTS})
SELECT seq, CAST(unnest(range(len(words))) AS INTEGER) AS pos, unnest(words) AS word FROM lists"""

WORD_TOTALS_SQL = f"""
WITH toks AS ({LINE_TOKENS_SQL})
SELECT word, CAST(count(*) AS VARCHAR) AS count FROM toks GROUP BY word"""

WORD_RUNNING_COUNTS_SQL = f"""
WITH toks AS ({LINE_TOKENS_SQL})
SELECT seq, pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS VARCHAR) AS count
FROM toks"""

TOP_WORDS_SQL = f"""
WITH toks AS ({LINE_TOKENS_SQL}),
n AS (SELECT word, count(*) AS c FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY c DESC, word) AS INTEGER) AS rank, word, c AS count
FROM n ORDER BY c DESC, word LIMIT 100"""

DOCUMENT_WORD_TOTALS_SQL = f"""
WITH low AS (SELECT doc_id AS seq, lower(replace(text, chr(304), 'i' || chr(775))) AS v
             FROM documents WHERE text IS NOT NULL),
lists AS (SELECT seq, {_TOKENS_OF_V} AS words FROM low)
SELECT word, CAST(count(*) AS VARCHAR) AS count
FROM (SELECT unnest(words) AS word FROM lists) GROUP BY word"""

LOWERCASE_LINES_SQL = """
SELECT DISTINCT seq, key, lower(replace(value, chr(304), 'i' || chr(775))) AS value FROM text_lines"""

LANDED_LINES_SQL = """
SELECT DISTINCT seq, log_time, key, value FROM text_lines WHERE value IS NOT NULL"""
