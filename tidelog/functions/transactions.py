"""Decoding transaction JSON and encoding balances.

A transaction payload is a JSON object ``{"name", "amount", "time"}``.  The
decoding is lenient about ``amount`` in the way a tree-model JSON reader's
``asInt`` is, but 64-bit: a JSON integer as is, a number with a fraction cut
toward zero, text holding a number likewise, ``true`` as 1, and ``false``,
``null``, other text, objects and arrays as 0.  ``time`` must be an ISO-8601
UTC instant text, ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-9 digit fraction
and ``Z``.  ``name`` is never read.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,9})?Z$"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
# JSON allows space, tab, CR and LF around values.
JSON_WHITESPACE = " \t\r\n"


def parse_instant_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 UTC instant, finer digits dropped
    toward the past; null when the text is not such an instant."""
    # The cast takes other texts too, but reads these in one go and gives null where there is no such day or time.
    return F.when(text.rlike(INSTANT_TEXT), F.unix_millis(text.try_cast("timestamp")))


def decode_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``amount``, ``time_ms`` and ``reason`` (null when the payload
    decodes) for the JSON text in column ``value``.

    The work is split into projections that each name their result: the
    JSON is parsed once and its fields fetched once, however many of the
    outputs use them (one fused expression would repeat the parse per use).
    """
    # Of a field that an object repeats, the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores text after the first value.  In brackets, such text
    # is an error or a second item, unless it closes the bracket itself; that
    # rare text is parsed again as a field, where it is an error.
    parsed = df.select("*", F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).alias("_json"))
    bare = F.trim(F.col(value), F.lit(JSON_WHITESPACE))
    as_field = F.try_parse_json(F.concat(F.lit('{"a":'), value, F.lit("}")))
    is_object = (F.col("_json").isNotNull() & bare.startswith("{")
                 & F.variant_get("_json", "$[1]", "variant").isNull()
                 & F.when(F.col(value).contains("]") & F.col(value).rlike(r"\}\s*\]"), as_field.isNotNull()).otherwise(True))
    fields = parsed.select(
        "*", is_object.alias("_object"),
        F.variant_get(F.col("_json"), "$[0].amount", "variant").alias("_amount"),
        F.variant_get(F.col("_json"), "$[0].time", "variant").alias("_time"))
    typed = fields.select(
        "*", F.schema_of_variant(F.col("_amount")).alias("_amount_type"),
        F.when(F.schema_of_variant(F.col("_time")) == "STRING",
               F.try_variant_get(F.col("_time"), "$", "string")).alias("_time_text"))
    amount_text = F.try_variant_get(F.col("_amount"), "$", "string")
    kind = F.col("_amount_type")
    amount = (
        F.when(kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
               | kind.startswith("DECIMAL"),
               F.try_variant_get(F.col("_amount"), "$", "bigint"))
        .when(kind == "STRING", F.when(
            amount_text.rlike(NUMBER_TEXT),
            F.when(amount_text.rlike("[eE]"), amount_text.try_cast("decimal(38,18)").try_cast("bigint"))
            .otherwise(F.regexp_extract(amount_text, r"^-?[0-9]+", 0).try_cast("bigint"))))
        .when(kind == "BOOLEAN",
              F.when(F.try_variant_get(F.col("_amount"), "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
    )
    decoded = typed.select(
        "*", F.coalesce(amount.cast("bigint"), F.lit(0).cast("bigint")).alias("amount"),
        parse_instant_ms(F.col("_time_text")).alias("time_ms"))
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~F.col("_object"), F.lit("bad_json"))
        .when(F.col("_amount").isNull(), F.lit("missing_amount"))
        .when(F.col("_time").isNull(), F.lit("missing_time"))
        .when(F.col("time_ms").isNull(), F.lit("bad_time"))
    )
    out = decoded.select("*", reason.alias("reason"))
    return out.drop("_json", "_object", "_amount", "_time", "_amount_type", "_time_text")


def format_instant_ms(ms: Column) -> Column:
    """ISO-8601 UTC text of epoch milliseconds, the fraction left out at 0.

    Built from whole days and the time of day, so the session time zone
    plays no part.
    """
    day_ms = F.lit(86_400_000)
    date = F.date_format(F.date_from_unix_date(F.floor(ms / day_ms).cast("int")), "yyyy-MM-dd")
    in_day = F.pmod(ms, day_ms)
    seconds = F.floor(in_day / 1000)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(seconds / 3600)), two(F.floor(seconds / 60) % 60),
                        two(seconds % 60))
    millis = F.pmod(ms, F.lit(1000))
    fraction = F.when(millis == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(millis.cast("string"), 3, "0")))
    return F.concat(date, F.lit("T"), clock, fraction, F.lit("Z"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def instant_literal(text: str) -> Column:
    """A timestamp literal from ISO-8601 UTC text such as ``2026-03-16T00:00:00Z``."""
    moment = datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def balance_json(count: Column, balance: Column, time_ms: Column) -> Column:
    """Compact ``{"count":C,"balance":B,"time":"T"}`` with fields in that order."""
    return F.concat(
        F.lit('{"count":'), count.cast("string"),
        F.lit(',"balance":'), balance.cast("string"),
        F.lit(',"time":"'), format_instant_ms(time_ms), F.lit('"}'),
    )


# Start of a balance: no records, nothing moved, and the epoch as its time.
EPOCH_MS = 0
