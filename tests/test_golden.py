"""Small hand-built logs with known results, odd rows included."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tidelog.functions.text import line_tokens
from tidelog.plans import balances, colours, profiles, purchases, reports, words
from tidelog.sources.logs import distinct_records
from tidelog.sources.tables import compact_log

T0 = datetime(2026, 3, 2)


def log(spark, rows, with_msg_id=False):
    """A landed log from ``(seq, key, value)`` rows, one second apart."""
    if with_msg_id:
        data = [(s, T0 + timedelta(seconds=s), m, k, v) for s, m, k, v in rows]
        schema = "seq bigint, log_time timestamp, msg_id string, key string, value string"
    else:
        data = [(s, T0 + timedelta(seconds=s), k, v) for s, k, v in rows]
        schema = "seq bigint, log_time timestamp, key string, value string"
    return spark.createDataFrame(data, schema)


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


# ---------------------------------------------------------------- words

@pytest.mark.parametrize("line,expected", [
    ("Hello, world!", ["hello", "world"]),
    (" hi", ["", "hi"]),
    ("", [""]),
    ("!!!", []),
    ("...a..", ["", "a"]),
    ("don't a_b 42", ["don", "t", "a_b", "42"]),
    ("Café über", ["caf", "ber"]),
    ("über", ["", "ber"]),
    ("日本語", []),
    ("İstanbul", ["i", "stanbul"]),
    ("tab\tsep -- dash\n", ["tab", "sep", "dash"]),
    ("3.14 and 2", ["3", "14", "and", "2"]),
])
def test_tokens(spark, line, expected):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(line_tokens("v").alias("t")).first()["t"] == expected


def test_word_counts_run_across_lines_and_copies(spark):
    # A long line first, then an empty one, a copy, and the same word in three spellings far apart.
    lines = distinct_records(log(spark, [
        (4, None, "Rain on the roof, rain in the gutter"), (9, "attic", ""), (12, None, "ROOF tiles"),
        (12, None, "ROOF tiles"), (30, None, None), (31, None, "no rain; Roof dry")]))
    got = {(r["seq"], r["pos"]): (r["word"], r["count"]) for r in words.word_count_updates(lines).collect()}
    first = min(pos for seq, pos in got if seq == 4)
    assert len(got) == 8 + 1 + 2 + 4
    assert got[4, first + 4] == ("rain", "2") and got[4, first + 6] == ("the", "2")
    assert got[31, first + 1] == ("rain", "3") and got[31, first + 2] == ("roof", "3")
    totals = dict(rows_of(words.word_count(lines), "word", "count"))
    assert (totals["rain"], totals["roof"], totals["tiles"], totals[""]) == ("3", "3", "1", "1")


def test_word_count_updates_two_level_equals_one_level(spark):
    # The same running counts whether the log is one block or many.
    text = ["to be or", "To BE again", "", "...a..", "be be be", "or not", "x"] * 5
    lines = log(spark, [(i, None, t) for i, t in enumerate(text)])
    one = rows_of(words.word_count_updates(lines), "seq", "pos", "word", "count")
    for width in (1, 3, 7):
        assert rows_of(words.word_count_updates(lines, width), "seq", "pos", "word", "count") == one


# ---------------------------------------------------------------- colours

def test_favourite_colour_sample(spark):
    votes = colours.valid_votes(log(spark, [
        (0, None, "ana,blue"), (1, None, "eli,green"),
        (2, None, "ana,red"), (3, None, "kai,red")]))
    assert rows_of(colours.colour_counts(votes), "colour", "count") == [
        ("blue", "0"), ("green", "1"), ("red", "2")]
    got = [(r["colour"], r["count"]) for r in
           colours.colour_updates(votes).orderBy("seq", "sub").collect()]
    assert got == [("blue", "1"), ("green", "1"), ("blue", "0"), ("red", "1"), ("red", "2")]


def test_favourite_colour_edge_cases(spark):
    records = log(spark, [
        (0, None, "Ann,BLUE"), (1, None, "ann,yellow"), (2, None, "nocomma"),
        (3, None, "bob,"), (4, None, "bob, red"), (5, None, "bob,darkred"),
        (6, None, "bob,red,extra"), (7, None, ",green"), (8, None, "bob,red"),
        (9, None, "ANN,green"), (10, "kiosk", None), (11, None, ","), (12, None, "eve,red\n")])
    parsed = {r["seq"]: r["status"] for r in colours.parsed_votes(records).collect()}
    assert parsed == {0: "valid", 1: "filtered", 2: "filtered", 3: "rejected", 4: "filtered",
                      5: "filtered", 6: "valid", 7: "valid", 8: "valid", 9: "valid",
                      10: "rejected", 11: "rejected", 12: "filtered"}
    assert rows_of(colours.vote_rejects(records), "seq", "reason") == [
        (3, "missing_field"), (10, "null_value"), (11, "missing_field")]
    votes = colours.valid_votes(records)
    assert rows_of(colours.colour_counts(votes), "colour", "count") == [
        ("blue", "0"), ("green", "2"), ("red", "1")]
    got = [(r["seq"], r["sub"], r["colour"], r["count"]) for r in
           colours.colour_updates(votes).orderBy("seq", "sub").collect()]
    assert got == [(0, 1, "blue", "1"), (6, 1, "red", "1"), (7, 1, "green", "1"),
                   (8, 1, "red", "1"), (9, 0, "blue", "0"), (9, 1, "green", "2")]
    for width in (1, 2, 5):
        assert rows_of(colours.colour_updates(votes, width), "seq", "sub", "colour", "count") == \
            sorted(got)


# ---------------------------------------------------------------- balances

def _tx(name, amount, time):
    """A made-up transaction payload."""
    return '{"name":"%s","amount":%s,"time":"%s"}' % (name, amount, time)


def test_balances_fold_in_any_order(spark):
    records = log(spark, [
        (0, "m0", "ann", _tx("ann", 123, "2024-04-08T00:00:00Z")),
        (1, "m1", "ben", _tx("ben", 0, "2024-04-08T00:00:01.120Z")),
        (2, "m2", "ann", _tx("ann", 7, "2024-04-08T00:00:05.123999Z")),
        (3, "m3", "ann", _tx("ann", -30, "2024-04-07T23:00:00Z")),
        (4, "m4", "cy", _tx("cy", 5, "1969-12-31T23:59:59Z")),
    ], with_msg_id=True)
    rows = balances.decoded(records)
    updates = [r["value"] for r in balances.balance_updates(rows).orderBy("seq").collect()]
    assert updates == [
        '{"count":1,"balance":123,"time":"2024-04-08T00:00:00Z"}',
        '{"count":1,"balance":0,"time":"2024-04-08T00:00:01.120Z"}',
        '{"count":2,"balance":130,"time":"2024-04-08T00:00:05.123Z"}',
        '{"count":3,"balance":100,"time":"2024-04-08T00:00:05.123Z"}',
        '{"count":1,"balance":5,"time":"1970-01-01T00:00:00Z"}',
    ]
    assert rows_of(balances.balance_records(balances.balance_totals(rows)), "key", "value") == [
        ("ann", '{"count":3,"balance":100,"time":"2024-04-08T00:00:05.123Z"}'),
        ("ben", '{"count":1,"balance":0,"time":"2024-04-08T00:00:01.120Z"}'),
        ("cy", '{"count":1,"balance":5,"time":"1970-01-01T00:00:00Z"}'),
    ]
    late = rows_of(balances.late_records(rows), "seq", "prior_ms", "lag_ms")
    assert late == [(3, 1712534405123, 1712534405123 - 1712530800000), (4, 0, 1000)]


# Made-up payloads, some deliberately broken (truncated JSON, bad times).
@pytest.mark.parametrize("payload,amount,reason", [
    ('{"amount":12,"time":"2024-04-08T00:00:00Z"}', 12, None),
    ('{"amount":"12","time":"2024-04-08T00:00:00Z"}', 12, None),
    ('{"amount":12.9,"time":"2024-04-08T00:00:00Z"}', 12, None),
    ('{"amount":-12.9,"time":"2024-04-08T00:00:00Z"}', -12, None),
    ('{"amount":true,"time":"2024-04-08T00:00:00Z"}', 1, None),
    ('{"amount":false,"time":"2024-04-08T00:00:00Z"}', 0, None),
    ('{"amount":null,"time":"2024-04-08T00:00:00Z"}', 0, None),
    ('{"amount":"x","time":"2024-04-08T00:00:00Z"}', 0, None),
    ('{"amount":[1],"time":"2024-04-08T00:00:00Z"}', 0, None),
    ('{"time":"2024-04-08T00:00:00Z","amount":2147483647, "extra": 1}', 2147483647, None),
    (' {"amount":1,"time":"2024-04-08T00:00:00.1Z"} ', 1, None),
    ('{"amount":1}', None, "missing_time"),
    ('{"time":"2024-04-08T00:00:00Z"}', None, "missing_amount"),
    ('{"amount":1,"time":"2024-04-08"}', None, "bad_time"),
    ('{"amount":1,"time":"nope"}', None, "bad_time"),
    ('{"amount":1,"time":null}', None, "bad_time"),
    ('{"amount":1,"time":"2024-04-08T00:00', None, "bad_json"),
    ('[1, 2]', None, "bad_json"),
    ('{"amount":1,"time":"2024-04-08T00:00:00Z"}{"x":2}', None, "bad_json"),
    ('{"amount":1,"time":"2024-04-08T00:00:00Z"} junk}', None, "bad_json"),
    ('{"amount":1,"time":"2024-04-08T00:00:00Z"},{}', None, "bad_json"),
    ('{"amount":1,"time":"2024-04-08T00:00:00Z"}] }', None, "bad_json"),
    ('{"amount":1,"amount":2,"time":"2024-04-08T00:00:00Z"}', 2, None),
    ('{"amount":1,"time":"2024-04-08T12:30:60Z"}', None, "bad_time"),
    ('{"amount":"0.9999999999999999999","time":"2024-04-08T00:00:00Z"}', 0, None),
    (None, None, "null_value"),
])
def test_decoding(spark, payload, amount, reason):
    records = log(spark, [(0, "ann", payload)])
    row = balances.with_decoded(records).first()
    assert row["reason"] == reason
    if reason is None:
        assert row["amount"] == amount


def test_amounts_do_not_wrap(spark):
    records = log(spark, [(0, "ann", _tx("ann", 2147483647, "2024-04-08T00:00:00Z")),
                          (1, "ann", _tx("someone-else", 1, "2024-04-08T00:00:00Z"))])
    totals = balances.balance_totals(balances.decoded(records)).first()
    assert (totals["key"], totals["count"], totals["balance"]) == ("ann", 2, 2147483648)


def test_retries_count_once(spark):
    same = _tx("ann", 10, "2024-04-08T00:00:00Z")
    records = log(spark, [(0, "m1", "ann", same), (1, "m1", "ann", same), (2, "m2", "ann", same),
                          (3, None, "ann", same), (3, None, "ann", same)], with_msg_id=True)
    kept = balances.first_of_each_message(records)
    assert rows_of(kept, "seq") == [(0,), (2,), (3,)]


# ---------------------------------------------------------------- profiles and purchases

# Made-up users and opaque texts.  Each user is a story of its own.
PROFILE_LOG = [
    (20, "mo", None),  # deleted before there was a profile
    (21, "mo", "m-first"), (22, "mo", "m-first"), (40, "mo", "m-last"),
    (23, "Kim", "upper"), (24, "kim", "lower"), (25, "kim ", "spaced"),  # three different keys
    (26, "lu", "l1"), (30, "lu", None), (34, "lu", "l2"), (38, "lu", None),
    (27, None, "nobody"), (28, "gil", ""),
]
PURCHASE_LOG = [
    (20, "mo", "a"), (22, "mo", "b"), (39, "mo", "c"), (41, "mo", "d"),
    (29, "kim", "e"), (29, "Kim", "f"), (32, "lu", "g"), (34, "lu", "h"), (50, "lu", "i"),
    (31, "gil", "j"), (27, None, "k"), (33, "stranger", "l"),
]
AS_OF = {"a": None, "b": "m-first", "c": "m-first", "d": "m-last", "e": "lower", "f": "upper", "g": None, "h": "l2",
         "i": None, "j": "", "k": None, "l": None}


def _text(bought, profile):
    return f"Purchase={bought},UserInfo=" + ("null" if profile is None else f"[{profile}]")


def test_enrichment_as_of(spark):
    bought, changes = log(spark, PURCHASE_LOG), log(spark, PROFILE_LOG)
    expected = sorted((seq, _text(value, AS_OF[value]), AS_OF[value] is not None) for seq, _, value in PURCHASE_LOG)
    for width in (None, 1, 6):
        found = purchases.enriched(purchases.purchases_as_of(bought, changes, width))
        assert rows_of(found, "seq", "value", "matched") == expected
    missed = purchases.without_profile(purchases.purchases_as_of(bought, changes))
    assert rows_of(missed, "seq", "reason") == [
        (20, "deleted"), (27, "null_key"), (32, "deleted"), (33, "no_profile_yet"), (50, "deleted")]


def test_enrichment_with_final_table(spark):
    final = profiles.live_profiles(log(spark, PROFILE_LOG))
    live = {"mo": "m-last", "Kim": "upper", "kim": "lower", "kim ": "spaced", "gil": ""}
    assert dict(rows_of(final, "key", "value")) == live
    left = purchases.enriched_with_final(log(spark, PURCHASE_LOG), final)
    assert rows_of(left, "seq", "value") == sorted((s, _text(v, live.get(k))) for s, k, v in PURCHASE_LOG)


def test_compaction_keeps_tombstones_and_the_table(spark):
    changes = log(spark, PROFILE_LOG)
    compacted = compact_log(changes)
    assert dict(rows_of(compacted, "key", "seq")) == {"mo": 40, "Kim": 23, "kim": 24, "kim ": 25, "lu": 38, "gil": 28}
    assert rows_of(profiles.live_profiles(compacted), "key", "value") == rows_of(profiles.live_profiles(changes), "key", "value")
    assert rows_of(profiles.deleted(changes), "key", "deleted_seq") == [("lu", 38)]


def test_reports(spark):
    changes, bought = log(spark, PROFILE_LOG), log(spark, PURCHASE_LOG)
    for width in (1, 7, 1000):
        assert rows_of(reports.profile_changes(changes, width), "creations", "updates", "resends", "deletes") == [(7, 1, 1, 2)]
        assert rows_of(reports.version_purchases(bought, changes, width), "key", "version_seq", "purchases") == [
            ("Kim", 23, 1), ("gil", 28, 1), ("kim", 24, 1), ("lu", 34, 1), ("mo", 22, 2), ("mo", 40, 1)]
    copies = reports.landing_copies(log(spark, [(1, "a", "x"), (1, "a", "x"), (1, "a", "x"), (2, "a", "x")]), "text_lines")
    assert rows_of(copies, "repeated_records", "extra_copies") == [(1, 2)]
    keys = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "key string")
    assert rows_of(reports.top_keys(keys, "log", 2), "rank", "key", "records", "share") == [(1, "c", 2, 0.5), (2, "a", 1, 0.25)]
    votes = colours.valid_votes(log(spark, [(1, None, "kim,red"), (2, None, "gil,blue"), (3, None, "zoe,red")]))
    seen = {r["key"]: (r["purchases"], r["colour"]) for r in
            reports.overview(profiles.live_profiles(changes), bought, votes).collect()}
    assert seen == {"mo": (4, None), "Kim": (1, "red"), "kim": (1, "red"), "kim ": (0, None), "gil": (1, "blue"),
                    "lu": (3, None), "stranger": (1, None)}


def test_restated_balances(spark):
    day = 86_400_000
    rows = spark.createDataFrame([
        ("a", 10, 0, datetime(1970, 1, 1, 5)), ("a", 5, 0, datetime(1970, 1, 3)), ("a", 1, 2 * day, datetime(1970, 1, 3))],
        "key string, amount bigint, time_ms bigint, log_time timestamp")
    assert rows_of(reports.restated_balances(rows), "closing_balance", "restated_balance", "late_records") == [
        (10, 15, 1), (16, 16, 0)]


def test_distinct_estimate_counts_the_empty_token(spark):
    lines = log(spark, [(0, None, "...a.."), (1, None, ""), (2, None, "a b"), (3, None, None)])
    assert words.distinct_words_estimate(lines).first()["distinct_words"] == 3.0


def test_as_processed_enrichment_does_not_depend_on_blocks(spark, tables):
    from tests.conftest import spark_rows
    from tidelog.sources.logs import read_records

    folder = tables("odd")
    cols = ("seq", "log_time", "key", "value")
    bought = read_records(spark, folder, "user_purchases", list(cols)).filter("value IS NOT NULL")
    changes = read_records(spark, folder, "user_profiles", list(cols))
    columns = ["seq", "key", "value", "matched"]
    whole = spark_rows(purchases.as_processed(bought, changes), columns)
    for width_us in (3_600_000_000, 777_000_000):
        assert spark_rows(purchases.as_processed(bought, changes, width_us=width_us), columns) == whole
