"""The transaction decoder against a plain-Python statement of its rules,
on random payloads (all made up for the test, many deliberately broken)."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidelog.plans import balances

INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z")
NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")


def expected(value):
    """``(amount, time_ms, reason)`` by the decoding rules."""
    if value is None:
        return None, None, "null_value"
    try:
        obj = json.loads(value)
    except ValueError:
        return None, None, "bad_json"
    if not isinstance(obj, dict):
        return None, None, "bad_json"
    if "amount" not in obj:
        return None, None, "missing_amount"
    if "time" not in obj:
        return None, None, "missing_time"
    t = obj["time"]
    if not isinstance(t, str) or not INSTANT.fullmatch(t):
        return None, None, "bad_time"
    try:
        moment = datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None, None, "bad_time"
    fraction = t[20:-1] if len(t) > 20 else ""
    time_ms = int(moment.timestamp()) * 1000 + int((fraction + "000")[:3])
    a = obj["amount"]
    if isinstance(a, bool):
        amount = 1 if a else 0
    elif isinstance(a, int):
        amount = a
    elif isinstance(a, float):
        amount = int(a)
    elif isinstance(a, str) and NUMBER.fullmatch(a):
        amount = int(Decimal(a))
    else:
        amount = 0
    return amount, time_ms, None


def instants():
    valid = st.builds(
        lambda y, mo, d, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}Z",
        st.integers(1950, 2030), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
        st.integers(0, 59), st.integers(0, 59),
        st.sampled_from(["", ".1", ".120", ".123999", ".987654321"]))
    odd = st.sampled_from(["2024-02-30T00:00:00Z", "2024-04-08", "nope", "2024-04-08T00:00:00",
                           "2024-04-08T00:00:00.1234567890Z", "2024-04-08 00:00:00Z", ""])
    return st.one_of(valid, odd, st.none(), st.integers(0, 10**9), st.booleans())


def amounts():
    return st.one_of(
        st.integers(-10**12, 10**12), st.booleans(), st.none(),
        st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False),
        st.sampled_from(["12", "12.7", "-12.9", "1e3", "x", "", " 12", "+5", "0012"]),
        st.lists(st.integers(0, 3), max_size=2), st.just({"v": 1}))


@st.composite
def payloads(draw):
    fields = []
    if draw(st.booleans()) or draw(st.booleans()):
        fields.append(("amount", draw(amounts())))
    if draw(st.booleans()) or draw(st.booleans()):
        fields.append(("time", draw(instants())))
    if draw(st.booleans()):
        fields.append(("name", draw(st.text(max_size=5))))
    if draw(st.booleans()):
        fields.append(("extra", draw(st.integers())))
    fields = draw(st.permutations(fields))
    text = json.dumps(dict(fields), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    shape = draw(st.sampled_from(["as is", "as is", "as is", "padded", "truncated", "array", "null"]))
    if shape == "padded":
        return " \n" + text + "\t "
    if shape == "truncated":
        return text[: draw(st.integers(0, max(0, len(text) - 1)))]
    if shape == "array":
        return "[" + text + "]"
    if shape == "null":
        return None
    return text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(payloads(), min_size=1, max_size=60))
def test_decoder_follows_the_rules(spark, values):
    rows = [(i, "acct", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq bigint, key string, value string")
    got = {r["seq"]: (r["amount"] if r["reason"] is None else None,
                      r["time_ms"] if r["reason"] is None else None, r["reason"])
           for r in balances.with_decoded(df).collect()}
    for seq, _, value in rows:
        assert got[seq] == expected(value), value
