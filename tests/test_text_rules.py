"""Tokenizing and vote parsing against plain-Python statements of the rules,
on random made-up text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidelog.functions.text import line_tokens
from tidelog.plans import colours

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# ASCII word and separator characters, accented Latin, Greek with final
# sigma, dotted capital I, sharp s, a ligature, CJK, an emoji, tab, newline.
ALPHABET = list("abcXYZ019_ .,;:'!-\t\n") + list("éÉüÜçÆ") + list("ΣσςΟΔ") + \
    ["İ", "ß", "ẞ", "ﬁ", "日", "本", "😀", " "]

WORD_SEPARATORS = re.compile(r"[^A-Za-z0-9_]+")


def expected_tokens(line: str) -> list[str]:
    """Lower-case, split at runs of non-word characters, drop trailing
    empty pieces; a line without a separator is one token, itself."""
    pieces = WORD_SEPARATORS.split(line.lower())
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces if WORD_SEPARATORS.search(line.lower()) else [line.lower()]


@SETTINGS
@given(lines=st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_tokens_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq bigint, v string")
    got = {r["seq"]: r["t"] for r in df.select("seq", line_tokens("v").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected_tokens(line), repr(line)


def expected_vote(value):
    """``(user, colour, status)`` by the vote rules."""
    if value is None:
        return None, None, "rejected"
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    has_comma = "," in value
    if has_comma and len(fields) < 2:
        return None, None, "rejected"
    user, colour = (fields[0].lower(), fields[1].lower()) if len(fields) >= 2 else (None, None)
    if not has_comma or colour not in ("red", "green", "blue"):
        return user, colour, "filtered"
    return user, colour, "valid"


VOTE_PARTS = st.sampled_from(["ann", "ANN", "Bob", "", " kai", "ÉLI", "red", "Green", "BLUE",
                              " red", "red\n", "darkred", "yellow", "grün", "via-mobile"])


@st.composite
def votes(draw):
    if draw(st.integers(0, 9)) == 0:
        return None
    parts = draw(st.lists(VOTE_PARTS, min_size=1, max_size=4))
    return ",".join(parts) + draw(st.sampled_from(["", "", ",", ",,"]))


@SETTINGS
@given(values=st.lists(votes(), min_size=1, max_size=60))
def test_vote_parsing_follows_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, value string")
    got = {r["seq"]: (r["user"], r["colour"], r["status"])
           for r in colours.parsed_votes(df).collect()}
    for i, value in enumerate(values):
        assert got[i] == expected_vote(value), repr(value)
