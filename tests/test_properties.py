"""Randomised checks of the order-sensitive operators against brute force.

The logs are random: a few hot keys, seqs in any order, null values and
tombstones, so block boundaries fall anywhere inside a key's history.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidelog.operators.scan import Running, running

KEYS = st.sampled_from(["hot", "hot", "hot", "warm", "a", "b", None])
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(draw, size):
    seqs = draw(st.permutations(list(range(size))))
    keys = draw(st.lists(KEYS, min_size=size, max_size=size))
    values = draw(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=size, max_size=size))
    return [(s, k, v) for s, k, v in zip(seqs, keys, values)]


@st.composite
def logs(draw):
    return _log(draw, draw(st.integers(1, 40)))


@SETTINGS
@given(rows=logs(), width=st.sampled_from([None, 1, 3, 7, 100]))
def test_running_matches_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint").filter(F.col("key").isNotNull())
    block = None if width is None else F.floor(F.col("seq") / F.lit(width))
    specs = [Running("s", "sum", "v"), Running("c", "count", "v"), Running("mx", "max", "v"),
             Running("mn", "min", "v"), Running("last", "last", "v"),
             Running("prev_max", "max", "v", inclusive=False),
             Running("prev_last", "last", "v", inclusive=False)]
    got = {r["seq"]: r for r in running(df, ["key"], ["seq"], specs, block=block).collect()}
    for seq, key, _ in rows:
        if key is None:
            continue
        before = [v for s, k, v in sorted(rows) if k == key and s < seq]
        upto = before + [next(v for s, k, v in rows if s == seq)]
        live, prior = [v for v in upto if v is not None], [v for v in before if v is not None]
        r = got[seq]
        assert r["s"] == sum(live)
        assert r["c"] == len(live)
        assert r["mx"] == (max(live) if live else None)
        assert r["mn"] == (min(live) if live else None)
        assert r["last"] == (live[-1] if live else None)
        assert r["prev_max"] == (max(prior) if prior else None)
        assert r["prev_last"] == (prior[-1] if prior else None)


@st.composite
def two_logs(draw):
    size = draw(st.integers(1, 30))
    events = []
    for seq, key, value in _log(draw, size):
        side = draw(st.sampled_from(["purchase", "profile"]))
        events.append((side, seq, key, None if value is None else f"v{value}"))
    # Some profile changes share a seq with a purchase: the change applies first.
    extra = draw(st.lists(st.tuples(st.integers(0, size - 1), KEYS), max_size=5))
    for seq, key in extra:
        events.append(("profile", seq, key, f"p{seq}"))
    return events


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(1, 13), salt=st.integers(0, 1000))
def test_results_do_not_depend_on_partitioning(spark, tables, partitions, salt):
    from tests.conftest import spark_rows
    from tidelog.plans import balances, colours, words
    from tidelog.sources.logs import read_named_log

    folder = tables("odd")

    def shuffled(name):
        return read_named_log(spark, folder, name).repartition(
            partitions, F.xxhash64(F.col("seq") + F.lit(salt)))

    lines = shuffled("text_lines").dropDuplicates(["seq"])
    assert spark_rows(words.word_count_updates(lines, 97), ["seq", "pos", "word", "count"]) == \
        spark_rows(words.word_count_updates_job(spark, folder), ["seq", "pos", "word", "count"])
    votes = colours.valid_votes(shuffled("colour_votes").dropDuplicates(["seq"]))
    assert spark_rows(colours.colour_counts(votes), ["colour", "count"]) == \
        spark_rows(colours.favourite_colour_job(spark, folder), ["colour", "count"])
    rows = balances.decoded(shuffled("bank_transactions"))
    assert spark_rows(balances.balance_records(balances.balance_totals(rows)), ["key", "value"]) == \
        spark_rows(balances.bank_balance_job(spark, folder), ["key", "value"])
