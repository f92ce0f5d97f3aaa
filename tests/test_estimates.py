"""Jobs whose output is an estimate or not fixed, checked against exact
brute-force results over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows
from tidelog.plans import balances, colours, words

SCALES = ["sf0.01", "odd"]


def _exact_word_counts(folder):
    return dict(duck_rows(folder, words.WORD_TOTALS_SQL, ["word", "count"]))


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_within_two_percent(spark, tables, scale):
    folder = tables(scale)
    exact = len(_exact_word_counts(folder))
    estimate = words.distinct_words_job(spark, folder).first()["distinct_words"]
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_words_bounds(spark, tables, scale):
    folder = tables(scale)
    counts = {w: int(c) for w, c in _exact_word_counts(folder).items()}
    total = sum(counts.values())
    got = {r["word"]: r["share"] for r in words.frequent_words_job(spark, folder).collect()}
    must = {w for w, c in counts.items() if c >= 0.001 * total}
    assert must <= set(got)
    for word, share in got.items():
        assert counts[word] >= 0.0008 * total
        exact = counts[word] / total
        assert abs(share - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_voters_within_two_percent(spark, tables, scale):
    folder = tables(scale)
    exact = len(duck_rows(folder, colours.LATEST_VOTES_SQL, ["user"]))
    estimate = colours.distinct_voters_approx_job(spark, folder).first()["voters"]
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_balance_percentiles_rank_bound(spark, tables, scale):
    folder = tables(scale)
    exact = sorted(int(v.split('"balance":')[1].split(",")[0]) for _, v in
                   duck_rows(folder, balances.BALANCES_SQL, ["key", "value"]))
    n = len(exact)
    for row in balances.balance_percentiles_approx_job(spark, folder).collect():
        p, b = row["p"], row["balance"]
        # Ranks (1-based) holding this balance must come within 0.01 N of p N.
        ranks = [i + 1 for i, v in enumerate(exact) if v == b]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
    assert sorted(r["p"] for r in balances.balance_percentiles_approx_job(spark, folder).collect()) == \
        [0.5, 0.9, 0.99]


@pytest.mark.parametrize("scale", SCALES)
def test_changelogs_end_at_the_final_tables(spark, tables, scale):
    folder = tables(scale)

    def last_per_key(df, key):
        newest = df.groupBy(key).agg(F.max_by("value_col", "commit_id").alias("v"))
        return sorted((r[key], r["v"]) for r in newest.collect())

    word_log = words.word_changelog_job(spark, folder).withColumnRenamed("count", "value_col")
    assert last_per_key(word_log, "word") == sorted(_exact_word_counts(folder).items())

    balance_log = balances.bank_balance_changelog_job(spark, folder).withColumnRenamed("value", "value_col")
    assert last_per_key(balance_log, "key") == sorted(
        duck_rows(folder, balances.BALANCES_SQL, ["key", "value"]))

    colour_log = colours.favourite_colour_changelog_job(spark, folder).withColumnRenamed("count", "value_col")
    assert last_per_key(colour_log, "colour") == sorted(
        duck_rows(folder, colours.COLOUR_COUNTS_SQL, ["colour", "count"]))
