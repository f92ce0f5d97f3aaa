"""Relations that must hold between the jobs' results on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tidelog.plans import balances, colours, profiles, purchases, words

SCALES = ["sf0.01", "odd"]


def _last_per_key(df, key, order, value):
    newest = df.groupBy(key).agg(F.max_by(value, F.struct(*order)).alias(value))
    return spark_rows(newest, [key, value])


@pytest.mark.parametrize("scale", SCALES)
def test_last_update_per_key_is_the_final_table(spark, tables, scale):
    folder = tables(scale)
    assert _last_per_key(words.word_count_updates_job(spark, folder), "word", ["seq", "pos"], "count") == \
        spark_rows(words.word_count_job(spark, folder), ["word", "count"])
    assert _last_per_key(colours.favourite_colour_updates_job(spark, folder), "colour", ["seq", "sub"],
                         "count") == spark_rows(colours.favourite_colour_job(spark, folder), ["colour", "count"])
    assert _last_per_key(balances.bank_balance_updates_job(spark, folder), "key", ["seq"], "value") == \
        spark_rows(balances.bank_balance_job(spark, folder), ["key", "value"])


@pytest.mark.parametrize("scale", SCALES)
def test_colour_counts_sum_to_the_voters(spark, tables, scale):
    folder = tables(scale)
    total = colours.favourite_colour_job(spark, folder).agg(
        F.sum(F.col("count").cast("bigint")).alias("n")).first()["n"]
    assert total == colours.latest_vote_per_user_job(spark, folder).count()


@pytest.mark.parametrize("scale", SCALES)
def test_inner_logs_are_the_matched_left_rows(spark, tables, scale):
    folder = tables(scale)
    left = purchases.enrich_purchases_job(spark, folder)
    columns = ["seq", "key", "value"]
    assert spark_rows(purchases.enrich_purchases_inner_job(spark, folder), columns) == \
        spark_rows(left.filter("matched"), columns)
    unmatched = spark_rows(purchases.purchases_without_profile_job(spark, folder), ["seq"])
    assert unmatched == spark_rows(left.filter("NOT matched"), ["seq"])
    final_left = purchases.purchases_final_profile_left_job(spark, folder)
    assert spark_rows(purchases.purchases_final_profile_inner_job(spark, folder), columns) == \
        spark_rows(final_left.filter(~F.col("value").endswith("UserInfo=null")), columns)


@pytest.mark.parametrize("scale", SCALES)
def test_compaction_keeps_the_table(spark, tables, scale):
    folder = tables(scale)
    compacted = profiles.compact_profile_log_job(spark, folder)
    columns = ["key", "value", "seq"]
    assert spark_rows(profiles.live_profiles(compacted), columns) == \
        spark_rows(profiles.live_profiles_job(spark, folder), columns)
    deleted = spark_rows(profiles.deleted_profiles_job(spark, folder), ["key"])
    assert deleted == spark_rows(compacted.filter(F.col("value").isNull()), ["key"])
