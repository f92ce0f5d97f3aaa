"""Every job equals an independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_rows, spark_rows
from tidelog.plans import balances, colours, profiles, purchases, words

CASES = [
    (words.word_count_job, words.WORD_TOTALS_SQL),
    (words.word_count_upsert_job, words.WORD_TOTALS_SQL),
    (words.word_count_updates_job, words.WORD_RUNNING_COUNTS_SQL),
    (words.line_tokens_job, words.LINE_TOKENS_SQL),
    (words.line_token_lists_job, words.LINE_TOKEN_LISTS_SQL),
    (words.top_words_job, words.TOP_WORDS_SQL),
    (words.lowercase_lines_job, words.LOWERCASE_LINES_SQL),
    (words.ingest_text_lines_job, words.LANDED_LINES_SQL),
    (words.word_count_documents_job, words.DOCUMENT_WORD_TOTALS_SQL),
    (colours.favourite_colour_job, colours.COLOUR_COUNTS_SQL),
    (colours.favourite_colour_as_of_job, colours.COLOUR_COUNTS_AS_OF_SQL),
    (colours.favourite_colour_updates_job, colours.COLOUR_UPDATES_SQL),
    (colours.parse_colour_votes_job, colours.PARSED_VOTES_SQL),
    (colours.colour_vote_rejects_job, colours.VOTE_REJECTS_SQL),
    (colours.latest_vote_per_user_job, colours.LATEST_VOTES_SQL),
    (colours.ingest_colour_votes_job, colours.LANDED_VOTES_SQL),
    (balances.decode_transactions_job, balances.DECODED_TRANSACTIONS_SQL),
    (balances.transaction_rejects_job, balances.TRANSACTION_REJECTS_SQL),
    (balances.transaction_reject_summary_job, balances.REJECT_SUMMARY_SQL),
    (balances.ingest_transactions_job, balances.LANDED_TRANSACTIONS_SQL),
    (balances.bank_balance_job, balances.BALANCES_SQL),
    (balances.balance_upsert_job, balances.BALANCES_SQL),
    (balances.bank_balance_as_of_job, balances.BALANCES_AS_OF_SQL),
    (balances.bank_balance_updates_job, balances.BALANCE_UPDATES_SQL),
    (balances.bank_balance_without_retries_job, balances.BALANCES_WITHOUT_RETRIES_SQL),
    (balances.transaction_retry_dedup_job, balances.RETRY_DEDUP_SQL),
    (balances.late_transactions_job, balances.LATE_TRANSACTIONS_SQL),
    (balances.running_balance_low_job, balances.RUNNING_LOW_SQL),
    (balances.daily_balance_snapshots_job, balances.DAILY_SNAPSHOTS_SQL),
    (balances.top_accounts_by_balance_job, balances.TOP_ACCOUNTS_SQL),
    (profiles.live_profiles_job, profiles.LIVE_PROFILES_SQL),
    (profiles.compact_profile_log_job, profiles.COMPACTED_PROFILES_SQL),
    (profiles.profile_versions_job, profiles.PROFILE_VERSIONS_SQL),
    (profiles.deleted_profiles_job, profiles.DELETED_PROFILES_SQL),
    (profiles.ingest_user_profiles_job, profiles.LANDED_PROFILES_SQL),
    (purchases.enrich_purchases_job, purchases.ENRICHED_ASOF_SQL),
    (purchases.enrich_purchases_left_job, purchases.ENRICHED_ASOF_LEFT_SQL),
    (purchases.enrich_purchases_inner_job, purchases.ENRICHED_ASOF_INNER_SQL),
    (purchases.purchases_without_profile_job, purchases.UNMATCHED_PURCHASES_SQL),
    (purchases.enrichment_drift_job, purchases.ENRICHMENT_DRIFT_SQL),
    (purchases.purchases_final_profile_left_job, purchases.ENRICHED_FINAL_LEFT_SQL),
    (purchases.purchases_final_profile_inner_job, purchases.ENRICHED_FINAL_INNER_SQL),
    (purchases.purchases_per_user_job, purchases.PURCHASES_PER_USER_SQL),
    (purchases.ingest_user_purchases_job, purchases.LANDED_PURCHASES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, tables, job, sql, scale):
    folder = tables(scale)
    result = job(spark, folder)
    columns = result.columns
    got = spark_rows(result, columns)
    want = duck_rows(folder, sql, columns)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balance_state_sql_renders_the_balances(spark, tables, scale):
    # The typed state and the published JSON are two renderings of one fold.
    folder = tables(scale)
    state = duck_rows(folder, balances.BALANCE_STATE_SQL, ["key", "count", "balance", "time"])
    records = balances.balance_records(spark.createDataFrame(
        [(k, c, b, t // 1000) for k, c, b, t in state],
        "key string, count bigint, balance bigint, time_ms bigint"))
    assert spark_rows(records, ["key", "value"]) == duck_rows(folder, balances.BALANCES_SQL, ["key", "value"])
