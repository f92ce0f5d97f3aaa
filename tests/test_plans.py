"""Physical plans: no Python in batch jobs, pushdown, pruning, runtime broadcast."""

from __future__ import annotations

import re

import pytest

from tidelog.plans import balances, colours, profiles, purchases, words

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonMapInArrow")

BATCH_JOBS = [
    words.word_count_documents_job, words.word_count_updates_job, words.top_words_job,
    words.distinct_words_job, words.frequent_words_job, colours.favourite_colour_updates_job, colours.favourite_colour_as_of_job,
    balances.bank_balance_as_of_job, balances.bank_balance_updates_job, balances.late_transactions_job,
    balances.running_balance_low_job, balances.daily_balance_snapshots_job,
    balances.balance_percentiles_approx_job, profiles.profile_versions_job,
    profiles.deleted_profiles_job, purchases.enrich_purchases_left_job,
    purchases.purchases_final_profile_left_job, purchases.enrichment_drift_job,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_run_no_python(spark, tables, job):
    assert not PYTHON_NODES.search(executed_plan(job(spark, tables("sf0.01"))))


def test_time_cut_and_columns_reach_the_scan(spark, tables):
    plan = balances.bank_balance_as_of_job(spark, tables("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "LessThan(log_time" in scan
    assert "msg_id" not in scan.split("ReadSchema:")[1]
    docs = words.word_count_documents_job(spark, tables("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<text:string>" in docs


def test_small_final_table_is_broadcast_at_runtime(spark, tables):
    plan = executed_plan(purchases.purchases_final_profile_left_job(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan
