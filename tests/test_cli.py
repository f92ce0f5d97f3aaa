"""The command-line runner writes a job's result to the given folder."""

from __future__ import annotations

import tempfile

from tests.conftest import spark_rows
from tidelog.__main__ import main
from tidelog.plans import balances


def test_runner_writes_the_job_result(spark, tables):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    main(["plans.balances.top_accounts_by_balance_job", tables("sf0.01"), out])
    columns = ["rank", "key", "balance", "count"]
    assert spark_rows(spark.read.parquet(out), columns) == \
        spark_rows(balances.top_accounts_by_balance_job(spark, tables("sf0.01")), columns)
