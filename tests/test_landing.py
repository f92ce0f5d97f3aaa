"""Landing a log again into the same folder leaves the same table."""

from __future__ import annotations

import pytest

from tests.conftest import spark_rows
from tidelog.plans import balances, colours, profiles, purchases, words


@pytest.mark.parametrize("job", [
    words.ingest_text_lines_job, colours.ingest_colour_votes_job, balances.ingest_transactions_job,
    profiles.ingest_user_profiles_job, purchases.ingest_user_purchases_job])
def test_landing_twice(spark, tables, tmp_path, job):
    first = job(spark, tables("sf0.001"), str(tmp_path / "out"))
    rows = spark_rows(first, first.columns)
    again = job(spark, tables("sf0.001"), str(tmp_path / "out"))
    assert rows and spark_rows(again, again.columns) == rows
