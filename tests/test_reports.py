"""Report jobs on small logs made up for the test, away from the UTC time zone."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tidelog.plans import balances, reports
from tidelog.sources.logs import LOG_SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@pytest.fixture
def logs(spark, tmp_path):
    """Writes logs given by name; the others are empty.  Returns their folder."""
    def write(**rows):
        for name, schema in LOG_SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield write
    spark.conf.set("spark.sql.session.timeZone", zone)


def deposit(amount: int, time: str) -> str:
    return f'{{"name":"x","amount":{amount},"time":"{time}"}}'


def test_equal_deposits_of_one_instant_both_count(spark, logs):
    noon, late = at("2026-03-02T12:00:00"), at("2026-03-04T00:30:00")
    folder = logs(bank_transactions=[
        (1, noon, None, "ann", deposit(5, "2026-03-02T11:00:00Z")),
        (2, noon, None, "ann", deposit(5, "2026-03-02T11:00:00Z")),
        (2, noon, None, "ann", deposit(5, "2026-03-02T11:00:00Z")),
        (3, late, None, "ann", deposit(1, "2026-03-02T23:30:00Z"))])
    rows = reports.balance_restatement_job(spark, folder).collect()
    assert [(str(r.day), r.closing_balance, r.restated_balance, r.late_records) for r in rows] == [
        ("2026-03-02", 10, 11, 1)]


def test_purchases_without_payload_are_not_counted(spark, logs):
    noon = at("2026-03-02T12:00:00")
    folder = logs(user_purchases=[(1, noon, "ann", "Order 1"), (2, noon, "ann", None), (3, noon, "bob", None)])
    rows = reports.customer_overview_job(spark, folder).collect()
    assert [(r.key, r.purchases) for r in rows] == [("ann", 1)]


def test_days_are_utc_days(spark, logs):
    night = at("2026-03-02T01:00:00")
    folder = logs(user_profiles=[(1, night, "ann", "p"), (1, night, "ann", "p")],
                  colour_votes=[(1, night, None, "ann,pink")])
    landed = reports.landing_copies_job(spark, folder).collect()
    assert {(r.log, str(r.day), r.extra_copies) for r in landed} == {
        ("user_profiles", "2026-03-02", 1), ("colour_votes", "2026-03-02", 0)}
    assert [str(r.day) for r in reports.profile_changes_job(spark, folder).collect()] == ["2026-03-02"]
    assert [str(r.day) for r in reports.vote_reject_summary_job(spark, folder).collect()] == ["2026-03-02"]


@pytest.mark.parametrize("job", [balances.decode_transactions_job, balances.transaction_rejects_job,
                                 balances.bank_balance_updates_job])
def test_payloads_are_parsed_once(spark, tables, job):
    plan = job(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # One parse of the payload and one of the rare text that may close the bracket early.
    assert plan.count("parseJson") <= 2 * plan.count("Relation [")
