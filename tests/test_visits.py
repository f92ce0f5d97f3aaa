"""Visits against SQL, with a hot user's activities cut into many blocks."""

from __future__ import annotations

import pytest

from tests.conftest import duck_rows, spark_rows
from tidelog.plans import visits


@pytest.mark.parametrize("rows_per_block", [50, 4_000_000])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits_equal_reference_sql(spark, tables, monkeypatch, scale, rows_per_block):
    monkeypatch.setattr(visits.visits, "__defaults__", (visits.PAUSE_MINUTES, rows_per_block))
    found = visits.user_visits_job(spark, tables(scale))
    assert spark_rows(found, found.columns) == duck_rows(tables(scale), visits.USER_VISITS_SQL, found.columns)
