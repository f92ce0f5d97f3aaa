"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest

from tidelog.session import local_session

LOGS = ("text_lines", "colour_votes", "bank_transactions", "user_profiles", "user_purchases",
        "documents")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="tidelog-tests-")
    yield local_session(cores=8, shuffle_partitions=8, app_name="tidelog-tests",
                        checkpoint_dir=folder)


@pytest.fixture(scope="session")
def tables():
    """Folder of a scale's tables, by name: ``tables('sf0.01')``."""
    return lambda name: os.path.join(data_root(), name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple(
        (v is None, str(type(v)), v if v is not None else 0) for v in r))


def arrow_rows(table, columns) -> list[tuple]:
    data = table.select(list(columns)).to_pylist()
    return _sorted([tuple(_norm(row[c]) for c in columns) for row in data])


def spark_rows(df, columns) -> list[tuple]:
    return arrow_rows(df.toArrow(), columns)


def duck_rows(tables_dir: str, sql: str, columns) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return arrow_rows(con.sql(sql).to_arrow_table(), columns)
    finally:
        con.close()
