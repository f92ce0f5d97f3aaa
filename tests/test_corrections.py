"""Corrections of a written enriched log: right rows, few chunks, and no text left behind."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from tests.conftest import duck_rows, spark_rows
from tidelog.plans import corrections
from tidelog.plans.purchases import purchases_as_of

# Made-up purchases and profile changes; ann is deleted and comes back, bob's profile comes late.
BUYS = [(1, "ann", "a"), (2, "bob", "b"), (11, "ann", "Order,UserInfo=[x] é"), (12, None, "c"), (21, "ann", "d"),
        (22, "cat", "e"), (31, "bob", "f"), (32, "eve", "g"), (41, "ann", "h")]
CHANGES = [(0, "ann", "SECRET1"), (5, "ann", "SECRET2"), (15, "ann", None), (18, "ann", "NEW"), (25, "bob", ""),
           (26, "bob", "B2"), (28, "cat", None), (35, "eve", "E"), (36, "eve", None)]


@pytest.fixture
def log(spark, tmp_path):
    buys, changes = (spark.createDataFrame(rows, "seq long, key string, value string") for rows in (BUYS, CHANGES))
    found = corrections.EnrichedLog(spark, str(tmp_path), 10)
    found.write(purchases_as_of(buys, changes))
    return found, changes


def infos(log):
    return {r.seq: r.value.rsplit("UserInfo=", 1)[1] for r in log.log.read().collect()}


def stored_text(folder):
    return "".join(str(v) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)
                   for v in pq.ParquetFile(f).read().column("value").to_pylist())


def test_erasure_leaves_no_text(log, tmp_path):
    log, changes = log
    before = log.log.manifest()
    assert infos(log)[1] == "[SECRET1]" and "SECRET2" in stored_text(tmp_path / "log")
    assert log.erase_deleted(changes) == []
    assert infos(log) == {1: "null", 2: "null", 11: "null", 12: "null", 21: "[NEW]", 22: "null", 31: "[B2]", 32: "null",
                          41: "[NEW]"}
    assert "SECRET" not in stored_text(tmp_path / "log")
    assert {r.value for r in log.log.read().filter("seq = 11").collect()} == {"Purchase=Order,UserInfo=[x] é,UserInfo=null"}
    after = log.log.manifest()
    assert {chunk for chunk in before if before[chunk] != after[chunk]} == {0, 1}
    log.erase_deleted(changes)
    assert log.log.manifest() == after


def test_late_profiles_complete_purchases(log):
    log, changes = log
    old = infos(log)
    log.complete_late(changes)
    assert infos(log) == old | {2: "[]"}
    after = log.log.manifest()
    log.complete_late(changes)
    assert log.log.manifest() == after
    assert [r.profile_seq for r in log.log.read().filter("profile_seq is not null").collect()] == [25]


@pytest.mark.parametrize("job,sql,columns", [
    (corrections.erase_deleted_profiles_job, corrections.ERASED_PURCHASES_SQL, ["seq", "key", "value"]),
    (corrections.complete_late_profiles_job, corrections.COMPLETED_PURCHASES_SQL, ["seq", "key", "value", "profile_seq"])])
def test_jobs_equal_reference_sql(spark, tables, monkeypatch, job, sql, columns):
    monkeypatch.setattr(corrections, "ROWS_PER_CHUNK", 300)
    for scale in ("sf0.01", "odd"):
        assert spark_rows(job(spark, tables(scale)), columns) == duck_rows(tables(scale), sql, columns)
