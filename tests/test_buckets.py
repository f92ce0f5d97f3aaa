"""Bucketed tables: changes are whole, repeatable and touch only their buckets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.sources.buckets import BucketTable, hash_bucket, range_bucket
from tidelog.streaming import runs
from tidelog.streaming.runs import SeenPositions

TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_merge_and_repeat(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), TOTALS, hash_bucket("word", buckets=8))
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 5)], TOTALS)
    second = spark.createDataFrame([("a", 10), ("c", 3), ("a", 100)], TOTALS)
    add = lambda df, version: table.merge(df, ["word"], [F.sum("n").alias("n")], version)
    assert rows(table.read()) == []
    add(first, 0)
    for _ in range(3):  # the second change is made three times, as after failures
        add(second, 1)
    assert {(r.word, r.n) for r in table.read().collect()} == {("a", 111), ("b", 2), ("c", 3), (None, 5)}
    assert {r.n for r in table.read(before=1).collect()} == {1, 2, 5}


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), TOTALS, range_bucket("n", 10))
    table.replace(spark.createDataFrame([("x", n) for n in range(50)], TOTALS), set(range(5)), 0)
    before = table.manifest()
    changed = table.read([2]).filter("n <> 25")
    table.replace(changed, {2}, 1)
    assert {b for b, f in table.manifest().items() if f != before[b]} == {2}
    table.replace(spark.createDataFrame([], TOTALS), {0}, 2)
    assert sorted(r.n for r in table.read().collect()) == [n for n in range(10, 50) if n != 25]
    assert len(table.replaced()) == 2
    table.drop_replaced(keep=1)
    assert table.replaced() == [] and len(table.versions()) == 1
    assert table.read().count() == 39


def test_a_bucket_is_one_file_without_adaptive_execution(spark, tmp_path):
    # Streams with state in Spark write their tables so.
    table = BucketTable(spark, str(tmp_path), TOTALS, hash_bucket("word", buckets=4))
    found = spark.range(400).select(F.col("id").cast("string").alias("word"), F.col("id").alias("n")).repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table.replace(found, set(), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(table.read().inputFiles()) == 4 and table.read().count() == 400


def test_a_table_deletes_only_what_it_wrote(spark, tmp_path):
    BucketTable(spark, str(tmp_path), TOTALS, hash_bucket("word")).replace(
        spark.createDataFrame([("old", 1)], TOTALS), set(), 0)
    later = BucketTable(spark, str(tmp_path), TOTALS, hash_bucket("word"))
    later.merge(spark.createDataFrame([("old", 1)], TOTALS), ["word"], [F.sum("n").alias("n")], 1)
    later.drop_replaced(keep=1)
    old, = later.replaced()
    assert os.path.isdir(old) and rows(later.read()) == [("old", 2)]


def test_positions_are_new_once(spark, tmp_path):
    seen, told = SeenPositions(spark, str(tmp_path)), []
    for batch_id, seqs in enumerate([[5, 6, 6, 32768, 32769], [1, 5, 7, 8, 40_000_000], [6, 2, 2, 32769, 32770, 0], []]):
        batch = spark.createDataFrame([(s, "v") for s in seqs], "seq long, value string")
        for _ in range(2):  # each batch is repeated after a failure
            found = sorted(r.seq for r in seen.new(batch, batch_id).collect())
            seen.add(batch, batch_id)
        told.append(found)
    assert told == [[5, 6, 32768, 32769], [1, 7, 8, 40_000_000], [0, 2, 32770], []]


def test_positions_stay_in_few_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "MERGE_EVERY", 3)
    seen = SeenPositions(spark, str(tmp_path))
    for batch_id in range(19):
        seen.add(spark.createDataFrame([(batch_id * 1000,), (-batch_id,)], "seq long"), batch_id)
    assert sorted(seen.table.manifest()) == [8, 17, 18]
    batch = spark.createDataFrame([(s,) for s in range(-20, 20_000, 10)], "seq long")
    known = {*range(0, 19_000, 1000), -10}
    assert {r.seq for r in seen.new(batch, 19).collect()} == {*range(-20, 20_000, 10)} - known


def test_positions_count_per_partition(spark, tmp_path):
    seen = SeenPositions(spark, str(tmp_path))
    seen.add(spark.createDataFrame([(0, 1), (1, 2)], "partition int, seq long"), 0)
    batch = spark.createDataFrame([(0, 1), (0, 2), (1, 1), (1, 2)], "partition int, seq long")
    assert rows(seen.new(batch, 1)) == [(0, 2), (1, 1)]


def test_known_buckets_are_not_looked_up_again(spark, tmp_path, monkeypatch):
    table = BucketTable(spark, str(tmp_path / "many"), TOTALS, hash_bucket("word"))
    changes = spark.createDataFrame([("a", 1), ("b", 2)], TOTALS)
    buckets = table.touched(changes)
    monkeypatch.setattr(type(changes), "collect", None)  # no job may look for buckets now
    table.merge(changes, ["word"], [F.sum("n").alias("n")], 0, buckets)
    single = BucketTable(spark, str(tmp_path / "one"), TOTALS, 0)
    single.merge(changes, ["word"], [F.sum("n").alias("n")], 0)
    monkeypatch.undo()
    assert rows(table.read()) == rows(single.read()) == [("a", 1), ("b", 2)]
