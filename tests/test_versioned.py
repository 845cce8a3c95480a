"""Keyed tables stay readable when a job stops at any moment, and upserts touch few files."""

import os

import pytest
from pyspark.sql import functions as F

from agrolake.sources import versioned
from agrolake.sources.storage import write_text


def content(spark, table):
    return {tuple(r) for r in versioned.read_current(spark, table).select("k", "n").collect()}


def test_upsert_replaces_keys_and_survives_a_stop(spark, tmp_path):
    table = str(tmp_path / "table")
    assert versioned.read_current(spark, table) is None
    rows = lambda *r: spark.createDataFrame(r, "k string, n int")
    versioned.upsert(spark, table, rows(("a", 1), (None, 2)), ["k"])
    versioned.upsert(spark, table, rows((None, 3), ("b", None)), ["k"])
    want = {("a", 1), (None, 3), ("b", None)}
    assert content(spark, table) == want
    # A job that stopped while writing leaves a version without a pointer and half a pointer file.
    rows(("c", 5)).write.parquet(f"{table}/v=stopped")
    write_text(spark, f"{table}/{versioned.POINTERS}/v=stopped.new", "")
    assert content(spark, table) == want


def test_few_keys_touch_few_files(spark, tmp_path):
    table = str(tmp_path / "table")
    versioned.upsert(spark, table, spark.range(1000).selectExpr("id AS k", "1 AS n"), ["k"])
    before = versioned.bucket_folders(spark, table)
    stamps = {f: os.stat(f"{table}/{f}").st_mtime_ns for f in before.values()}
    versioned.upsert(spark, table, spark.createDataFrame([(5, 2), (2000, 2)], "k long, n int"), ["k"])
    after = versioned.bucket_folders(spark, table)
    changed = {b for b in after if after[b] != before[b]}
    assert len(before) == len(after) == 16 and 1 <= len(changed) <= 2
    assert all(os.stat(f"{table}/{f}").st_mtime_ns == t for f, t in stamps.items())
    assert content(spark, table) == {(k, 2 if k == 5 else 1) for k in range(1000)} | {(2000, 2)}


def test_two_jobs_cannot_publish_over_each_other(spark, tmp_path, monkeypatch):
    table, rows = str(tmp_path / "table"), spark.range(2).selectExpr("id AS k", "1 AS n")
    versioned.upsert(spark, table, rows, ["k"])
    monkeypatch.setattr(versioned, "_last_pointer", lambda *_: 0)  # what a slower job had seen
    with pytest.raises(FileExistsError):
        versioned.upsert(spark, table, rows, ["k"])


def test_empty_upserts(spark, tmp_path):
    table, none = str(tmp_path / "table"), spark.createDataFrame([], "k string, n int")
    versioned.upsert(spark, table, none, ["k"])
    assert versioned.read_current(spark, table).count() == 0
    versioned.upsert(spark, table, spark.createDataFrame([("a", 1)], "k string, n int"), ["k"])
    versioned.upsert(spark, table, none, ["k"])
    assert content(spark, table) == {("a", 1)}


def test_added_batches_write_in_proportion_to_their_rows(spark, tmp_path):
    table, batches, size = str(tmp_path / "table"), 16, 500
    newest = lambda rows: rows.groupBy("k").agg(F.max("n").alias("n"))
    for i in range(batches):  # every batch has new keys and one that all batches share
        versioned.add(spark, table, spark.range(i * size, (i + 1) * size).selectExpr(f"IF(id % {size} = 0, -1, id) AS k", f"{i} AS n"), newest)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(*map(str, tmp_path.glob("table/v=*"))).count()
    assert stored <= 3 * batches * size
    want = {(k, k // size) for k in range(batches * size) if k % size} | {(-1, batches - 1)}
    settled = lambda: [tuple(r) for r in newest(versioned.read_current(spark, table)).collect()]
    assert set(settled()) == want and len(settled()) == len(want)
    versioned.add(spark, table, spark.createDataFrame([(-1, 0)], "k long, n int"), newest)  # an old batch again
    assert set(settled()) == want and len(settled()) == len(want)
