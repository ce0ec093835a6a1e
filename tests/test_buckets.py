"""Bucketed tables: what an update writes, keeps and removes."""

import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators.feed import upsert_rows
from loanbook.sources import buckets, store


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_A_BUCKET", 50)


def merge(stored, new):
    return upsert_rows(stored, new, "id")


def folders(root):
    return {os.path.join(d, n) for d, names, _ in os.walk(f"{root}/data") for n in names if n.startswith("bucket=")}


def test_an_update_writes_only_the_buckets_it_changes(spark, scratch_dir, small_buckets):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("value"))
    assert buckets.upsert(rows, scratch_dir, "id", merge).count() == 1000
    first = folders(scratch_dir)
    assert len(first) > 15

    few = spark.createDataFrame([(3, 100), (4, 100), (5, 5), (2000, 1)], "id long, value long")  # 5 has that value already
    found = {r["id"]: r["value"] for r in buckets.upsert(few, scratch_dir, "id", merge).collect()}
    assert found == {i: i % 7 for i in range(1000)} | {3: 100, 4: 100, 2000: 1}
    second = folders(scratch_dir)
    assert first < second and 1 <= len(second - first) <= 3  # the version before stays readable

    buckets.upsert(few, scratch_dir, "id", merge)
    assert folders(scratch_dir) == second and store.versions(spark, f"{scratch_dir}/manifest") == [0, 1]

    buckets.upsert(few.withColumn("value", F.lit(7).cast("long")), scratch_dir, "id", merge)
    assert first - folders(scratch_dir)  # what the last two versions don't use is gone


def test_a_repeated_batch_starts_from_the_version_before_it(spark, scratch_dir, small_buckets):
    def add(stored, new):  # not idempotent, so a batch that counted twice would show
        both = new if stored is None else stored.union(new)
        return both.groupBy("id").agg(F.sum("value").alias("value"))

    rows = spark.range(200).select("id", F.lit(1).cast("long").alias("value"))
    for version in (0, 1, 1, 2, 2):
        found = buckets.upsert(rows, scratch_dir, "id", add, version)
    assert {r["value"] for r in found.collect()} == {3}


def test_replaced_tables_keep_repeats_and_lose_missing_rows(spark, scratch_dir, small_buckets):
    rows = spark.range(300).union(spark.range(10))
    table = buckets.replaced(None, rows, "id", scratch_dir)
    assert buckets.read(spark, table).count() == 310
    fewer = buckets.replaced(table, rows.where("id <> 5"), "id", scratch_dir)
    assert buckets.read(spark, fewer).count() == 308
    assert sum(fewer.buckets[n] != b for n, b in table.buckets.items()) == 1
    empty = buckets.replaced(fewer, rows.limit(0), "id", scratch_dir)
    assert buckets.read(spark, empty).columns == ["id"] and buckets.read(spark, empty).count() == 0


def test_a_growing_table_gets_more_buckets(spark, scratch_dir, small_buckets):
    for version, (start, end) in enumerate([(0, 60), (60, 1000), (1000, 1040)]):
        stored = buckets.upsert(spark.range(start, end).select("id", (F.col("id") % 7).alias("value")), scratch_dir, "id", merge, version)
        assert sorted(map(tuple, stored.collect())) == [(i, i % 7) for i in range(end)]
    table = buckets.read_manifest(spark, store.version_path(f"{scratch_dir}/manifest", 2))
    assert table.size == 20 + 1 and max(b.rows for b in table.buckets.values()) < 3 * 50
