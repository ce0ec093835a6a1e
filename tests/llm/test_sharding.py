"""Shards: equal sizes, the same mixture in each, slots without gaps."""

from collections import Counter

from pyspark.sql import functions as F

from loanbook.llm.mixing import unit_hash
from loanbook.llm.sharding import sharded


def test_every_shard_has_the_mixture_and_the_size(spark):
    sources = ["hot"] * 600 + ["a"] * 240 + ["b"] * 80 + [None] * 83
    docs = spark.createDataFrame([(i, f"text {i}", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    rows = sharded(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    by_shard = Counter(r.shard for r in rows)
    assert set(by_shard) == set(range(8)) and max(by_shard.values()) - min(by_shard.values()) <= 1
    for source, n in Counter(sources).items():
        own = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(own[k] - n / 8) <= 2 for k in range(8)), (source, own)
    for k, n in by_shard.items():
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(n))
    again = {(r.doc_id, r.shard, r.slot) for r in sharded(docs.repartition(7, "text"), 8).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_many_tiny_sources_spread_over_all_shards(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                    F.when(F.col("id") < 1000, F.col("id").cast("string")).otherwise("large").alias("source"))
    tiny = Counter(r.shard for r in sharded(docs, 8).where("source <> 'large'").collect())
    assert min(tiny[k] for k in range(8)) > 80 and max(tiny.values()) < 170


def test_shards_are_those_of_a_plain_sort(spark):
    """The same order by Python's own sort, from the same hashes."""
    sources = ["hot"] * 300 + [f"s{i % 40}" for i in range(90)] + [None] * 10
    docs = spark.createDataFrame([(i, f"text {i % 50}", s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    content = F.xxhash64("doc_id", "text", "source")
    rows = docs.select("doc_id", "source", unit_hash(1, content).alias("at"), content.alias("content"), unit_hash(1, F.col("source")).alias("offset")).collect()
    order = []
    for source in set(sources):
        own = sorted((r for r in rows if r.source == source), key=lambda r: (r["at"], r.doc_id, r.content))
        order += [((k + r.offset) / len(own), r.source is not None, r.source or "", r.doc_id) for k, r in enumerate(own)]
    placed = [(i, k * 8 // 400) for k, (*_, i) in enumerate(sorted(order))]
    assert sorted((r.doc_id, r.shard) for r in sharded(docs, 8).collect()) == sorted(placed)


def test_odd_rows(spark):
    rows = [(1, None, "a", 9), (None, "x", None, 9), (2, "", "a", None), (2, "", "a", None), (2, "y" * 100_000, "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    found = sharded(docs, 3)
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert sorted(r["count"] for r in found.groupBy("shard").count().collect()) == [1, 2, 2]
    assert sharded(docs.where(F.lit(False)), 3).count() == 0
