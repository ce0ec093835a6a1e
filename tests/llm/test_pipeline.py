"""The whole corpus pipeline: each stage's decisions, and tables with nulls, repeated rows and repeated keys."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.llm.toxicity import without_toxic
from loanbook.session import shared_dir


def test_pipeline_keeps_the_columns_and_deals_all_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = set(os.listdir(shared_dir(spark, "intermediate"))) if os.path.isdir(shared_dir(spark, "intermediate")) else set()
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == [*docs.columns, "shard", "slot"]
    counts = [r["count"] for r in rows.groupBy("shard").count().collect()]
    assert counts and max(counts) - min(counts) <= 1
    assert rows.select("text").exceptAll(docs.select("text").union(docs.select("text")).union(docs.select("text"))).count() == 0
    assert [n.split("-")[0] for n in set(os.listdir(shared_dir(spark, "intermediate"))) - before] == ["shards"]


def test_every_stage_takes_effect(spark, data_root, scratch_dir):
    """Real documents with two made-up additions: a near copy of each fiftieth, and one that holds a benchmark item."""
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    copies = docs.where("doc_id % 50 = 0 AND n_chars > 500").withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.concat("text", F.lit(" more"))})
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text IS NOT NULL").first()["text"]
    draw = random.Random(1)
    prose = " ".join("".join(draw.choices("abcdefghijklm", k=6)) for _ in range(200))
    leak = docs.limit(1).withColumns({"doc_id": F.lit(2 * 10**9), "text": F.lit(f"{prose} {item} {prose[::-1]}")})
    docs.union(copies).union(leak).write.parquet(f"{scratch_dir}/documents.parquet")
    for table in ("labels", "benchmark"):
        os.symlink(f"{folder}/{table}.parquet", f"{scratch_dir}/{table}.parquet")

    toxic = labels.where("toxic = 1").join(docs, "doc_id")
    left = without_toxic(docs, scratch_dir)
    assert left.join(toxic, "doc_id", "left_semi").count() < 0.4 * toxic.count() and left.count() > 0.9 * (docs.count() - toxic.count())

    ids = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert 2 * 10**9 not in ids and len(ids) > 300
    assert not [i for i in ids if i >= 10**9] and not ids & {r.doc_id for r in toxic.select("doc_id").exceptAll(left.select("doc_id")).collect()}
