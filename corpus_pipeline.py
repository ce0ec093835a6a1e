"""Turns raw documents into training shards.

Toxic documents go, one of each group of near copies stays, documents that hold
benchmark items go, sources are mixed to their weights, and the rest is dealt
into shards. Every stage's result is stored before the next one reads it, so a
stage that breaks off starts from files. Only the last result stays on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.contamination import without_benchmark
from loanbook.llm.mixing import mixed
from loanbook.llm.near_duplicates import without_near_duplicates
from loanbook.llm.scratch import documents, drop_all_but_last, saved, saved_tables
from loanbook.llm.sharding import sharded
from loanbook.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, data_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_benchmark(docs, data_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs, before = documents(spark, data_dir), saved_tables()
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
        drop_all_but_last(spark, before)
    return docs
