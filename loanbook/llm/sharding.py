"""Deals documents into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank says how far through its source it stands, from an offset of the
source's own, so that many small sources spread as well. Sorted by it, the sources
interleave in proportion, and equal cuts of that order are the shards.
Their row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.mixing import unit_hash
from loanbook.llm.scratch import documents, saved, small

SHARDS = 8


def _ranked(rows: DataFrame, total: int, by: list[str]) -> DataFrame:
    """Adds ``rank`` (from 0) and ``group_rows`` within the columns ``by``, in order
    of ``at``, an evenly spread number in [0, 1), then ``tie``.

    Rows are ranked inside slices of ``at``, whose counts give where each slice
    begins. There are four times as many slices as the root of the row count,
    so both a slice and the table of slices stay small however large the input.
    """
    slices = int(4 * total ** 0.5) + 1
    sliced = rows.withColumn("slice", F.least(F.floor(F.col("at") * slices), F.lit(slices - 1)))
    counts = sliced.groupBy(*by, "slice").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*by)
    before = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = saved(counts.select(*(F.col(c).alias(f"{c}_of") for c in by), F.col("slice").alias("slice_of"),
                                 F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"),
                                 F.sum("n").over(group).alias("group_rows")), "slices")
    same = sliced["slice"] == begins["slice_of"]
    for c in by:
        same &= sliced[c].eqNullSafe(begins[f"{c}_of"])
    place = F.row_number().over(Window.partitionBy(*by, "slice").orderBy("at", "tie"))
    return (sliced.join(small(begins), same).withColumn("rank", F.col("begin") + place - 1)
            .select(*rows.columns, "rank", "group_rows"))


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps, per shard).

    Null is a source of its own. Wholly equal rows, repeated ids included, are
    interchangeable and get a slot each.
    An input column named shard or slot is replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    content = F.xxhash64(*kept)
    rows = docs.select(F.struct(*kept).alias("doc"), F.col("source").alias("group"), unit_hash(seed, content).alias("at"),
                       F.struct(F.col("doc_id").alias("id"), content.alias("content")).alias("tie"))
    total = docs.count()
    within = _ranked(rows, total, ["group"])
    spread = within.select("doc", F.struct("group", "tie").alias("tie"),
                           ((F.col("rank") + unit_hash(seed, F.col("group"))) / F.col("group_rows")).alias("at"))
    placed = _ranked(spread, total, [])
    shard = F.expr(f"(rank * {shards}) div group_rows")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc.*", "shard", F.expr(f"rank - (shard * group_rows + {shards - 1}) div {shards}").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and its text's checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents(spark, data_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharded(narrow).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                  F.lit(None).cast("int").alias("grown_shard"))
