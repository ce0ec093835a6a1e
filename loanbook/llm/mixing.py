"""Mixes sources to target weights by repeating or thinning their documents.

A document's size is its number of words: maximal runs of characters other than
space and ``\\t\\n\\v\\f\\r``. Sources share the words of the whole table by weight.
A source gives at most ``max_repeats`` times its own words; what it can't give
goes to the others by weight. Each source's repetition rate is its target over
its words: every document comes floor(rate) times, and once more if a draw
seeded by its own id and text falls below the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.scratch import documents, saved, small

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(seed: Column | int, *columns: Column) -> Column:
    """Number in [0, 1) that the seed and the columns alone decide."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed.cast("long"), *columns), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """(source, source_size, target) for a table of (source, size), one row a source.

    Sources in code-point order, null last, take the weights in turn. Sorted by
    how soon they reach their limit, the level at which the targets add up to
    all words is the largest that any number of full sources leaves to the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumnRenamed("size", "source_size")
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
            .withColumn("limit", F.col("source_size") * float(max_repeats))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _fraction() -> Column:
    return F.col("rate") - F.floor("rate")


def _key(docs: DataFrame) -> Column:
    """What decides a document's draws: its id and text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _sized(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(docs).alias("key")), "sizes")


def source_rates(sized: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """One row a source: its words, target, repetition rate and draw seed.

    In a small source a few long documents can carry the mix far from its
    target. Of SEEDS seeds each source gets the one whose draws come nearest.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), weights, max_repeats)
    rates = saved(targets.withColumn("rate", F.coalesce(
        F.least(F.try_divide("target", "source_size"), F.lit(float(max_repeats))), F.lit(0.0))), "targets")
    drawn = [F.sum(F.when(unit_hash(seed + k, F.col("key")) < _fraction(), F.col("size")).otherwise(0)) for k in range(SEEDS)]
    wanted = F.first("source_size") * F.first(_fraction())
    tries = F.array(*(F.struct(F.abs(d - wanted).alias("off"), F.lit(seed + k).alias("seed")) for k, d in enumerate(drawn)))
    same = sized["source"].eqNullSafe(rates["source"])
    return saved(sized.join(small(rates), same).groupBy(rates["source"]).agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"),
        F.array_min(tries)["seed"].alias("seed")), "rates")


def _with_copies(rows: DataFrame, source: str, rates: DataFrame) -> DataFrame:
    """Adds source_size, target and copies to rows that have ``source`` and a ``key``."""
    rates = rates.withColumnRenamed("source", "source_of")
    extra = unit_hash(F.col("seed"), F.col("key")) < _fraction()
    return rows.join(small(rates), F.col(source).eqNullSafe(F.col("source_of"))).select(
        *rows.columns, "source_size", "target", (F.floor("rate") + extra.cast("long")).alias("copies"))


def repetition(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every row of ``docs``.

    A null text has no words. Null is a source of its own. A source without
    words has target 0 and no copies. Equal rows get equal draws.
    """
    sized = _sized(docs)
    return _with_copies(sized, "source", source_rates(sized, weights, max_repeats, seed)).drop("key")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """``docs`` with each row as often as ``repetition`` takes it."""
    rates = source_rates(_sized(docs), weights, max_repeats, seed)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), _key(docs).alias("key"))
    taken = _with_copies(rows, "doc.source", rates).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words the mix takes from it."""
    return repetition(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
