"""Deletes runs of lines that repeat earlier ones, found with a suffix array over line ids.

1. Lines become 64-bit ids. A line that occurs once ends every repeated run, so
   only stretches of repeated lines matter, and of equal stretches only the first.
2. Prefix doubling sorts all suffixes of these stretches: a suffix's rank by its
   first 2h lines follows from its own rank by h lines and that of the suffix h
   lines on. A rank counts the smaller suffixes, so equal ranks are an interval of
   the suffix array with a common prefix of at least that many lines.
3. For every line, the shortest runs of MIN_WORDS words that start or end there
   are looked up as intervals: a run is equal to another where the ranks of its
   first and last 2^k lines are. In each interval all but the first copy go.

Every repeated run of enough words is a union of such shortest runs, so exactly
the maximal repeated runs are deleted, and sorting can stop at MIN_WORDS lines with words
however long the texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.mixing import word_count
from loanbook.llm.scratch import documents, saved

MIN_WORDS = 50
_RUNS = "array<struct<start:int,lines:int>>"


def _stretches(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts a document's repeated lines into stretches without a gap, and lists the
    shortest runs of enough words that start or end at each line."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(2)
            flat, first = lines.flatten(), np.append(0, np.cumsum(lines.value_lengths().to_numpy()))
            number, ids, words = (flat.field(k).to_numpy() for k in range(3))
            rows: dict[str, list] = {k: [] for k in ("row", "start", "ids", "runs")}
            cuts = np.append(True, np.diff(number) != 1)[:len(number)]
            cuts[first[:-1][first[:-1] < len(number)]] = True
            cuts = np.append(np.flatnonzero(cuts), len(number))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                upto = np.append(0, np.cumsum(words[a:b]))
                if upto[-1] < min_words:
                    continue
                at = np.arange(b - a)
                end = np.searchsorted(upto, upto[:-1] + min_words)  # after the shortest run from each line
                start = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1  # of the one up to each line
                runs = np.unique(np.concatenate([np.stack([at, end - at], 1)[end <= b - a],
                                                 np.stack([start, at + 1 - start], 1)[start >= 0]]), axis=0)
                rows["row"].append(int(np.searchsorted(first, a, side="right")) - 1)
                rows["start"].append(int(number[a]))
                rows["ids"].append(ids[a:b])
                rows["runs"].append([{"start": s, "lines": n} for s, n in runs.tolist()])
            own = pa.array(rows["row"], pa.int64())
            run = pa.struct([("start", pa.int32()), ("lines", pa.int32())])
            yield pa.record_batch({"doc_id": batch.column(0).take(own), "content": batch.column(1).take(own),
                                   "start": pa.array(rows["start"], pa.int32()), "ids": pa.array(rows["ids"], pa.list_(pa.int64())),
                                   "runs": pa.array(rows["runs"], pa.list_(run))})
    return work


def _ranked(pairs: DataFrame, total: int, least: float, span: float) -> DataFrame:
    """``rank`` for each distinct (head, tail): how many of the ``total`` suffixes are smaller.

    ``head`` is the rank so far; within it pairs are ordered by ``tail``, a number
    from ``least`` on within ``span``. They are counted in slices of the span, of
    which there are as many as the root of the total, so no group of equal heads is
    ever ordered in one piece.
    """
    slices = int(4 * total ** 0.5) + 1
    groups = pairs.groupBy("head", "tail").agg(F.count("*").alias("n")).withColumn(
        "slice", F.floor((F.col("tail") - F.lit(least)) / F.lit(span) * slices))
    inside = Window.partitionBy("head", "slice").orderBy("tail").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("head").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = groups.groupBy("head", "slice").agg(F.sum("n").alias("n")).select(
        "head", "slice", F.coalesce(F.sum("n").over(across), F.lit(0)).alias("begin"))
    return (groups.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .join(begins, ["head", "slice"])
            .select("head", "tail", (F.col("head") + F.col("begin") + F.col("inside")).alias("rank")))


def _sorted_by(tails: Column, stretches: DataFrame, total: int, least: float, span: float, name: str) -> DataFrame:
    """(stretch, ranks): ``stretches`` with new ranks by the old ones and ``tails``."""
    pairs = stretches.select("stretch", F.posexplode(F.arrays_zip(F.col("ranks").alias("head"), tails.alias("tail"))).alias("at", "pair")
                             ).select("stretch", "at", "pair.head", "pair.tail")
    ranks = pairs.join(_ranked(pairs, total, least, span), ["head", "tail"]).groupBy("stretch").agg(
        F.array_sort(F.collect_list(F.struct("at", "rank"))).alias("ranks"))
    return saved(ranks.select("stretch", F.col("ranks.rank").alias("ranks")), name)


def _suffix_ranks(stretches: DataFrame, depth: int) -> list[DataFrame]:
    """Ranks of all suffixes of ``ids`` by their first 1, 2, 4, ... lines, up to ``depth``."""
    total = stretches.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    start = stretches.select("stretch", F.transform("ids", lambda _: F.lit(0).cast("long")).alias("ranks"), "ids")
    levels = [_sorted_by(F.col("ids"), start, total, -float(1 << 63), float(1 << 64), "ranks-1")]
    while 2 ** len(levels) <= depth:
        step = 2 ** (len(levels) - 1)
        onward = F.transform("ranks", lambda _, i: F.coalesce(F.get("ranks", i + step), F.lit(-1).cast("long")))
        levels.append(_sorted_by(onward, levels[-1], total, -1.0, total + 1.0, f"ranks-{2 * step}"))
    return levels


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, content, runs) for the documents that repeat earlier runs of lines.

    ``content`` is the text's hash. ``runs`` has (start, lines) of what repeats, in
    lines that aren't blank, from 0; runs may overlap. Earlier is a smaller doc_id,
    null first, then a smaller content hash, then an earlier line.
    """
    key = ["doc_id", "content"]
    lines = docs.select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(_lines(F.col("text"))).alias("number", "line")).select(
        *key, "number", F.xxhash64("line").alias("id"), word_count(F.col("line")).alias("words"))
    lines = saved(lines, "lines")
    repeated = saved(lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), "ids")  # so the join can split a frequent id
    held = lines.join(repeated, "id").groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("number", "id", "words"))).alias("lines"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    stretches = saved(held.mapInArrow(_stretches(min_words), f"doc_id {kind}, content long, start int, ids array<long>, runs {_RUNS}")
                      .withColumn("stretch", F.xxhash64("ids")), "stretches")

    place = F.struct("doc_id", "content", "start")
    firsts = saved(stretches.groupBy("stretch").agg(F.min(place).alias("first")), "firsts")
    placed = stretches.join(firsts, "stretch")
    copies = placed.where(place != F.col("first")).select(*key, "start", F.size("ids").alias("lines"))
    distinct = saved(placed.where(place == F.col("first")).drop("first"), "distinct")

    depth = distinct.agg(F.max(F.array_max(F.col("runs.lines")))).first()[0] or 0
    looked_up = None
    for k, level in enumerate(_suffix_ranks(distinct, depth) if depth else []):
        size = 2 ** k
        runs = (distinct.select("stretch", *key, F.col("start").alias("begin"), F.expr(
                    f"filter(runs, r -> r.lines >= {size} AND r.lines < {2 * size})").alias("runs")).where("size(runs) > 0")
                .join(level, "stretch").select(*key, "begin", "ranks", F.explode("runs").alias("run"))
                .select(*key, (F.col("begin") + F.col("run.start")).alias("start"), F.col("run.lines").alias("lines"),
                        F.get("ranks", F.col("run.start")).alias("head"),
                        F.get("ranks", F.col("run.start") + F.col("run.lines") - size).alias("tail")))
        looked_up = runs if looked_up is None else looked_up.union(runs)
    if looked_up is not None:
        looked_up = saved(looked_up, "runs")
        interval = ["lines", "head", "tail"]
        first = saved(looked_up.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "intervals")
        copies = copies.union(looked_up.join(first, interval).where(place != F.col("first")).select(*key, "start", "lines"))
    return copies.groupBy(*key).agg(F.collect_set(F.struct("start", "lines")).alias("runs"))


def without_lines(text: str, runs: list[dict]) -> tuple[str, int]:
    """The text without these runs of lines, and how many lines went. Blank lines aren't
    counted; those after a deleted line go with it."""
    gone = {n for run in runs for n in range(run["start"], run["start"] + run["lines"])}
    kept, number, drop = [], -1, False
    for line in text.split("\n"):
        if line.strip(" "):
            number += 1
            drop = number in gone
        if not drop:
            kept.append(line)
    return "\n".join(kept), len(gone)


def _deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts, counts = batch.column(at).to_pylist(), np.zeros(len(batch), np.int64)
        runs = batch.column(batch.num_columns - 1)
        for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)).tolist():
            texts[i], counts[i] = without_lines(texts[i], runs[i].as_py())
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*batch.schema.names[:-1], "deleted_lines"])


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the runs of at least ``min_words`` words in whole lines that
    occur earlier, in another document or the same, and with ``deleted_lines``.

    The first copy of each run stays. Every row is kept; a text that consists of
    copies becomes empty, and a null text stays null. Rows that repeat both doc_id
    and text are one document and get the same lines back. Blank lines don't
    separate a run. An input column named deleted_lines is replaced.
    """
    docs = docs.select(*(c for c in docs.columns if c.lower() != "deleted_lines")).withColumn("text", F.col("text").cast("string"))
    runs = saved(repeated_runs(docs, min_words), "repeated").toDF(" doc_id", " content", " runs")
    same = docs["doc_id"].eqNullSafe(runs[" doc_id"]) & (F.xxhash64(docs["text"]) == runs[" content"])
    # the runs grow with the texts, so they are never broadcast
    return docs.hint("merge").join(runs, same, "left").select(*docs.columns, " runs").mapInArrow(_deleted, docs.schema.add("deleted_lines", "long"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return without_repeated_runs(documents(spark, data_dir).select("doc_id", "text"))
