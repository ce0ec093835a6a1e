"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder of committed batches. A batch holds sums of its changes:
an insert adds a document's tokens, a delete takes them away, and a revised
count does both. Totals are the sums over all batches, so they never need the
documents again. A batch has an id; committing the same id twice changes
nothing, and a batch whose write broke off doesn't count until it is repeated.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources.store import committed_parts

KEYS = ["source", "lang", "tokenizer"]
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = 100_000


def _counter(ranks: bytes):
    """A function that counts the tokens of whole texts. Repeated pieces are
    counted once a task; long pieces go to the encoder, which is linear in them."""
    import regex
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    encoding = tiktoken.Encoding("ranks", pat_str=PIECE, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    split, known = regex.compile(PIECE), {}

    def count(text: str) -> int:
        total = 0
        for piece in split.findall(text):
            n = known.get(piece)
            if n is None:
                n = len(encoding.encode_ordinary(piece))
                if len(known) < CUT:
                    known[piece] = n
            total += n
        return total
    return count


def token_counts(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every row; a null text has none.

    ``rank_file`` holds a byte-level vocabulary, one base64 token and its rank a
    line, at a path that Spark can read. The version is the start of its SHA-256.
    """
    ranks = docs.sparkSession.read.format("binaryFile").load(rank_file).select("content").first()[0]
    version, shipped = hashlib.sha256(ranks).hexdigest()[:12], docs.sparkSession.sparkContext.broadcast(bytes(ranks))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shipped.value)
        for batch in batches:
            tokens = pa.array([count(t.as_py() or "") for t in batch.column(3)], pa.int64())
            yield pa.record_batch([*batch.columns[:3], tokens], names=["doc_id", "source", "lang", "tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.col("text").cast("string")).mapInArrow(work, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("documents", F.lit(1))


def deletes(counts: DataFrame) -> DataFrame:
    return counts.withColumn("documents", F.lit(-1)).withColumn("tokens", -F.col("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents that are counted anew; ``before`` has what was committed for them."""
    return deletes(before).unionByName(inserts(after))


def commit(changes: DataFrame, store: str, batch: int) -> bool:
    """Adds a batch of changes to the store; false if it was there already."""
    if batch in committed_parts(changes.sparkSession, store, "batch"):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch:020d}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches;
    keys whose documents are all gone are left out. Null is a key of its own."""
    paths = list(committed_parts(spark, store, "batch").values())
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return (rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))
