"""Exact nearest neighbours by blocks: coarse int8 products first, doubles for what is left.

Queries are shipped to the tasks some thousands at a time, and every task compares
them with its own share of the candidates, tile by tile. So candidates are never
shuffled or copied, however many queries there are.

Vectors are rounded to int8 with a scale of their own. The product of two rounded
vectors, and a bound on what rounding can have changed, limit the true inner product
from both sides. A candidate whose upper limit is below the query's k-th best lower
limit can't be among the k nearest; the others are computed in double precision and
kept in a heap per query. The tasks' heaps are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved

NEAREST = 20
TILE = 1024  # queries, and candidates, that are multiplied at once
QUERIES_AT_ONCE, BYTES_AT_ONCE = 1 << 15, 1 << 26  # shipped to the tasks together


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values (held as floats, for fast exact products), scales, the length of what
    rounding cut off, and the vectors' own length."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(x - whole * scale[:, None], axis=1), np.linalg.norm(x, axis=1)


class _Queries:
    """Some queries of one vector length, with the k best candidates of each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.rounded = _rounded(vectors)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]

    def compare(self, ids: np.ndarray, vectors: np.ndarray, rounded: tuple[np.ndarray, ...]) -> None:
        """Takes in a tile of candidates, none of them twice."""
        (q8, q_scale, q_off, q_length), (c8, c_scale, c_off, c_length) = self.rounded, rounded
        about = (q8 @ c8.T) * (q_scale[:, None] * c_scale)
        # |q.c - q'.c'| <= |q| |c - c'| + |q - q'| |c'|, with a little for the float product's own rounding
        off = q_length[:, None] * (c_off + 1e-5 * c_length) + q_off[:, None] * (c_length + c_off)
        about[self.ids[:, None] == ids] = -np.inf
        least = np.array([h[0][0] if len(h) == self.k else -np.inf for h in self.heaps])
        if len(ids) > self.k and np.isinf(least).any():
            least = np.maximum(least, np.partition(about - off, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
        rows, columns = np.nonzero((about + off >= least[:, None]) & (about > -np.inf))
        exact = (self.vectors[rows] * vectors[columns]).sum(axis=1)
        for row, entry in zip(rows.tolist(), zip(exact.tolist(), (-ids[columns]).tolist())):
            heap = self.heaps[row]
            if len(heap) == self.k and entry <= heap[0] or entry in heap:  # a row delivered twice takes one place
                continue
            (heapq.heappush if len(heap) < self.k else heapq.heapreplace)(heap, entry)


def _by_length(ids: list[int], packed: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each vector length, without repeated rows."""
    groups: dict[int, dict[tuple[int, bytes], None]] = {}
    for row in zip(ids, packed):
        groups.setdefault(len(row[1]), {})[row] = None
    for rows in groups.values():
        some, vectors = zip(*rows)
        yield np.array(some), np.frombuffer(b"".join(vectors), "<f8").reshape(len(some), -1)


def _best_of_task(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """(query_id, vec_id, score): each task's k best candidates for each of the queries."""
    shipped = vectors.sparkSession.sparkContext.broadcast((queries["id"].to_pylist(), queries["vector"].to_pylist()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list[_Queries]] = {}
        for ids, x in _by_length(*shipped.value):
            asked[x.shape[1]] = [_Queries(ids[lo:lo + TILE], x[lo:lo + TILE], k) for lo in range(0, len(ids), TILE)]
        for batch in batches:
            for lo in range(0, len(batch), TILE):
                part = batch.slice(lo, TILE)
                for ids, x in _by_length(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    rounded = _rounded(x)
                    for some in asked.get(x.shape[1], []):
                        some.compare(ids, x, rounded)
        for some in (q for same_length in asked.values() for q in same_length):
            found = [(q, -vec, score) for q, heap in zip(some.ids.tolist(), some.heaps) for score, vec in heap]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(work, "query_id long, vec_id long, score double")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles. Null, empty, zero and non-finite vectors are left out."""
    for batch in batches:
        ids, rows = [], []
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)):
            x = np.asarray([] if v is None else v, np.float64)
            if i is not None and len(x) and np.isfinite(x).all() and x.any():
                ids.append(i)
                rows.append(x.astype("<f8").tobytes())
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "vector": pa.array(rows, pa.binary())})


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of ``vectors`` with the largest
    inner product for each row of ``queries``, ties to the smaller id.

    Both have (id, vector). A row with the query's own id is no candidate, and
    vectors of another length aren't either. Null, empty and zero vectors and
    those with null or non-finite components take no part.
    """
    asked, given = (saved(t.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(_packed, "id long, vector binary"), name)
                    for t, name in ((queries, "queries"), (vectors, "candidates")))
    n, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("vector")), F.lit(0))).first()
    parts = max(1, -(-n // QUERIES_AT_ONCE), -(-size // BYTES_AT_ONCE))
    part = F.pmod(F.xxhash64("id", "vector"), F.lit(parts))  # repeated rows come together
    found = reduce(DataFrame.union, [_best_of_task(given, asked.where(part == i).distinct().toArrow(), k) for i in range(parts)])
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.repartition("query_id").distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").selectExpr("vec_id AS id", "embedding AS vector")
    return nearest(vectors.where("id % 20 = 0"), vectors)
