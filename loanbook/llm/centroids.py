"""Clusters vectors around centroids, found by a vantage-point tree.

Every round builds a tree over the centroids and ships it to the tasks. A node
is a centroid, and each of its two branches knows how near and how far its own
centroids are from it. By the triangle inequality, a vector's distance to the
node limits its distance to a whole branch from below. Each vector opens the
most promising branch first and stops when no open branch can hold a centroid
as near as its best one. Distances are whole numbers, so ties are real ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.vectors import unpacked, whole_vectors

CLUSTERS, ROUNDS, SEED = 40, 5, 2
SIZE, SCALE = 64, 256
LARGEST = 1 << 26  # squared distances of such vectors fit in 64 bits
CELLS = 1 << 20  # vectors times centroids that are looked at together
ROUNDING = 1e-12


#: Centroids, and for each one's two branches: the first centroid in it (or -1), its least and its largest distance.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grown(centroids: np.ndarray) -> Tree:
    """A tree over ``centroids``, one whole-number vector a row. The first one is its root."""
    child = np.full((len(centroids), 2), -1)
    near, far = np.zeros((2, len(centroids), 2))

    def grow(members: np.ndarray) -> int:
        node, rest = int(members[0]), members[1:]
        away = np.sqrt(((centroids[rest] - centroids[node]) ** 2).sum(axis=1))
        for side, part in enumerate(np.array_split(np.argsort(away, kind="stable"), 2)):
            if len(part):
                near[node, side], far[node, side] = away[part[0]], away[part[-1]]
                child[node, side] = grow(rest[part])
        return node

    grow(np.arange(len(centroids)))
    return centroids, child, near, far


def nearest_centroid(tree: Tree, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid, ties to the smaller number."""
    centroids, child, near, far = tree
    best, least = np.full(len(x), len(centroids)), np.full(len(x), np.iinfo(np.int64).max)
    bound = np.full((len(x), len(centroids)), np.inf)  # of the open branches
    bound[:, 0] = 0
    rows = np.arange(len(x))
    while len(rows):
        node = bound[rows].argmin(axis=1)
        low = bound[rows, node]
        goes_on = low <= np.sqrt(least[rows])
        rows, node, low = rows[goes_on], node[goes_on], low[goes_on]
        bound[rows, node] = np.inf
        distance = ((x[rows] - centroids[node]) ** 2).sum(axis=1)
        better = (distance < least[rows]) | ((distance == least[rows]) & (node < best[rows]))
        best[rows[better]], least[rows[better]] = node[better], distance[better]
        away = np.sqrt(distance)
        for side in (0, 1):
            some = child[node, side] >= 0
            at, a = node[some], away[some]
            reach = np.maximum(a - far[at, side], near[at, side] - a) - ROUNDING * (a + far[at, side])
            bound[rows[some], child[at, side]] = np.maximum(low[some], reach)
    return best, least


def _assigned(tree: Tree, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    step = max(1, CELLS // len(tree[0]))
    for batch in batches:
        for lo in range(0, len(batch), step):
            part = batch.slice(lo, step)
            x = unpacked(part.column(1), tree[0].shape[1])
            yield part.column(0), x, *nearest_centroid(tree, x)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after a round: the floor of the mean of each one's vectors."""
    tree = vectors.sparkSession.sparkContext.broadcast(grown(centroids))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, x, cluster, _ in _assigned(tree.value, batches):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(x[order], first, axis=0)
            n += np.bincount(cluster, minlength=len(n))
        some = np.flatnonzero(n)
        yield pa.record_batch({"cluster": pa.array(some), "n": pa.array(n[some]), "sums": pa.array(list(sums[some]), pa.list_(pa.int64()))})

    totals = [F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]
    found = vectors.mapInArrow(work, "cluster long, n long, sums array<long>").groupBy("cluster").agg(F.sum("n"), *totals).collect()
    tree.unpersist()
    moved = centroids.copy()
    for cluster, n, *total in found:
        moved[cluster] = [s // n for s in total]
    return moved


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
              size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable row of ``vectors`` (id, vector).

    A vector counts if it has exactly ``size`` finite components, none beyond
    LARGEST / ``scale``, and goes in as floor(``scale`` * component). The centroids
    start as the vectors whose seeded id hash is smallest; with fewer vectors than
    ``clusters``, each is a start. ``distance`` is squared. Inertia is the distance
    summed over a cluster and over all, null if it doesn't fit in 64 bits. Repeated
    rows count as often as they come, and a null id hashes as an empty one.
    """
    spark = vectors.sparkSession
    schema = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    packed = whole_vectors(vectors, size, scale, LARGEST)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    starts = packed.orderBy(draw, "vector").limit(clusters).toArrow()
    if not len(starts):
        return spark.createDataFrame([], schema)
    centroids = unpacked(starts["vector"], size)
    for _ in range(rounds):
        centroids = _moved(packed, centroids)
    tree = spark.sparkContext.broadcast(grown(centroids))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(tree.value, batches):
            yield pa.record_batch({"id": ids, "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)})

    rows = packed.mapInArrow(work, "id long, cluster int, distance long")
    inertia = {r["cluster"]: int(r["d"]) for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    total, most = sum(inertia.values()), np.iinfo(np.int64).max
    about = [(c, d if d <= most else None, total if total <= most else None, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, d in inertia.items()]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").selectExpr("vec_id AS id", "embedding AS vector")
    return clustered(vectors).withColumnRenamed("id", "vec_id")
