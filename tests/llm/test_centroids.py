"""Clusters against a search of all centroids in plain Python."""

import hashlib
from math import floor, inf, nan

import numpy as np

from loanbook.llm.centroids import clustered, grown, nearest_centroid


def test_tree_finds_the_nearest_and_the_smaller_number_of_ties():
    draw = np.random.default_rng(3)
    for spread in (2, 50, 10_000):
        centroids, x = draw.integers(-spread, spread, (90, 3)), draw.integers(-spread, spread, (2000, 3))
        centroids[40:50] = centroids[7]
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = nearest_centroid(grown(centroids), x)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def by_hand(rows, k, rounds):
    kept = [(i, [floor(256 * c) for c in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(c) // len(members[n]) for c in zip(*members[n])] if n in members else old for n, old in enumerate(centroids)]
    found = [(i, near(v)[1], near(v)[0]) for i, v in kept]
    inertia = {n: sum(d for _, c, d in found if c == n) for _, n, _ in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for i, n, d in found)


def test_clusters_are_those_of_all_distances(spark):
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(12, 4))[draw.integers(0, 12, 300)] + draw.normal(size=(300, 4)) / 9).astype(float)
    x[200:240] = x[200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, nan, 0.0, 0.0]), (904, [1.0, inf, 0.0, 0.0]), (905, [None, 1.0, 1.0, 1.0]), (906, [1e30] * 4)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(5)
    assert sorted(map(tuple, clustered(vectors, 20, 3, size=4).collect())) == by_hand(rows, 20, 3)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5]), (None, [2.0]), (1, [0.5])], "id long, vector array<float>")
    assert sorted(r["distance"] for r in clustered(vectors, 5, 2, size=1).collect()) == [0, 0, 0]
    assert clustered(vectors.limit(0), 5, 2, size=1).count() == 0
