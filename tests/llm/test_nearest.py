"""Nearest neighbours against all products."""

import numpy as np

from loanbook.llm import nearest as module
from loanbook.llm.nearest import nearest


def test_neighbours_are_those_of_all_products(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERIES_AT_ONCE", 20)
    draw = np.random.default_rng(4)
    x = draw.normal(size=(500, 16)) * draw.choice([0.01, 1, 30], size=(500, 1))
    x[100:130] = x[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] + [1.0] * 15), (604, [])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(5)
    found = nearest(vectors.where("id % 10 = 0"), vectors, 7).collect()
    scores = np.array([[(a * b).sum() for b in x] for a in x[::10]])
    expected = []
    for q, row in zip(range(0, 500, 10), scores):
        best = sorted((-s, i) for i, s in enumerate(row.tolist()) if i != q)[:7]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    twice = vectors.union(vectors).repartition(2)
    assert sorted(map(tuple, nearest(twice.where("id % 10 = 0"), twice, 7).collect())) == expected


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [9.0, 0.0, 1.0]), (2, [0.5, 0.5])], "id long, vector array<float>")
    assert [tuple(r) for r in nearest(vectors.where("id = 1"), vectors, 5).collect()] == [(1, 1, 2, 0.5)]
    assert nearest(vectors.where("id = 3"), vectors, 5).count() == 0  # the only one of its length
    assert nearest(vectors, vectors.limit(0), 5).count() == nearest(vectors.limit(0), vectors, 5).count() == 0
