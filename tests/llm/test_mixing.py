"""Source mixing: targets by hand, repetition near them, fixed draws."""

from collections import defaultdict

import pytest

from loanbook.llm.mixing import mixed, repetition


def test_targets_follow_the_weights_up_to_the_limit(spark):
    # 400 words in all: b may give at most 3 * 20, the rest goes to a and c as 5 to 1
    docs = spark.createDataFrame([(i, "w " * 10, "a") for i in range(18)] + [(50, "w " * 20, "b")] +
                                 [(100 + i, "w " * 10, "c") for i in range(20)], "doc_id long, text string, source string")
    target = {r.source: r.target for r in repetition(docs).collect()}
    assert target == pytest.approx({"a": 340 * 5 / 6, "b": 60, "c": 340 / 6})


def test_the_mix_comes_near_its_targets_and_agrees_with_itself(spark):
    docs = spark.createDataFrame([(i, "word " * (1 + i % 40), f"s{i % 7 // 3}") for i in range(3000)],
                                 "doc_id long, text string, source string")
    rows = repetition(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in repetition(docs.repartition(3)).collect())
    copies = {r.doc_id: r["count"] for r in mixed(docs).groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in rows if r.copies}


def test_odd_rows(spark):
    rows = [(1, None, "a", 1), (2, "", "a", 1), (3, "x y", None, 1), (3, "x y", None, 1), (None, "  z", "b", None), (4, " \t\n", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    found = {(r.doc_id, r.source): (r.size, r.source_size) for r in repetition(docs).collect()}
    assert found == {(1, "a"): (0, 0), (2, "a"): (0, 0), (3, None): (2, 4), (None, "b"): (2, 2), (4, "c"): (0, 0)}
    assert mixed(docs).columns == docs.columns
    assert repetition(docs.limit(0)).count() == mixed(docs.limit(0)).count() == 0
