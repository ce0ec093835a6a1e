"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from loanbook.llm import near_duplicates
from loanbook.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_search(texts):
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_are_those_of_all_pairs(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    texts = {}
    for base in range(25):
        words = [word() for _ in range(draw.choice([3, 8, 60, 200]))]
        for _ in range(draw.choice([1, 2, 8])):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.03, 0.05]) else w for w in words]
            texts[len(texts) * 3 % 1009] = " ".join(copy if draw.random() < 0.8 else [w.upper() for w in copy])
    texts |= {2000: "", 2001: None, 2002: " \n", 2003: "one", 2004: "ONE", 2005: "one two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == groups_by_search(texts)


@pytest.mark.parametrize("noise", [0.01, 0.03, 0.045])
def test_groups_larger_than_a_block(spark, monkeypatch, noise):
    """Copies that are all alike, that chain up, and that mostly fall apart."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 12)
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    texts = {}
    for size in (150, 40, 11, 2):
        words = [word() for _ in range(70)]
        for _ in range(size):
            texts[len(texts)] = " ".join(word() if draw.random() < noise else w for w in words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == groups_by_search(texts)


def test_rows_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    """Rows that tasks compare, for made-up groups of 3,000 and 12,000 near copies."""
    dealt = []
    compared = near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda parts, *more: dealt.append(parts.count()) or compared(parts, *more))
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    for n in (3000, 12_000):
        dealt.clear()
        text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.when(
            k == F.pmod("id", F.lit(100)), F.concat(F.lit("x"), F.col("id"))).otherwise(F.concat(F.lit("w"), k))), " ")
        groups = near_duplicate_groups(spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text")))
        assert groups.select("component_id").distinct().count() == 1
        assert max(dealt[-3:]) < 4 * n, dealt


def test_odd_rows(spark):
    rows = [(5, "a b c d e f", 1), (5, "a b c d e f", 1), (None, "a b c d e f", 2), (6, "A B c d e f", 3), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicate_groups(docs).collect()) == [
        (0, 0, True), (5, 5, False), (5, 5, True), (6, 5, False), (7, 7, True)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 5, 7]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_an_id_with_two_texts(spark):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (2, "own words of another text"), (3, "own words of another text"), (4, "g h i j k l"), (4, "G h i j k l")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id, r.text.lower()) for r in without_near_duplicates(docs).collect())
    assert kept == [(1, "a b c d e f"), (2, "own words of another text"), (4, "g h i j k l")]
