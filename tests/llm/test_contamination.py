"""Benchmark items in documents: copied, reworded, and not there. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm import contamination
from loanbook.llm.contamination import common_subsequence, contaminated, without_benchmark


def test_common_subsequence():
    draw = np.random.default_rng(1)
    for _ in range(50):
        a, b = draw.integers(0, 5, draw.integers(0, 12)), draw.integers(0, 5, draw.integers(0, 12))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def _texts():
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(3000)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    items = [prose(draw.randint(12, 60)) for _ in range(30)]
    docs, held = [], {}
    for i in range(300):
        text = prose(draw.choice([30, 300, 2000]))
        if i % 10 == 0:
            item = i // 10
            part = [draw.choice(words) if draw.random() < 0.15 else w for w in items[item]] if i % 20 else items[item]
            at = draw.randint(0, len(text))
            text, held[i] = text[:at] + part + text[at:], item
        docs.append((i, " ".join(text)))
    return docs, [(i, " ".join(t).title() + "?") for i, t in enumerate(items)], held


def test_finds_copied_and_reworded_items_only(spark):
    docs, items, held = _texts()
    docs = spark.createDataFrame(docs + [(900, None), (901, ""), (None, items[0][1])], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items + [(77, None), (78, " ?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert found == set(held.items()) | {(None, 0)}
    assert contaminated(docs, benchmark.limit(0)).count() == contaminated(docs.limit(0), benchmark).count() == 0


def test_finds_short_items_inside_long_texts(spark):
    """Each document has a 15-word item with a third of its words replaced, or a copy of a 6-word one."""
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(3000)]
    prose = lambda n: [words[int(3000 * draw.random() ** 3)] for _ in range(n)]
    items = [prose(15 if i % 4 else 6) for i in range(120)]
    docs = []
    for i, item in enumerate(items):
        replaced = draw.sample(range(15), 5) if i % 4 else []
        text = prose(1500)
        at = draw.randint(100, 1400)
        docs.append((i, " ".join(text[:at] + [draw.choice(words) if n in replaced else w for n, w in enumerate(item)] + text[at:])))
    docs += [(1000 + i, " ".join(prose(1500))) for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(500, " ".join(words[:3]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    by_chance = {(i, 500) for i, t in docs if f" {' '.join(words[:3])} " in f" {t} "}  # three common words in a row are a copy too
    assert by_chance and found == {(i, i) for i in range(120)} | by_chance


def test_finds_are_those_of_all_passages(spark, monkeypatch):
    """Every passage of twice an item's length, compared word by word in plain Python."""
    draw = random.Random(9)
    words = ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(60)]
    prose = lambda n: [words[int(60 * draw.random() ** 2)] for _ in range(n)]
    items = [prose(n) for n in (3, 5, 9, 12, 15, 20, 30)]
    docs = []
    for i in range(120):
        text, item = prose(draw.choice([5, 40, 150])), items[i % 7]
        kept = [w if draw.random() > i % 4 * 0.2 else draw.choice(words) for w in item]
        docs.append((i, text + kept + prose(20) if i % 3 else text))

    def in_order(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            above, row = row, [0]
            for j, y in enumerate(b):
                row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        return row[-1]

    expected = set()
    for i, text in docs:
        for k, item in enumerate(items):
            n = len(item)
            passages = [text[a:a + 2 * n] for a in range(max(1, len(text) - 2 * n + 1))]
            shares = [(in_order(item, p), in_order(item[-5:], p) == len(item[-5:])) for p in passages]
            copied = any(text[a:a + n] == item for a in range(len(text)))
            if copied or any(m >= 9 and (m >= 0.6 * n or m >= 0.45 * n and answer) for m, answer in shares):
                expected.add((i, k))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = lambda rows: {(r.doc_id, r.item_id) for r in contaminated(rows, benchmark).collect()}
    assert found(table) == expected and 30 < len(expected) < 600

    others = spark.range(1000, 60_000).select("id", F.lit(" ".join(prose(40))))  # a hundred times the texts change nothing
    assert {(i, k) for i, k in found(table.union(others)) if i < 1000} == expected

    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", 3)  # nor do several scans
    assert found(table) == expected


def test_clean_documents_stay(spark, scratch_dir):
    docs, items, held = _texts()
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    leak, clean = docs[0][1], docs[1][1]  # rows without an id, and with the id of the other
    odd = [(None, "unlike anything", 2), (None, leak, 3), (0, clean, 4), (1, leak, 5), (1, leak, 5), (1, None, 6)]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs] + odd, "doc_id long, text string, item_id int")
    kept = without_benchmark(table, scratch_dir)
    assert kept.columns == table.columns
    assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in table.collect() if r.text != leak and (r.doc_id not in held or r.item_id > 1))
