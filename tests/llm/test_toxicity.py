"""Held-out accuracy of the toxicity scores on texts made up for the test."""

import random

from loanbook.llm.toxicity import toxicity_scores


def _texts(n):
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefghijklm") for _ in range(5)) for _ in range(500)]
    bad = ["".join(draw.choice("nopqrstuv") for _ in range(6)) for _ in range(12)]
    for i in range(n):
        text, toxic = [draw.choice(words) for _ in range(draw.choice([10, 60, 400]))], int(i % 8 == 0)
        for _ in range(max(2, len(text) // 15) if toxic else 0):
            text[draw.randrange(len(text))] = draw.choice(bad)
        yield i, " ".join(text), toxic


def test_held_out_accuracy_with_some_wrong_labels(spark):
    rows = list(_texts(1500))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, t if i % 37 else 1 - t) for i, _, t in rows if i % 3], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    assert all(0 <= s <= 1 for s in score.values())
    held = [(score[i] >= 0.7, bool(t)) for i, _, t in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert sum(a and b for a, b in held) >= 0.9 * sum(b for _, b in held)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "you stupid worthless idiot", 5), (3, "a kind word", None), (3, "a kind word", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity_scores(docs, none)
    assert found.columns == ["doc_id", "text", "score"]
    scores = {r.text: r.score for r in found.collect()}
    assert scores["you stupid worthless idiot"] > 0.7 > 0.3 > scores["a kind word"] and scores[None] == scores[""] < 0.3
    assert toxicity_scores(docs.limit(0), none).count() == 0
