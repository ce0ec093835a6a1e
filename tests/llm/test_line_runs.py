"""Repeated runs of lines against a search over all runs."""

import random

from loanbook.llm.line_runs import without_repeated_runs


def deleted_by_search(texts, min_words):
    """Numbers of the lines that lie in a run of enough words which occurs earlier."""
    seen, gone = set(), {i: set() for i in range(len(texts))}
    lines = [t.split("\n") for t in texts]
    for i, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                if sum(len(x.split()) for x in run) >= min_words and run in seen:
                    gone[i].update(range(a, b))
            seen.update(tuple(own[a:b]) for b in range(a + 1, len(own) + 1))
    return gone


def test_deletes_exactly_what_a_search_over_all_runs_finds(spark):
    draw = random.Random(5)
    lines = ["a", "b c", "d e f", "g h i j", "k l m n o p q", "r"]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randint(1, 14))) for _ in range(60)]
    texts += [texts[3], texts[3] + "\nown line", "a\n" * 30 + "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    gone = deleted_by_search(texts, 9)
    expected = {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in enumerate(texts)}
    found = {r.doc_id: r for r in without_repeated_runs(docs, 9).collect()}
    assert {i: r.text for i, r in found.items()} == expected
    assert {i: r.deleted_lines for i, r in found.items()} == {i: len(g) for i, g in gone.items()}


def test_odd_rows_have_a_defined_result(spark):
    long = " ".join(["word"] * 60)
    rows = [(1, None, "x"), (None, long, "x"), (2, "", None), (3, f"\n{long}\n\n", "y"), (4, long, "z"), (4, long, "z"), (5, "own\n\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = without_repeated_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "deleted_lines"]
    assert sorted(((r.doc_id or 0, r.text, r.deleted_lines) for r in found.collect()), key=str) == sorted([
        (1, None, 0), (0, long, 0), (2, "", 0), (3, "", 1), (4, "", 1), (4, "", 1), (5, "own\n\n", 0)], key=str)
    assert without_repeated_runs(docs.limit(0)).count() == 0


def test_words_are_separated_by_any_white_space(spark):
    tabs, wide = "\t".join(["word"] * 60), "  ".join(["other"] * 30)
    docs = spark.createDataFrame([(1, tabs), (2, tabs), (3, wide), (4, wide)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_runs(docs, 50).collect()} == {1: tabs, 2: "", 3: wide, 4: wide}
