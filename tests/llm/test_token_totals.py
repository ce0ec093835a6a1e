"""Totals after inserts, revisions and deletes against a count of what is left."""

import os

import pytest
import tiktoken.load

from loanbook.llm.token_totals import PIECE, commit, deletes, inserts, revisions, token_counts, totals


@pytest.fixture()
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_totals_follow_the_changes(spark, scratch_dir, ranks):
    encoding = tiktoken.Encoding("t", pat_str=PIECE, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(ranks), special_tokens={})
    rows = [(1, "Hello there, <|endoftext|>", "en", "a"), (2, None, "en", "a"), (3, "à bientôt\n\n", "fr", None), (3, "à bientôt\n\n", "fr", None), (4, "gone", "de", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    size = lambda t: len(encoding.encode_ordinary(t or ""))
    counts = token_counts(docs, f"file://{ranks}")
    store = f"{scratch_dir}/totals"
    assert totals(spark, store).count() == 0
    assert commit(inserts(counts), store, 1) and not commit(inserts(counts), store, 1)
    shorter = token_counts(docs.where("doc_id = 1").selectExpr("doc_id", "'Hello' AS text", "lang", "source"), f"file://{ranks}")
    commit(revisions(counts.where("doc_id = 1"), shorter), store, 2)
    commit(deletes(counts.where("doc_id = 4")), store, 3)
    commit(inserts(counts.limit(0)), store, 4)
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in totals(spark, store).collect()} == {
        ("a", "en"): (2, size("Hello")), (None, "fr"): (2, 2 * size("à bientôt\n\n"))}
