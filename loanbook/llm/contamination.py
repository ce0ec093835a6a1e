"""Finds benchmark items inside documents, reworded ones included.

An item is in a document if a passage of at most twice its length has a large
part of its words in the same order (longest common subsequence), or a fair part
and the item's answer too.

1. Every benchmark word gets its frequency over all documents.
2. A passage with enough of an item's words has some of its rarer ones, however
   many of the common ones it has too. Each item gets the set of rarer words, and
   the least number of them, that the fewest passages reach by chance. Where that
   number comes up within a passage's length, the words' order is compared. So
   no passage that counts is passed over, and few others are compared.
3. A few common words come up in the same order anywhere. So a reworded item counts
   only with at least LEAST_WORDS of its words in order. A word-for-word copy always
   counts. Which documents hold an item depends on nothing but their own texts.

Words are counted in one scan of the documents. A large benchmark then takes several
more to compare, some thousand items each, which bounds what a task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.scratch import documents, saved
from loanbook.llm.words import NO_LETTER, Words, pieces, text_bytes

ITEMS_AT_ONCE = 3200
SPAN = 2  # words of a passage for each of the item's
LEAST_WORDS = 9
SAME_ORDER, WITH_ANSWER = 0.6, 0.45  # share of the item's words


def _words(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of a few texts."""
    w = Words(*text_bytes(texts), (), NO_LETTER)
    return [w.hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])]


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one machine operation a word of ``text``."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for w in text.tolist():
        seen = free & places.get(w, 0)
        if seen:
            free = ((free + seen) | (free - seen)) & full
    return len(item) - free.bit_count()


def _is_copied(item: np.ndarray, text: np.ndarray) -> bool:
    """Whether the item's words are in the text one after another."""
    starts = np.flatnonzero(text[:max(0, len(text) - len(item) + 1)] == item[0])
    return any((text[a:a + len(item)] == item).all() for a in starts.tolist())


def _index(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary; one past the end if it isn't there."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def _vocabulary(items: DataFrame) -> np.ndarray:
    """Sorted hashes of all words of the items, eight bytes a distinct word."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                yield pa.record_batch({"word": pa.array(np.unique(Words(data, offsets, (), NO_LETTER).hashes).view(np.int64))})

    return np.sort(items.select("text").mapInArrow(work, "word long").distinct().toArrow()["word"].to_numpy().view(np.uint64))


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each word of a sorted vocabulary occurs in the texts, and how many words they have."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                n += np.bincount(_index(vocabulary, Words(data, offsets, (), NO_LETTER).hashes), minlength=len(n))
        some = np.flatnonzero(n)
        yield pa.record_batch({"word": pa.array(some), "n": pa.array(n[some])})

    sums = docs.select(F.col("text").cast("string")).mapInArrow(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found, n = sums.toArrow(), np.zeros(len(vocabulary) + 1, np.int64)
    n[found["word"].to_numpy()] = found["n"].to_numpy()
    return n[:-1], int(n.sum())


def _telling(words: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, int]:
    """The item's rarer words, and how many of them any passage has that counts.

    ``words`` are places in ``frequency``. Without its k commonest words, a passage
    still needs all but k of the words it must share. Of all k, the one is taken
    whose number the fewest passages reach, if words come up independently.
    """
    distinct, times = np.unique(words, return_counts=True)
    order = np.argsort(frequency[distinct], kind="stable")
    need = ceil(WITH_ANSWER * len(words) - 1e-9) - len(words) + np.cumsum(times[order])
    rate = np.cumsum(frequency[distinct[order]])

    def passages(k: int) -> float:
        expected = SPAN * len(words) * rate[k]
        tail = need[k] * log(expected) - lgamma(need[k] + 1) - expected if expected < need[k] else 0.0
        return tail + log(rate[k])
    best = min(np.flatnonzero(need > 0).tolist(), key=passages)
    return distinct[order[:best + 1]], int(need[best])


class _Matcher:
    """Compares whole documents with some items."""

    def __init__(self, items: pa.Table, vocabulary: np.ndarray, counts: np.ndarray, total: int) -> None:
        self.ids, self.words = items["item_id"].to_pylist(), _words(items["text"].combine_chunks())
        self.answers = [a if len(a) else w[-5:] for a, w in zip(_words(items["answer"].combine_chunks()), self.words)]
        self.vocabulary = vocabulary
        frequency = (counts + 1) / (total + 1)
        places = [_index(vocabulary, w) for w in self.words]
        self.rarity = [-np.log(frequency[p]) for p in places]
        telling = [_telling(p, frequency) for p in places]
        self.distinct = [set(w.tolist()) for w in self.words]
        self.need = np.array([n for _, n in telling])
        self.span = np.array([SPAN * len(w) for w in self.words])
        word = np.concatenate([t for t, _ in telling])
        item = np.repeat(np.arange(len(telling)), [len(t) for t, _ in telling])
        self.items = item[np.argsort(word, kind="stable")].astype(np.min_scalar_type(len(telling)))  # by telling word
        self.n_items = np.bincount(word, minlength=len(vocabulary) + 1)
        self.first = np.cumsum(self.n_items) - self.n_items

    def _candidates(self, w: Words, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(item, first words, last words) wherever enough of an item's telling words
        are near each other; those that begin close together come at once."""
        at = _index(self.vocabulary, w.hashes)
        n = self.n_items[at]
        place = np.repeat(np.arange(len(at)), n)
        item = self.items[np.arange(len(place)) + np.repeat(self.first[at] - np.cumsum(n) + n, n)]
        order = np.argsort(item, kind="stable")
        place, item = place[order], item[order]
        last = np.arange(len(item)) + self.need[item] - 1
        some = np.flatnonzero(last < len(item))
        last = last[some]
        near = (item[last] == item[some]) & (place[last] - place[some] < self.span[item[some]]) & (text[place[last]] == text[place[some]])
        item, start, last = item[some[near]], place[some[near]], place[last[near]]
        group = np.stack([item, text[start], start // self.span[item]])
        cuts = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))[:len(item)])
        for a, b in zip(cuts.tolist(), np.append(cuts[1:], len(item)).tolist()):
            yield int(item[a]), start[a:b], last[a:b]

    def _may_count(self, item: int, near: np.ndarray) -> bool:
        """Whether so many of the item's words are there, in any order."""
        distinct = self.distinct[item]
        missing = len(distinct) - len(distinct.intersection(near.tolist()))
        return len(self.words[item]) - missing >= WITH_ANSWER * len(self.words[item])

    def matches(self, w: Words) -> Iterator[tuple[int, int, float, float, bool]]:
        """(text, item, cosine, share in order, has the answer) for the texts that hold an item."""
        text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for item, starts, ends in self._candidates(w, text):
            words, answer, span, key = self.words[item], self.answers[item], self.span[item], (int(text[starts[0]]), item)
            lo, hi = w.first[key[0]], w.first[key[0] + 1]
            if not self._may_count(item, w.hashes[max(lo, ends[0] + 1 - span):min(hi, starts[-1] + span)]):
                continue
            for start, end in zip(starts.tolist(), ends.tolist()):
                most = best.get(key, (0, 0.0))[1]
                near = w.hashes[max(lo, end + 1 - span):min(hi, start + span)]
                if most == 1 or not self._may_count(item, near):
                    continue
                if common_subsequence(words, near) < max(WITH_ANSWER, most) * len(words):
                    continue  # nor has any passage in it
                for at in range(max(1, len(near) - span + 1)):
                    passage = near[at:at + span]
                    in_order = common_subsequence(words, passage)
                    share = in_order / len(words)
                    if share < WITH_ANSWER or share <= most or in_order < LEAST_WORDS and not _is_copied(words, passage):
                        continue
                    found = common_subsequence(answer, passage) == len(answer)
                    if share >= SAME_ORDER or found:
                        weight, most = self.rarity[item] ** 2, share
                        best[key] = float(np.sqrt(weight[np.isin(words, passage)].sum() / weight.sum())), share, found
        for (i, item), (cosine, share, found) in sorted(best.items()):
            yield i, item, cosine, share, found


def _content() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("content")


def _finds(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contaminated`` with ``content``, the text's hash, which tells texts with the same id apart."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = saved(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.alias("answer"))
                  .where(F.col("text").rlike("[0-9A-Za-z]|[^\\x00-\\x7F]")), "items")
    parts = -(-items.count() // ITEMS_AT_ONCE)
    schema = "doc_id long, content long, item_id long, cosine double, in_order double, has_answer boolean"
    found = docs.sparkSession.createDataFrame([], schema)
    if not parts:
        return found
    every_word = _vocabulary(items)
    counts, total = word_counts(docs, every_word)
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        if not len(table):
            continue
        vocabulary = np.unique(np.concatenate(_words(table["text"].combine_chunks())))
        shipped = docs.sparkSession.sparkContext.broadcast((table, vocabulary, counts[_index(every_word, vocabulary)], total))

        def work(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(*shipped.value)
            for batch in batches:
                ids, contents = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for lo, _, data, offsets in pieces(batch.column(2)):
                    rows = [(ids[lo + i], contents[lo + i], matcher.ids[item], *x) for i, item, *x in matcher.matches(Words(data, offsets, (), NO_LETTER))]
                    if rows:
                        yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

        kinds = pa.schema([("doc_id", pa.int64()), ("content", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()),
                           ("in_order", pa.float64()), ("has_answer", pa.bool_())])
        found = found.union(docs.select(F.col("doc_id").cast("long"), _content(), F.col("text").cast("string")).mapInArrow(work, schema))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, in_order, has_answer) for each document that holds a
    benchmark item; in_order is the share of the item's words found in order, and
    cosine compares the item with what the passage has of it, words weighted by rarity.

    ``benchmark`` has item_id, text and maybe answer; without one, an item's last
    five words serve. Null and empty texts hold nothing and aren't looked for. Rows
    that repeat an id are looked at each by its own text.
    """
    return _finds(docs, benchmark).drop("content")


def _benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(documents(spark, data_dir), _benchmark(spark, data_dir))


def without_benchmark(docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Of rows that share an id, or have
    none, each stays or goes by its own text."""
    leaks = saved(_finds(docs, _benchmark(docs.sparkSession, data_dir)).select("doc_id", "content").distinct(), "leaks")
    same = docs["doc_id"].cast("long").eqNullSafe(leaks["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == leaks["content"])
    return docs.join(leaks, same, "left_anti")
