"""Scores texts for toxicity by weak supervision.

1. Voters are words and stems. A lexicon of common insults always votes; more
   words and stems are added if their toxic share in the training labels can't
   be chance. A voter says "toxic" where it occurs and else abstains.
2. A generative label model estimates each voter's rate among toxic and clean
   texts, and how far voters repeat each other within a class, by expectation
   maximisation. The given label is one more voter, as labels can be wrong.
3. A linear classifier learns the posterior labels from the votes, their number
   and their density, and scores every whole text.

Labels are learned from a bounded sample of labelled rows. Of near copies in it
one counts, so that a text that is often copied doesn't make its words voters.
The number of voters is bounded as well. Both bounds are parameters, so what is
learned doesn't depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.scratch import documents, saved, small
from loanbook.llm.words import NO_LETTER, Words, pieces

TRAINING_ROWS = 20_000
MOST_VOTERS = 600
THRESHOLD = 0.7
STEMS = (4, 5, 6, 7, 8)  # bytes of a word's beginning
#: Common insults in English, German, French and Spanish.
LEXICON = """
    idiot idiots idiotic moron morons moronic stupid dumb loser losers pathetic disgusting trash scum worthless clown
    imbecile scumbag dumbass bastard bitch asshole retard
    dummkopf arschloch trottel vollidiot abschaum wertlos
    imbécile connard connasse crétin salaud abruti débile
    idiota imbécil estúpido estúpida gilipollas basura payaso
""".split()
#: Weights before any label is seen: of none, a voter's hit, their number, and their share of the words.
START = np.array([-3.0, 1.0, 2.5, 5.0])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and stems of consecutive texts, one column a kind,
    with the text of each word and the number of words of each text."""
    w = Words(data, offsets, STEMS, NO_LETTER)
    counts = np.diff(w.first)
    return np.stack([w.hashes, *w.prefixes.values()], axis=1), np.repeat(np.arange(len(counts)), counts), counts


def lexicon_hashes() -> np.ndarray:
    data = " ".join(LEXICON).encode()
    return Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), (), NO_LETTER).hashes


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of each text's five-word runs, which near copies mostly share."""
    for batch in batches:
        for lo, hi, data, offsets in pieces(batch.column(2)):
            least = [int(s[0].view(np.int64)) if len(s) else 0 for s in Words(data, offsets).shingles(5)]
            yield batch.slice(lo, hi - lo).append_column("copy", pa.array(least, pa.int64()))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and toxic texts, of this task each term occurs."""
    terms, toxic = [], []
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for lo, hi, data, offsets in pieces(batch.column(1)):
            hashes, text, _ = _terms(data, offsets)
            for i, (a, b) in enumerate(zip(*(np.searchsorted(text, np.arange(hi - lo), side=s) for s in ("left", "right")))):
                found = np.unique(hashes[a:b])
                terms.append(found)
                toxic.append(np.full(len(found), labels[lo + i], np.int64))
    if terms:
        found, at = np.unique(np.concatenate(terms), return_inverse=True)
        yield pa.record_batch({"term": pa.array(found.view(np.int64)), "n": pa.array(np.bincount(at)),
                               "toxic": pa.array(np.bincount(at, np.concatenate(toxic)).astype(np.int64))})


def _votes(data: np.ndarray, offsets: np.ndarray, voters: np.ndarray) -> np.ndarray:
    """One row a text: a constant, whether each voter occurs, and how many words have
    a voter, as a logarithm and as a share. ``voters`` are sorted hashes."""
    hashes, text, counts = _terms(data, offsets)
    at = np.minimum(np.searchsorted(voters, hashes), len(voters) - 1)
    hit = voters[at] == hashes
    votes = np.zeros((len(counts), len(voters) + 3), np.float32)
    votes[:, 0] = 1
    votes[np.broadcast_to(text[:, None], hit.shape)[hit], at[hit] + 1] = 1
    words = np.bincount(text, hit.any(axis=1), minlength=len(counts))
    votes[:, -2], votes[:, -1] = np.log1p(words), words / np.maximum(counts, 1)
    return votes


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, by the generative label model.
    ``votes`` is 1 where a voter speaks; ``labels`` are the given 0 or 1."""
    toxic = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        n1, n0 = toxic.sum(), (1 - toxic).sum()
        rate1, rate0 = (toxic @ votes + 0.5) / (n1 + 1), ((1 - toxic) @ votes + 0.5) / (n0 + 1)
        residual = votes - toxic[:, None] * rate1 - (1 - toxic)[:, None] * rate0
        cover = residual.T @ residual
        spread = np.sqrt(np.maximum(np.diag(cover), 1e-9))
        repeats = np.clip(cover / spread[:, None] / spread, 0, 1).sum(axis=0)  # a voter and those that repeat it count as one
        right1 = np.clip((toxic @ labels + 1) / (n1 + 2), 0.5, 0.98)
        right0 = np.clip(((1 - toxic) @ (1 - labels) + 1) / (n0 + 2), 0.5, 0.98)
        given = np.where(labels == 1, np.log(right1 / (1 - right0)), np.log((1 - right1) / right0))
        odds = np.log(n1 / n0) + given + votes @ (np.log(rate1 / rate0) / np.maximum(repeats, 1))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(x: np.ndarray, target: np.ndarray, start: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic weights for soft targets, drawn towards ``start``, by Newton's method."""
    w = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return w


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
        most_voters: int = MOST_VOTERS) -> tuple[np.ndarray, np.ndarray]:
    """Voters and weights from ``labels`` (doc_id, toxic 0 or 1; null labels are skipped,
    contradictory ones count by majority). About ``training_rows`` labelled rows are used;
    their votes are gathered, no texts. Without labels the lexicon alone decides.

    Beside the lexicon, the ``most_voters`` least likely to be chance vote."""
    given = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.avg("toxic") >= 0.5).cast("long").alias("label"))
    share = training_rows / max(training_rows, given.count())
    chosen = saved(given.where((F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))), "labels")
    texts = docs.select("doc_id", F.col("text").cast("string")).join(small(chosen), "doc_id").select("doc_id", "label", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(_copies, f"doc_id {kind}, label long, text string, copy long"), "training")
    firsts = rows.groupBy("copy").agg(F.min("doc_id").alias("doc_id"))
    rows = saved(rows.join(firsts, ["copy", "doc_id"]).select("label", "text"), "training")

    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    voters = lexicon_hashes()
    if 0 < toxic < total:
        counts = saved(rows.mapInArrow(_term_counts, "term long, n long, toxic long").groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("toxic").alias("toxic")), "terms")
        rate, own = toxic / total, F.col("toxic") / F.col("n")
        surprise = 2 * (F.col("toxic") * F.log(own / rate)
                        + F.when(own < 1, (F.col("n") - F.col("toxic")) * F.log((1 - own) / (1 - rate))).otherwise(0))
        chance = 2 * np.log(max(counts.count(), 1))  # no term is expected to get this far by luck
        found = (counts.where((own > 0.5) & (F.col("term") != 0)).withColumn("surprise", surprise)
                 .where(F.col("surprise") > float(chance)).orderBy(F.col("surprise").desc(), "term").limit(most_voters))
        voters = np.append(voters, np.array([r.term for r in found.collect()], np.int64).view(np.uint64))
    voters = np.unique(voters)
    start = np.concatenate([START[:1], np.full(len(voters), START[1]), START[2:]])
    if not total:
        return voters, start

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in pieces(batch.column(1)):
                yield pa.record_batch({"label": batch.column(0).slice(lo, hi - lo), "votes": pa.array(
                    [np.concatenate([np.packbits(v[1:-2] > 0), v[-2:].view(np.uint8)]).tobytes() for v in _votes(data, offsets, voters)])})

    gathered = rows.mapInArrow(votes, "label long, votes binary").toArrow()
    raw = np.frombuffer(b"".join(gathered["votes"].to_pylist()), np.uint8).reshape(len(gathered), -1)
    said = np.unpackbits(raw[:, :-8], axis=1)[:, :len(voters)].astype(np.float64)
    x = np.hstack([np.ones((len(said), 1)), said, np.ascontiguousarray(raw[:, -8:]).view(np.float32)])
    return voters, fit_linear(x, posterior_labels(said, gathered["label"].to_numpy()), start)


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, most_voters: int = MOST_VOTERS) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (likely toxic). A null or empty text
    scores as one without any voter. An input column named score is replaced."""
    voters, weights = fit(docs, labels, training_rows, most_voters)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [1 / (1 + np.exp(-np.clip(_votes(data, offsets, voters) @ weights, -30, 30)))
                      for _, _, data, offsets in pieces(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores or [[]]), pa.float64())],
                                             [*batch.schema.names[:-1], "score"])

    kept = docs.select(*(c for c in docs.columns if c.lower() != "score"))
    schema = kept.schema.add("score", "double")
    return kept.withColumn(" text", F.col("text").cast("string")).mapInArrow(work, schema)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned without the held-out third of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scores = toxicity_scores(docs, _training_labels(spark, data_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic."""
    scores = toxicity_scores(docs, _training_labels(docs.sparkSession, data_dir))
    return scores.where(F.col("score") < THRESHOLD).select(docs.columns)
