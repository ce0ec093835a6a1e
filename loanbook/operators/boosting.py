"""Gradient-boosted classification trees for wide one-hot matrices and many rows.

The trees are those of ``GBTClassifier``: the same cuts, split rule, log-loss and leaf
values, returned as a ``GBTClassificationModel``. They are found with less work a row:

1. Each number is replaced once by the place of its value among at most ``MAX_BINS``
   intervals, and all dummies of a category by one code. Columns with few codes share a
   byte, so a row takes fewer bytes than it has columns.
2. For each level of a tree, tasks add up labels' residuals per node, byte and code.
   A dummy's sums are those of its code, so a category costs as much as one number. Of
   two sibling nodes only the smaller one's rows are added up; the other has the rest.
3. The sums, which are small, decide the splits. After each tree tasks update their rows.

Residuals are rounded to a step that makes their sums exact, so the trees don't depend
on how rows are dealt to tasks.
"""

from __future__ import annotations

import math
import pickle
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 255
CUT_ROWS = MAX_BINS ** 2  # rows whose values place the cuts, about; all rows are fitted
BLOCK_ROWS = 50_000
LEAST_GAIN = 1e-15  # less is rounding
PARTS_AT_ONCE = 64  # sums of more tasks are first added up by other tasks
KEPT_ROWS = StorageLevel.MEMORY_AND_DISK_DESER  # blocks are bytes; compressing them takes longer than a pass over their rows
ROUNDS_KEPT = 100  # rounds after which the rows' state is written, so that its history stays short

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package


Routes = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Columns:
    """Where each feature is found: numbers have cuts, the dummies of a category share a column."""
    numbers: list[tuple[int, np.ndarray]]
    categories: list[list[int]]

    def __post_init__(self):
        """Deals columns to bytes: ``places`` has each column's byte, the product of the codes before it there, and its codes."""
        self.codes = [len(cuts) + 1 for _, cuts in self.numbers] + [len(c) + 1 for c in self.categories]
        self.width = max([MAX_BINS + 1, *self.codes])  # beyond 256, two bytes
        taken: list[int] = []
        self.places = [(0, 1, 1)] * len(self.codes)
        for j in sorted(range(len(self.codes)), key=lambda j: -self.codes[j]):
            k = next((k for k, n in enumerate(taken) if n * self.codes[j] <= self.width), len(taken))
            taken[k:k + 1] = [taken[k] if k < len(taken) else 1]
            self.places[j] = k, taken[k], self.codes[j]
            taken[k] *= self.codes[j]
        self.n_bytes = len(taken)

    def shared(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        """The bytes of rows whose codes are given by column."""
        out = np.zeros((self.n_bytes, len(codes[0])), np.uint8 if self.width <= 256 else np.uint16)
        for code, (k, unit, _) in zip(codes, self.places):
            out[k] += (code * unit).astype(out.dtype)
        return out

    def by_column(self, sums: np.ndarray) -> np.ndarray:
        """Sums by (kind, byte, node, label, value of the byte) as sums by (kind, column, node, label, code)."""
        out = np.zeros((sums.shape[0], len(self.places), *sums.shape[2:4], max(self.codes)))
        for j, (k, unit, n) in enumerate(self.places):
            whole = sums.shape[-1] // (unit * n)  # values beyond don't occur
            out[:, j, ..., :n] = sums[:, k, ..., :whole * unit * n].reshape(*out.shape[:1], *out.shape[2:4], whole, n, unit).sum(axis=(-3, -1))
        return out

    def possible_splits(self) -> list[tuple[int, float, int, int, int]]:
        """Feature, threshold, column, and the codes from and to which a row goes right."""
        return ([(i, float(cut), j, k + 1, MAX_BINS) for j, (i, cuts) in enumerate(self.numbers) for k, cut in enumerate(cuts)]
                + [(i, 0.5, j, k, k) for j, c in enumerate(self.categories, len(self.numbers)) for k, i in enumerate(c, 1)])


class Tree:
    """Nodes in heap order from 1. A row goes right if its code in the node's column is within
    two bounds; below a leaf, rows go left and keep its value."""

    def __init__(self, depth: int):
        self.column, self.low, self.high = (np.full(2 ** (depth + 1), k) for k in (0, 1, 0))
        self.value = np.zeros(2 ** (depth + 1))
        self.splits: dict[int, tuple[int, float, float]] = {}  # node: feature, threshold, gain
        self.stats: dict[int, tuple[int, float, float]] = {}  # node: rows, their weight, their weighted residuals

    def routes(self, columns: Columns) -> Routes:
        """Each node's byte, which values of it go right, and the node's value."""
        places, value = np.array(columns.places)[self.column].T, np.arange(columns.width)
        code = value // places[1][:, None] % places[2][:, None]
        return places[0], ((code >= self.low[:, None]) & (code <= self.high[:, None])).astype(np.int64), self.value

    def smaller(self, level: int) -> np.ndarray:
        """For each node of a level, its parent's place if its own rows are to be added up, else -1."""
        out = np.full(2 ** level, -1)
        for parent in range(2 ** (level - 1), 2 ** level):
            if parent in self.splits:
                out[min(2 * parent, 2 * parent + 1, key=lambda node: self.stats[node][0]) - 2 ** level] = parent - 2 ** (level - 1)
        return out


def cuts_between(values: np.ndarray, weights: np.ndarray, most: int = MAX_BINS - 1) -> np.ndarray:
    """Cuts halfway between neighbouring values: all of them, or about ``most`` with equal weight between."""
    distinct, place = np.unique(values, return_inverse=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) <= most:
        return middles
    upto = np.cumsum(np.bincount(place, weights=weights))
    stride = upto[-1] / (most + 1)
    cuts, target = [], stride
    for middle, before, after in zip(middles.tolist(), upto[:-1].tolist(), upto[1:].tolist()):
        if abs(before - target) < abs(after - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts)


def _blocks(batches: Iterator[pa.RecordBatch], columns: Columns) -> Iterator[pa.RecordBatch]:
    """Rows of (label, held_out, features) as blocks: held out or not, labels, and codes by column."""
    def packed(some: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, held, codes = [], [], []
        for batch in some:
            x = pc.fill_null(batch.column(2).flatten(), 0.0).to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            codes.append(columns.shared([np.searchsorted(cuts, x[:, i]) for i, cuts in columns.numbers]
                                        + [x[:, c] @ np.arange(1.0, len(c) + 1) for c in columns.categories]))
            labels.append(batch.column(0).to_numpy())
            held.append(batch.column(1).to_numpy(zero_copy_only=False))
        label, out, code = np.concatenate(labels).astype(np.uint8), np.concatenate(held), np.concatenate(codes, axis=1)
        for is_out in (False, True):
            if (out == is_out).any():
                block = is_out, label[out == is_out], np.ascontiguousarray(code[:, out == is_out])
                yield pa.record_batch({"block": pa.array([pickle.dumps(block, 5)], pa.binary())})

    waiting, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield from packed(waiting)
            waiting, rows = [], 0
    if waiting:
        yield from packed(waiting)


def _nodes(codes: np.ndarray, routes: Routes, levels: int) -> np.ndarray:
    byte, right, _ = routes
    n, width = codes.shape[1], right.shape[1]
    if not levels:
        return np.ones(n, np.int64)
    node = 2 + right[1].take(codes[byte[1]], mode="clip")
    flat, right, own, start = codes.reshape(-1), right.reshape(-1), np.arange(n), byte * n
    for _ in range(levels - 1):
        at = start.take(node, mode="clip")
        at += own
        code = flat.take(at, mode="clip")
        np.multiply(node, width, out=at)
        at += code
        node *= 2
        node += right.take(at, mode="clip")
    return node


def _begun(block: tuple) -> tuple:
    """Adds each row's score, 0, and residual, its label as -1 or 1."""
    _, label, _ = block
    return *block, np.zeros(len(label)), label * 2.0 - 1


def _advanced(block: tuple, routes: Routes, depth: int, step: float, unit: float) -> tuple:
    """The block after one more tree."""
    held, label, codes, score, _ = block
    sign = label * 2.0 - 1
    score = score + (step * routes[2]).take(_nodes(codes, routes, depth), mode="clip")
    residual = 2 * sign
    residual *= score
    np.exp(np.minimum(residual, 700, out=residual), out=residual)
    residual += 1
    np.divide(4 * sign, residual, out=residual)
    residual /= unit
    np.rint(residual, out=residual)
    residual *= unit
    return held, label, codes, score, residual


def _log_loss(label: np.ndarray, score: np.ndarray) -> np.ndarray:
    x = (2 - 4.0 * label) * score
    return np.maximum(x, 0) + np.log(1 + np.exp(-np.abs(x)))


def _sums(blocks: Iterator[tuple], routes: Routes, level: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and residuals by byte, place in ``wanted`` of the row's node, label and value of the byte.
    For the first level also log-loss and rows by held out or not and label."""
    found, losses, width = None, np.zeros((2, 2, 2)), routes[1].shape[1]
    for held, label, codes, score, residual in blocks:
        if found is None:
            found = np.zeros((2, len(codes), 2 ** max(level - 1, 0) * 2 * width))
        if level == 0:
            losses[int(held)] += np.bincount(label, _log_loss(label, score), 2), np.bincount(label, minlength=2)
        if held:
            continue
        at = label * np.int64(width)
        if level:
            place = wanted.take(_nodes(codes, routes, level) - 2 ** level, mode="clip")
            rows = np.flatnonzero(place >= 0)
            at, residual = at.take(rows, mode="clip") + place.take(rows, mode="clip") * (2 * width), residual.take(rows, mode="clip")
        for j, code in enumerate(codes):
            place = at + (code.take(rows, mode="clip") if level else code)
            found[0, j] += np.bincount(place, minlength=found.shape[2])
            found[1, j] += np.bincount(place, residual, found.shape[2])
    if found is not None:
        yield found, losses


def _total(sums: RDD) -> tuple[np.ndarray, np.ndarray]:
    def added(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    return sums.treeReduce(added) if sums.getNumPartitions() > PARTS_AT_ONCE else sums.reduce(added)


def _with_siblings(found: np.ndarray, parents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level, of which ``found`` has the smaller siblings. They are exact, so the others are what is left of the parent."""
    out = np.zeros((*parents.shape[:2], len(wanted), *parents.shape[3:]))
    for node in np.flatnonzero(wanted >= 0):
        out[:, :, node] = found[:, :, wanted[node]]
        out[:, :, node ^ 1] = parents[:, :, wanted[node]] - found[:, :, wanted[node]]
    return out


def _split(tree: Tree, level: int, found: np.ndarray, columns: Columns, weights: np.ndarray, least_rows: int) -> bool:
    """Splits each node of a level where that lowers the variance of residuals most. Whether any was split."""
    found = columns.by_column(found)
    every = found[:, 0].sum(axis=-1, keepdims=True)
    right = np.concatenate([every - np.cumsum(found[:, j], axis=-1)[..., :len(cuts)] for j, (_, cuts) in enumerate(columns.numbers)]
                           + [found[:, j, ..., 1:len(c) + 1] for j, c in enumerate(columns.categories, len(columns.numbers))], axis=-1)

    def stats(part: np.ndarray) -> tuple[np.ndarray, ...]:
        weight, total = (np.tensordot(p, weights, ([1], [0])) for p in part)
        return part[0].sum(axis=1), weight, total

    def variance_explained(part: tuple[np.ndarray, ...]) -> np.ndarray:
        return np.divide(part[2] ** 2, part[1], out=np.zeros_like(part[1]), where=part[1] > 0)

    whole, sides = stats(every), (stats(every - right), stats(right))
    gain = (sum(map(variance_explained, sides)) - variance_explained(whole)) / np.maximum(whole[1], 1e-300)
    gain[(sides[0][0] < least_rows) | (sides[1][0] < least_rows)] = 0
    splits, before = columns.possible_splits(), len(tree.splits)
    for i, node in enumerate(range(2 ** level, 2 ** (level + 1))):
        if node == 1:
            tree.stats[1] = tuple(float(x[0, 0]) for x in whole)
            tree.value[1] = tree.stats[1][2] / tree.stats[1][1]
        best = int(np.argmax(gain[i])) if splits else 0
        if node not in tree.stats or not splits or gain[i, best] <= LEAST_GAIN:
            continue
        feature, threshold, tree.column[node], tree.low[node], tree.high[node] = splits[best]
        tree.splits[node] = feature, threshold, float(gain[i, best])
        for child, side in zip((2 * node, 2 * node + 1), sides):
            tree.stats[child] = tuple(float(x[i, best]) for x in side)
            tree.value[child] = tree.stats[child][2] / tree.stats[child][1]
    return len(tree.splits) > before


def _columns(known: DataFrame, n: int, n_features: int, categories: Sequence[Sequence[int]], seed: int) -> Columns:
    dummies = {i for c in categories for i in c}
    numbers = [i for i in range(n_features) if i not in dummies]
    if n > CUT_ROWS:
        known = known.where(F.pmod(F.xxhash64(F.lit(f"cuts:{seed}"), "loan_id"), F.lit(2 ** 30)) < int(2 ** 30 * CUT_ROWS / n))
    seen = known.select("weight", *[F.coalesce(F.col("features")[i], F.lit(0.0)).alias(f"f{i}") for i in numbers]).toArrow()
    weight = seen.column("weight").to_numpy()
    return Columns([(i, cuts_between(seen.column(f"f{i}").to_numpy(), weight)) for i in numbers], [list(c) for c in categories if len(c)])


def _spark_model(trees: list[Tree], step: float, n_features: int) -> GBTClassificationModel:
    """The trees as Spark's own model, which scores, stores and loads. Nodes hold no impurity."""
    sc = SparkContext._active_spark_context
    ml, gateway = sc._jvm.org.apache.spark.ml, sc._gateway
    new_node, new_leaf, new_split = ml.tree.InternalNode, ml.tree.LeafNode, ml.tree.ContinuousSplit
    new_stats, new_tree = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, ml.regression.DecisionTreeRegressionModel

    def node(tree: Tree, i: int):
        rows, weight, total = tree.stats[i]
        sums = gateway.new_array(gateway.jvm.double, 3)
        sums[0], sums[1], sums[2] = weight, total, total ** 2 / weight
        stats, value = new_stats(sums, int(rows)), float(tree.value[i])
        if i not in tree.splits:
            return new_leaf(value, 0.0, stats)
        feature, threshold, gain = tree.splits[i]
        return new_node(value, 0.0, gain, node(tree, 2 * i), node(tree, 2 * i + 1), new_split(feature, threshold), stats)

    found, weights = gateway.new_array(new_tree, len(trees)), gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        found[i], weights[i] = new_tree(node(tree, 1), n_features), step if i else 1.0
    return GBTClassificationModel(ml.classification.GBTClassificationModel(f"GBTClassifier_{uuid.uuid4().hex[:12]}", found, weights, n_features, 2))


def fit(rows: DataFrame, n_features: int, categories: Sequence[Sequence[int]], rounds: int, step: float, depth: int, seed: int,
        least_rows: int = 20, last_round: Callable[[list[float]], int] = len) -> tuple[GBTClassificationModel, list[tuple[float, float | None]]]:
    """The boosted model and the mean log-loss of fitted and held-out rows after each of its rounds.

    ``rows`` has loan_id, label (0 or 1), weight (one a label), held_out and features, an array;
    ``categories`` lists the places of each category's dummies. ``last_round`` gets the held-out
    losses so far and says which round is the last to keep; once it is behind, the fit ends.
    """
    known, weights, n = rows.where("NOT held_out"), np.zeros(2), 0
    for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.first("weight").alias("weight")).collect():
        weights[r["label"]], n = r["weight"], n + r["n"]
    columns = _columns(known, n, n_features, categories, seed)
    unit = 2.0 ** (math.ceil(math.log2(4 * n)) - 52)
    packed = rows.select("label", "held_out", "features").mapInArrow(partial(_blocks, columns=columns), "block binary")
    state = packed.rdd.map(lambda r: _begun(pickle.loads(r[0]))).persist(KEPT_ROWS)
    trees: list[Tree] = []
    losses: list[tuple[float, float | None]] = []
    earlier = None
    while True:
        tree = Tree(depth)
        found, loss = _total(state.mapPartitions(partial(_sums, routes=tree.routes(columns), level=0, wanted=np.zeros(1, int))))
        found = found.reshape(2, columns.n_bytes, 1, 2, -1)
        if earlier is not None:
            earlier.unpersist()
            losses.append(tuple(float(x @ weights / (k @ weights)) if k.any() else None for x, k in loss))
        last = last_round([held for _, held in losses if held is not None]) if loss[1, 1].any() else len(trees)
        if len(trees) == rounds or last < len(trees):
            break
        for level in range(depth):
            if level:
                wanted, parents = tree.smaller(level), found
                found, _ = _total(state.mapPartitions(partial(_sums, routes=tree.routes(columns), level=level, wanted=wanted)))
                found = _with_siblings(found.reshape(2, columns.n_bytes, 2 ** (level - 1), 2, -1), parents, wanted)
            if not _split(tree, level, found, columns, weights, least_rows):
                break
        for node in range(1, 2 ** depth):  # below leaves
            if node not in tree.splits:
                tree.value[2 * node:2 * node + 2] = tree.value[node]
        earlier, state = state, state.map(partial(_advanced, routes=tree.routes(columns), depth=depth, step=step if trees else 1.0, unit=unit))
        state.persist(KEPT_ROWS)
        trees.append(tree)
        if len(trees) % ROUNDS_KEPT == 0 and len(trees) < rounds:
            state.checkpoint()
    state.unpersist()
    return _spark_model(trees[:last], step, n_features), losses[:last]
