"""Boosted trees are those of Spark's classifier, found with less work a row."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loanbook.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    """Two numbers, one of them often zero, and the dummies of two categories."""
    def noise(k):
        return F.pmod(F.xxhash64(F.lit(k), "loan_id"), F.lit(1000)) / 1000

    levels = [F.when(F.floor(noise(k) * 4) == v, 1.0).otherwise(0.0) for k in (3, 4) for v in (1, 2, 3)]
    risk = 0.2 + 0.3 * (noise(1) > 0.6).cast("int") + 0.3 * levels[1] * (noise(2) > 0.5).cast("int")
    label = (noise(5) < risk).cast("int")
    return spark.range(4000).withColumnRenamed("id", "loan_id").select(
        "loan_id", label.alias("label"), F.when(label == 1, 1.4).otherwise(0.8).alias("weight"), F.lit(False).alias("held_out"),
        F.array(F.round(noise(1), 2), F.greatest(noise(2) - 0.3, F.lit(0.0)), *levels).alias("features"))


def fitted(rows, **more):
    return boosting.fit(rows, 8, [[2, 3, 4], [5, 6, 7]], rounds=12, step=0.3, depth=4, seed=1, **more)


def scores(model, rows):
    scored = model.transform(rows.withColumn("features", array_to_vector("features")))
    return np.array([r["s"] for r in scored.select("loan_id", vector_to_array("probability")[1].alias("s")).orderBy("loan_id").collect()])


def test_trees_are_those_of_sparks_classifier(rows):
    model, losses = fitted(rows)
    theirs = GBTClassifier(weightCol="weight", maxIter=12, stepSize=0.3, maxDepth=4, minInstancesPerNode=20, maxBins=255, seed=1).fit(
        rows.withColumn("features", array_to_vector("features")))
    assert np.abs(scores(model, rows) - scores(theirs, rows)).max() < 1e-9
    assert model.getNumTrees == len(losses) == 12 and losses[-1][0] < losses[0][0]
    assert np.allclose(model.featureImportances.toArray(), theirs.featureImportances.toArray())


def test_trees_do_not_depend_on_how_rows_are_dealt(rows):
    assert (scores(fitted(rows.coalesce(1))[0], rows) == scores(fitted(rows.repartition(7))[0], rows)).all()


def test_no_round_is_fitted_long_after_the_last_one_kept(rows):
    seen = []

    def third(losses):
        seen.append(len(losses))
        return min(3, len(losses))

    split = rows.withColumn("held_out", F.col("loan_id") % 10 == 0)
    model, losses = fitted(split, last_round=third)
    assert model.getNumTrees == len(losses) == 3 and max(seen) == 4 and None not in losses[0]


def test_cuts_part_many_values_into_equal_shares():
    assert boosting.cuts_between(np.array([3.0, 1.0, 1.0]), np.ones(3)).tolist() == [2.0]
    cuts = boosting.cuts_between(np.arange(10_000.0), np.ones(10_000))
    assert len(cuts) == 254 and np.ptp(np.diff(cuts)) <= 1


def test_columns_with_few_codes_share_a_byte():
    sizes, rng = [256, 2, 11, 7, 300], np.random.default_rng(0)
    codes = [rng.integers(0, n, 5000) for n in sizes]
    for some in (slice(0, 4), slice(0, 5)):  # 300 codes need two bytes
        numbers = [(i, np.arange(n - 1.0)) for i, n in enumerate(sizes[some])]
        columns = boosting.Columns(numbers[:2], [list(range(len(cuts))) for _, cuts in numbers[2:]])
        shared = columns.shared(codes[some])
        assert len(shared) < len(numbers)
        sums = np.stack([np.bincount(b, minlength=columns.width) for b in shared]).reshape(1, len(shared), 1, 1, -1)
        for code, found in zip(codes[some], columns.by_column(sums)[0, :, 0, 0]):
            assert (found == np.bincount(code, minlength=len(found))).all()


def test_only_the_smaller_of_two_siblings_is_added_up():
    tree = boosting.Tree(2)
    tree.splits = {2: (0, 0.5, 1.0)}
    tree.stats = {4: (70, 70.0, 1.0), 5: (30, 30.0, 2.0)}
    wanted = tree.smaller(2)
    assert wanted.tolist() == [-1, 0, -1, -1]
    parents, found = np.full((2, 1, 2, 2, 3), 10.0), np.full((2, 1, 2, 2, 3), 4.0)
    assert boosting._with_siblings(found, parents, wanted)[0, 0, :, 0, 0].tolist() == [6, 4, 0, 0]
