"""Hand-worked metric cases and properties of the distributed ranks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.operators import metrics as M
from loanbook.operators import ordering
from loanbook.operators.binning import exact_quantiles, lti_ntile_deciles
from loanbook.operators.ordering import keys_at_ranks, running_totals

SIX = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]


@pytest.fixture()
def six(spark):
    return spark.createDataFrame([("m", i, lab, s) for i, (s, lab) in enumerate(SIX)],
                                 "model string, loan_id long, label int, score double")


def test_six_pair_case(six):
    row = M.evaluate_scores(six).collect()[0]
    assert math.isclose(row["roc_auc"], 13 / 18)
    assert math.isclose(row["pr_auc"], 34 / 45)
    assert math.isclose(row["ks"], 1 / 3)
    ks = M.ks_threshold(six).collect()[0]
    assert ks["threshold"] == 0.9


def test_auc_unchanged_by_increasing_transform(six):
    a = M.roc_auc(six).collect()[0]["roc_auc"]
    b = M.roc_auc(six.withColumn("score", F.exp(F.col("score") * 3))).collect()[0]["roc_auc"]
    assert math.isclose(a, b)


def test_nan_score_fails(spark):
    df = spark.createDataFrame([("m", 1, 1, float("nan")), ("m", 2, 0, 0.2)],
                               "model string, loan_id long, label int, score double")
    with pytest.raises(Exception):
        M.evaluate_scores(df).collect()


def test_running_totals_exact_with_many_ranges(spark):
    # A hot value held by a third of the rows still ranks exactly.
    rows = [(i, 5.0 if i % 3 == 0 else float(i % 97)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = running_totals(df, ["v", "id"], sums={"cum": F.lit(1)}).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {r[0]: i for i, r in enumerate(order)}
    assert all(r["rank"] == want[r["id"]] for r in got)
    assert all(r["cum"] == r["rank"] + 1 for r in got)


@pytest.mark.parametrize("n", [1, 7, 10, 23, 101])
def test_tiles_differ_by_at_most_one_and_split_ties_by_loan(spark, n):
    """A third of the ratios are equal; a third of the loans are one and the same."""
    rows = [(5 if i % 3 == 1 else i, 100.0 if i % 3 else 50.0 + i, 1000.0, "default" if i % 2 else "paid") for i in range(n)]
    book = spark.createDataFrame(rows, "loan_id long, amount double, annual_income double, status string")
    tiles = lti_ntile_deciles(book).collect()
    order = sorted((a / income, i, status) for i, a, income, status in rows)
    sizes = [n // 10 + (t < n % 10) for t in range(min(n, 10))]
    assert [(r["lti_decile"], r["n_loans"]) for r in tiles] == list(enumerate(sizes, 1))
    at = 0
    for r in tiles:
        part = order[at:at + r["n_loans"]]
        at += r["n_loans"]
        assert (r["lti_from"], r["lti_to"]) == (round(part[0][0], 3), round(part[-1][0], 3))
        assert r["default_rate_pct"] == pytest.approx(100 * sum(s == "default" for *_, s in part) / len(part), abs=0.051)


def test_keys_at_ranks_inside_a_hot_value(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_FEW", 10)
    big = 1 << 60
    rows = [(0.5 if i % 3 == 0 else float(i % 50), big + i * 7919 % 10007) for i in range(6000)]
    found = keys_at_ranks(spark.createDataFrame(rows, "a double, b long"), "a", "b", [0, 100, 1500, 2000, 5999], 6000)
    assert found == {r: sorted(rows)[r] for r in (0, 100, 1500, 2000, 5999)}


def test_quantile_edges_are_exact_positions(spark):
    """0.7 * 90 is a hair below 63 in doubles, and the row at that edge would change its decile."""
    for n in (91, 171, 181):
        values = [float(i) ** 1.5 for i in range(n)]
        edges = exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double"), "v", [i / 10 for i in range(11)])
        assert edges == [values[i * (n - 1) // 10] for i in range(11)]


def test_a_model_with_one_label_leaves_the_others_alone(spark, six):
    single = six.where("label = 1").withColumn("model", F.lit("one label"))
    rows = {r["model"]: r for r in M.evaluate_scores(six.union(single)).collect()}
    assert math.isclose(rows["m"]["ks"], 1 / 3) and math.isclose(rows["m"]["roc_auc"], 13 / 18)
    assert (rows["one label"]["ks"], rows["one label"]["roc_auc"], rows["one label"]["pr_auc"]) == (None, None, 1.0)
    assert M.ks_statistic(single).collect() == [("one label", None)] and M.ks_threshold(single).count() == 0
    nobody = single.withColumn("label", F.lit(0))
    assert M.evaluate_scores(nobody).first()["pr_auc"] is None


def test_thinned_curve_has_the_same_area(spark):
    def area(rows):
        points = [(r["fpr"], r["tpr"]) for r in rows]
        return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))

    scored = [("m", i, int(i % 10 < 3 + i // 200), 1 - i // 2 / 500) for i in range(1000)] + [("n", i, 1, float(i)) for i in range(50)]
    scored = spark.createDataFrame(scored, "model string, loan_id long, label int, score double")
    whole, thin = M.roc_curve(scored).collect(), M.roc_curve(scored, thinned=True).collect()
    for model in ("m", "n"):
        a, b = ([r for r in rows if r["model"] == model] for rows in (whole, thin))
        assert set(b) < set(a) and a[0] == b[0] and a[1] == b[1] and a[-1] == b[-1]
        if model == "m":
            assert area(a) == pytest.approx(area(b), abs=1e-12)
    assert len([r for r in thin if r["model"] == "n"]) == 3  # infinity, the highest and the lowest


def test_quantiles_with_a_value_held_by_a_third_of_the_rows(spark):
    values = [0.5 if i % 3 == 0 else (i * 7919 % 10007) / 10007 for i in range(12_000)]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values + [None]], "v double"), "v", [0, 0.1, 0.4, 0.5, 0.77, 1])
    assert got == pytest.approx(list(np.quantile(values, [0, 0.1, 0.4, 0.5, 0.77, 1])), abs=1e-15)
