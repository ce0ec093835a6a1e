"""Model matrix, split and fits on a small book with awkward category levels."""

import math

import pytest
from pyspark.sql import functions as F

from loanbook.operators import backtest
from loanbook.operators import features as FX
from loanbook.operators import models as MD
from loanbook.plans import train


@pytest.fixture(scope="module")
def book(spark):
    homes = ["RENT", "rent", "OWN", "a.b", None]
    rows = [(i, 1000.0 + i % 50 * 100, "ABC"[i % 3], f"{'ABC'[i % 3]}{1 + i % 5}", 5.0 + i % 3 * 6 + i % 7, "car" if i % 4 else "house",
             36 if i % 2 else 60, "default" if (i * 37 % 100) < 10 + 25 * (i % 3) else "paid", 50_000.0 if i % 11 else None,
             i % 11, homes[i % 5], float(i % 40), 700.0) for i in range(1200)]
    return spark.createDataFrame(rows, "loan_id long, amount double, grade string, sub_grade string, int_rate double, purpose string, "
                                       "term int, status string, annual_income double, emp_length int, home_ownership string, dti double, fico double")


def test_levels_that_differ_in_case_train_and_score(book):
    prep = MD.prepare(book)
    assert prep.names[-3:] == ["home_ownership_RENT", "home_ownership_a.b", "home_ownership_rent"]
    for variant in (prep, prep.borrower_only()):
        scores = MD.score_test(variant, MD.fit_logistic(variant), "m", scaled=True)
        mean = {r["label"]: r["m"] for r in scores.groupBy("label").agg(F.avg("score").alias("m")).collect()}
        assert scores.count() == 240 and (variant is not prep or mean[1] > mean[0] + 0.05)


def test_matrix_is_dealt_evenly_to_all_cores(spark, book, monkeypatch):
    monkeypatch.setattr("loanbook.sources.store.ROWS_A_CORE", 100)
    cores = spark.sparkContext.defaultParallelism
    matrix = MD.prepare(book.coalesce(1)).matrix
    shares = [r["count"] for r in matrix.groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) == cores and sum(shares) == 1200 and max(shares) < 1.2 * 1200 / cores


def test_logistic_fit_is_the_optimum(book):
    """The slope of the penalised loss is zero at the fitted coefficients."""
    prep = MD.prepare(book)
    model = MD.fit_logistic(prep)
    rows = prep.matrix.where("NOT is_test").select("label", "weight", "features").collect()
    x = [[(v - m) / s for v, (m, s) in zip(r["features"], prep.stats)] for r in rows]
    coef = model.coefficients.toArray()
    off = [r["weight"] * (1 / (1 + math.exp(-(sum(a * b for a, b in zip(v, coef)) + model.intercept))) - r["label"]) for r, v in zip(rows, x)]
    slope = [sum(o * v[j] for o, v in zip(off, x)) + coef[j] for j in range(len(coef))]
    assert max(map(abs, slope)) < 0.05 and abs(sum(off)) < 0.05


def test_reasons_add_up_to_the_score(book):
    prep = MD.prepare(book)
    model = MD.fit_logistic(prep)
    rows = book.where("loan_id < 200").withColumn("status", F.lit(None).cast("string")).withColumn(
        "purpose", F.when(F.col("loan_id") % 9 == 0, "never seen").otherwise(F.col("purpose")))
    rows = rows.union(rows.where("loan_id = 8"))
    got = {}
    for r in MD.decline_reasons(prep, model, rows, 0.4, 3).collect():
        got.setdefault(r["loan_id"], []).append((r["reason_rank"], r["feature"], r["contribution"], r["score"]))

    matrix = FX.apply_matrix(FX.model_columns(rows), prep.levels, prep.medians).collect()
    flagged = 0
    for r in matrix:
        parts = {}
        for name, value, weight, (mean, scale) in zip(prep.names, r["features"], model.coefficients.toArray(), prep.stats):
            feature = next((c for c in FX.CATEGORICAL if name.startswith(f"{c}_")), name)
            parts[feature] = parts.get(feature, 0) + weight * (value - mean) / scale
        score = 1 / (1 + math.exp(-sum(parts.values()) - model.intercept))
        top = sorted((-v, k) for k, v in parts.items() if v > 0)[:3] if score >= 0.4 else []
        flagged += bool(top)
        want = [(i, k, pytest.approx(-v), pytest.approx(score)) for i, (v, k) in enumerate(top, 1) for _ in range(1 + (r["loan_id"] == 8))]
        assert sorted(got.get(r["loan_id"], [])) == want
    assert 20 < flagged < len(matrix)


def test_backtest_looks_only_at_earlier_years(book):
    dated = book.withColumn("issue_date", F.make_date((2014 + F.floor(F.col("loan_id") / 300)).cast("int"), F.lit(5), F.lit(1))).withColumn(
        "status", F.when(F.year("issue_date") == 2014, "paid").otherwise(F.col("status")))
    rows = {r["issue_year"]: r for r in backtest.backtest_by_year(dated, rounds=3).collect()}
    assert {y: (r["n_train"], r["n_test"]) for y, r in rows.items()} == {2016: (600, 300), 2017: (900, 300)}  # no default before 2015
    assert all(r["roc_auc"] > 0.55 and r["ks"] > 0 for r in rows.values())
    year = [(r["sub_grade"], r["status"]) for r in dated.where("year(issue_date) = 2016").collect()]
    bad, paid = ([g for g, s in year if s == status] for status in ("default", "paid"))
    wins = sum((b > p) + (b == p) / 2 for b in bad for p in paid)
    assert rows[2016]["lender_roc_auc"] == pytest.approx(wins / len(bad) / len(paid))

    newest = F.year("issue_date") == 2017
    changed = dated.withColumn("status", F.when(newest, "paid").otherwise(F.col("status"))).withColumn(
        "purpose", F.when(newest, "never seen").otherwise(F.col("purpose"))).withColumn("sub_grade", F.when(~newest, F.col("sub_grade")))
    again = {r["issue_year"]: r for r in backtest.backtest_by_year(changed, rounds=3).collect()}
    assert again[2016] == rows[2016]
    assert again[2017][1:] == (900, 300, None, None, None, None)


def test_split_keeps_class_shares_and_ignores_partitioning(book):
    rows = FX.base_columns(book).select("loan_id", "label")
    split = {r["loan_id"]: (r["label"], r["is_test"]) for r in FX.stratified_split(rows, 0.2, 42).collect()}
    assert split == {r["loan_id"]: (r["label"], r["is_test"]) for r in FX.stratified_split(rows.repartition(9), 0.2, 42).collect()}
    defaults = [t for label, t in split.values() if label]
    assert sum(t for _, t in split.values()) == 240 and abs(sum(defaults) - len(defaults) / 5) < 1


def test_split_divides_copies_of_the_loan_at_the_cut(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("loan_id"), (F.col("id") % 2).cast("int").alias("label"))
    for size in (0.2, 0.5, 0.77):
        split = FX.stratified_split(rows, size).groupBy("label").agg(F.count_if("is_test").alias("test"), F.count("*").alias("n")).collect()
        assert sum(r["test"] for r in split) == math.ceil(size * 1000) and all(abs(r["test"] - size * 500) <= 1 and r["n"] == 500 for r in split)


def test_test_rows_leave_no_trace_when_fitting_on_training_rows(spark, book):
    prep = MD.prepare(book, fit_on_training=True)
    tested = {r["loan_id"] for r in prep.matrix.where("is_test").select("loan_id").collect()}
    changed = book.withColumn("dti", F.when(F.col("loan_id").isin(tested), F.lit(9999.0)).otherwise(F.col("dti"))).withColumn(
        "purpose", F.when(F.col("loan_id").isin(tested), F.lit("new")).otherwise(F.col("purpose")))
    again = MD.prepare(changed, fit_on_training=True)
    assert (again.medians, again.levels) == (prep.medians, prep.levels)
    assert MD.prepare(changed).medians != prep.medians


def test_boosting_ends_when_held_out_rows_stop_improving(book):
    prep = MD.prepare(book)
    model, losses = MD.fit_boosting_until_flat(prep, rounds=40, step=0.9, hold_out_above=500)
    held_out = [b for _, _, b in losses]
    assert model.getNumTrees == len(losses) < 40 and [i for i, _, _ in losses] == list(range(1, len(losses) + 1))
    assert min(held_out[-10:]) >= held_out[-11] - 1e-7 and losses[-1][1] < losses[0][1]
    scored = MD.score_test(prep, model, "m", scaled=False)
    assert scored.where("score BETWEEN 0 AND 1").count() == 240

    whole, losses = MD.fit_boosting_until_flat(prep, rounds=5)
    assert whole.getNumTrees == 5 and {b for _, _, b in losses} == {None}
    train = prep.matrix.where("NOT is_test").join(
        MD.score_test(MD.Prepared(prep.matrix.withColumn("is_test", ~F.col("is_test")), prep.names, prep.stats, {}, {}), whole, "m", False)
        .select("loan_id", "score"), "loan_id")
    truth = F.when(F.col("label") == 1, F.col("score")).otherwise(1 - F.col("score"))
    by_hand = train.agg(F.sum(-F.log(truth) * F.col("weight")) / F.sum("weight")).first()[0]
    assert losses[-1][1] == pytest.approx(by_hand)


def test_flat_rounds_are_counted_from_the_value_before_them():
    falling = [1 - i / 100 for i in range(30)]
    assert MD.first_flat_round(falling) == 30
    assert MD.first_flat_round(falling + [0.8] * 20) == 40
    assert MD.first_flat_round([0.5] * 5) == 5


def test_medians_weights_and_summary_match_sql(spark, data_root):
    from oracle import assert_matches, duck
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        assert_matches(train.feature_medians(spark, folder).toPandas(), duck(folder, FX.FEATURE_MEDIANS_SQL), ordered=False)
        assert_matches(train.balanced_class_weights(spark, folder).toPandas(), duck(folder, FX.BALANCED_CLASS_WEIGHTS_SQL))
        assert_matches(train.subgrade_ordinal(spark, folder).toPandas(), duck(folder, FX.SUBGRADE_ORDINAL_SQL), ordered=False)
