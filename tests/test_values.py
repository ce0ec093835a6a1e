"""Values of training, comparison and export jobs, worked out anew with pandas."""

import csv
import glob

import numpy as np
import pandas as pd
import pytest
from loanbook.plans import evaluate, explore, train
from loanbook.sources import tables as T


@pytest.fixture(scope="module")
def book(spark, sf001):
    """Completed loans of the book, in pandas."""
    loans, borrowers = T.loans(spark, sf001).toPandas(), T.borrowers(spark, sf001).toPandas()
    joined = loans.merge(borrowers, on="borrower_id")
    return joined[joined["status"].isin(["paid", "default"])].reset_index(drop=True)


def expected_matrix(book, borrower_only):
    income = book["annual_income"].astype(float)
    numbers = pd.DataFrame({
        **{c: book[c].astype(float) for c in ("amount", "int_rate", "term", "emp_length", "dti", "fico")},
        "loan_to_income": (book["amount"] / income).where(income != 0), "log_income": np.log1p(income.where(income > -1))})
    matrix = numbers.replace([np.inf, -np.inf], np.nan).fillna(numbers.median())
    for c in ("grade", "purpose", "home_ownership"):
        for level in sorted(book[c].dropna().unique())[1:]:
            matrix[f"{c}_{level}"] = (book[c] == level).astype(float)
    return matrix[[c for c in matrix if not (borrower_only and (c == "int_rate" or c.startswith("grade_")))]]


@pytest.mark.parametrize("borrower_only", [False, True])
def test_feature_matrix_and_its_summary(spark, sf001, book, borrower_only):
    want = expected_matrix(book, borrower_only)
    query = train.borrower_only_feature_matrix if borrower_only else train.feature_matrix
    got = query(spark, sf001).toPandas()
    rows = sorted(zip(got["loan_id"], got["label"], map(tuple, got["features"])))
    expected = sorted(zip(book["loan_id"], (book["status"] == "default").astype(int), want.itertuples(index=False, name=None)))
    assert [r[:2] for r in rows] == [r[:2] for r in expected]
    assert np.allclose([r[2] for r in rows], [r[2] for r in expected], rtol=1e-12)

    summary = train.feature_summary(spark, sf001, borrower_only).first()
    assert (summary["n_rows"], summary["n_features"], summary["features"]) == (len(want), want.shape[1], list(want))
    assert summary["default_rate"] == pytest.approx((book["status"] == "default").mean(), abs=5e-5)


def test_scaling_and_approximate_medians(spark, sf001, book):
    want = expected_matrix(book, False)
    stats = train.feature_scaling_stats(spark, sf001).toPandas().set_index("feature")
    assert list(stats.index) == list(want) and np.allclose(stats["mean"], want.mean()) and np.allclose(stats["scale"], want.std(ddof=0).replace(0, 1))
    exact = {r["feature"]: r["median"] for r in train.feature_medians(spark, sf001).collect()}
    for feature, median in train.approx_feature_medians(spark, sf001).collect():
        below = (want[feature] < median).mean(), (want[feature] <= median).mean()
        assert below[0] <= 0.51 and below[1] >= 0.49 and median == pytest.approx(exact[feature], rel=0.02)


def auc(scored):
    """Share of pairs of a default and a paid loan that the score ranks right, ties half."""
    ranks, positive = scored["score"].rank(), scored["label"] == 1
    p, n = positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - p * (p + 1) / 2) / (p * n)


def read_csv(folder):
    (part,) = glob.glob(f"{folder}/part-*.csv")
    with open(part, newline="") as fh:
        return list(csv.DictReader(fh))


def three(value):
    return "" if value is None else f"{value:.3f}"


def test_models_are_compared_on_their_test_rows(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(train, "BOOSTING_ROUNDS", 4)
    monkeypatch.setattr(train, "_CACHE", {})
    rows = [r.asDict() for r in train.train_and_export_models(spark, sf001, scratch_dir).collect()]
    assert [r["model"] for r in rows] == train.COMPARISON_ORDER
    assert rows == [r.asDict() for r in train.model_comparison(spark, sf001).collect()]

    scored = train.score_probability(spark, sf001).toPandas()
    split = train.stratified_split(spark, sf001).toPandas()
    for r in rows[:4]:
        own = scored[scored["model"] == r["model"]]
        assert sorted(own["loan_id"]) == sorted(split[split["is_test"]]["loan_id"]) and r["roc_auc"] == pytest.approx(auc(own))
        flagged = own[own["score"] >= 0.5]
        assert r["precision"] == pytest.approx(flagged["label"].mean()) and r["recall"] == pytest.approx(flagged["label"].sum() / own["label"].sum())
    grades = train.subgrade_ordinal(spark, sf001).toPandas().drop_duplicates("loan_id").set_index("loan_id")["lender_score"]
    tested = split[split["is_test"]].assign(score=lambda d: d["loan_id"].map(grades)).dropna()
    assert rows[4]["roc_auc"] == pytest.approx(auc(tested), abs=0.01) and rows[4]["precision"] is None

    columns = ["roc_auc", "pr_auc", "ks", "precision", "recall"]
    assert read_csv(f"{scratch_dir}/model_metrics") == [{"model": r["model"], **{c: three(r[c]) for c in columns}} for r in rows]
    weights = {r["feature"]: r["coefficient"] for r in train.fit_logistic(spark, sf001).collect() if r["feature"] != "intercept"}
    strongest = sorted(weights, key=lambda f: (-abs(weights[f]), f))
    assert [tuple(r) for r in train.top_drivers(spark, sf001).collect()] == [(f, weights[f]) for f in strongest[:8]]
    exported = read_csv(f"{scratch_dir}/top_default_drivers")
    assert [(r["feature"], float(r["coefficient"])) for r in exported] == [(f, pytest.approx(weights[f], abs=6e-4)) for f in strongest[:12]]


def test_lender_benchmark_and_metric_export(spark, sf001):
    scores, loans = T.scores(spark, sf001).toPandas(), T.loans(spark, sf001).toPandas()
    grades = loans[loans["sub_grade"].str.fullmatch("[A-G][1-5]", na=False)].groupby("loan_id")["sub_grade"].min()
    tested = scores[scores["model"] == "logistic_all"].drop_duplicates(["loan_id", "label"]).assign(
        score=lambda d: d["loan_id"].map(grades).map(lambda g: np.nan if g is np.nan else (ord(g[0]) - 65) * 5 + int(g[1]))).dropna(subset="score")
    row = evaluate.lender_benchmark(spark, sf001).first()
    assert row["roc_auc"] == pytest.approx(auc(tested)) and (row["precision"], row["recall"]) == (None, None)

    exported = {r["model"]: r for r in evaluate.model_metrics_export(spark, sf001).collect()}
    for model, own in scores.groupby("model"):
        assert float(exported[model]["roc_auc"]) == pytest.approx(auc(own), abs=6e-4)
    assert len(exported) == scores["model"].nunique()


def test_approximate_deciles_have_the_rates_of_their_loans(spark, sf001):
    joined = T.loans(spark, sf001).toPandas().merge(T.borrowers(spark, sf001).toPandas(), on="borrower_id")
    joined = joined[joined["amount"].notna() & (joined["annual_income"] > 0)]
    ratio, low = joined["amount"] / joined["annual_income"], -1.0
    rows = explore.lti_approx_deciles(spark, sf001).collect()
    assert [r["lti_decile"] for r in rows] == list(range(1, 11))
    for r in rows:
        inside = joined[(ratio > low) & (ratio <= r["lti_to"])]
        assert len(inside) == r["n_loans"] and abs(len(inside) / len(joined) - 0.1) < 0.02
        assert r["default_rate_pct"] == pytest.approx(100 * (inside["status"] == "default").mean())
        low = r["lti_to"]
