"""Cohort curves, roll rates, recoveries, expected loss, calibration, costs and drift."""

import math

import pytest

from loanbook.operators import features, metrics, outcomes
from loanbook.plans import evaluate, feed
from oracle import assert_matches, duck

CASES = {
    "vintage_curves": (feed.vintage_curves, outcomes.VINTAGE_CURVES_SQL),
    "recovery_rate_by_grade": (feed.recovery_rate_by_grade, outcomes.RECOVERY_RATE_BY_GRADE_SQL),
    "status_roll_rate_matrix": (feed.status_roll_rate_matrix, outcomes.STATUS_ROLL_RATE_MATRIX_SQL),
    "expected_loss_report": (feed.expected_loss_report, outcomes.EXPECTED_LOSS_SQL),
    "score_calibration": (evaluate.score_calibration, metrics.SCORE_CALIBRATION_SQL),
    "recovery_time_curve": (feed.recovery_time_curve, outcomes.RECOVERY_TIME_CURVE_SQL),
    "model_drift_by_month": (evaluate.model_drift_by_month, metrics.MODEL_DRIFT_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    fn, sql = CASES[name]
    got = fn(spark, f"{data_root}/{scale}").toPandas()
    assert len(got)
    assert_matches(got, duck(f"{data_root}/{scale}", sql), ordered=False)


def test_cost_of_each_cutoff(spark):
    scores = spark.createDataFrame([("m", 1, 1, 0.9), ("m", 2, 0, 0.9), ("m", 3, 0, 0.5), ("m", 4, 1, 0.2), ("m", 9, 1, 0.2)],
                                   "model string, loan_id long, label int, score double")
    loans = spark.createDataFrame([(1, 1000.0, 12.0, 36), (1, 900.0, 12.0, 36), (2, 1200.0, 12.0, 12), (3, 500.0, 0.0, 36), (4, 50.0, None, 36)],
                                  "loan_id long, amount double, int_rate double, term int")
    interest = 12 * 1200 * 0.01 / (1 - 1.01 ** -12) - 1200
    got = {r["threshold"]: r for r in metrics.cutoff_cost_curve(scores, loans).collect()}
    want = {math.inf: (1050, 0, False), 0.9: (50, interest, False), 0.5: (50, interest, False), 0.2: (0, interest, True)}
    assert {k: (r["missed_principal"], pytest.approx(r["lost_interest"]), r["is_cheapest"]) for k, r in got.items()} == want


def test_drift_of_one_feature(spark):
    rows = [("paid", f"{year}-05-01", grade, 36) for year, grades in ((2015, "AAAB"), (2016, "AB"), (2017, "ABBC")) for grade in grades]
    book = spark.createDataFrame([(*r, "car", "RENT", 1, None) for r in rows],
                                 "status string, issue_date string, grade string, term int, purpose string, home_ownership string, emp_length int, annual_income double")
    psi = {r["feature"]: r["psi"] for r in features.population_stability(book).collect()}
    pairs = [(1 / 4, 4 / 6), (2 / 4, 2 / 6), (1 / 4, 0.0001)]
    assert psi.pop("grade") == pytest.approx(sum((n - o) * math.log(n / o) for n, o in pairs))
    assert len(psi) == 5 and set(psi.values()) == {0.0}
    assert features.population_stability(book.where("issue_date > '2017'")).count() == 0
