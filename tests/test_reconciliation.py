"""Loans on which the sources disagree, and attribute pairs that default together."""

import csv
import glob

import pytest

from loanbook.operators import interactions, reconciliation
from loanbook.plans import feed, risk
from oracle import assert_matches, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_problems_match_sql_and_are_counted(spark, data_root, scratch_dir, scale):
    folder = f"{data_root}/{scale}"
    got = feed.reconcile_loan_records(spark, folder, scratch_dir).toPandas()
    assert len(got)
    assert_matches(got, duck(folder, reconciliation.RECORD_PROBLEMS_SQL), ordered=False)
    written, = glob.glob(f"{scratch_dir}/record_problems/part-*.csv")
    with open(written, newline="") as f:
        counts = {r["problem"]: int(r["n_loans"]) for r in csv.DictReader(f)}
    assert counts == {name: (got["problem"] == name).sum() for name in reconciliation.PROBLEMS}


def test_each_problem_on_made_up_loans(spark):
    raw = spark.createDataFrame([("1", "Fully Paid"), ("2x", "policy. Status:CHARGED OFF"), ("3", None), ("4", "Current"), ("Total", "Charged Off")],
                                "id string, loan_status string")
    status = spark.createDataFrame([(4, "2019-01-01", "Charged Off"), (4, "2019-02-01", "Charged Off"), (9, "2019-01-01", "Current")],
                                   "loan_id long, as_of string, loan_status string")
    ledger = spark.createDataFrame([(3, "2018-01-01", 5.0), (4, "2019-01-01", 7.0), (9, "2019-01-01", 0.0)],
                                   "loan_id long, as_of string, principal_charged_off double")
    payments = spark.createDataFrame([(1,), (1,), (3,)], "loan_id long")
    problems = reconciliation.record_problems(raw, status, ledger, payments)
    assert sorted(map(tuple, problems.collect())) == [
        (1, "unfounded_recovery"), (2, "missing_write_off"), (3, "unreported_write_off"), (4, "missing_entry"), (9, "unknown_loan")]
    none = reconciliation.problem_counts(problems.where("false")).collect()
    assert {r["problem"]: r["n_loans"] for r in none} == dict.fromkeys(reconciliation.PROBLEMS, 0)


@pytest.mark.parametrize("scale, least", [("sf0.01", 1000), ("sf0.01", 40), ("odd", 2)])
def test_interactions_match_sql(spark, data_root, scale, least):
    folder = f"{data_root}/{scale}"
    sql = interactions.ATTRIBUTE_INTERACTIONS_SQL.replace(">= 1000", f">= {least}")
    got = risk.attribute_interactions(spark, folder, least).toPandas()
    assert len(got)
    assert_matches(got, duck(folder, sql), ordered=False)
