"""Refreshes of the stored book and scores of open loans. All loans are made up for the tests."""

import csv
import os

from pyspark.sql import functions as F

from loanbook.operators import models as MD
from loanbook.plans import refresh, scoring, train
from loanbook.schema import RAW_COLUMNS, RAW_SCHEMA
from loanbook.sources import tables as T
from loanbook.sources.book_store import committed_book

BLANK = dict.fromkeys(RAW_COLUMNS) | dict(loan_amnt="1000", term=" 36 months", int_rate="10.5%", annual_inc="50000", issue_d="Jan-2015",
                                          purpose="car", addr_state="CA", fico_range_low="700", fico_range_high="704")


def _loan(loan_id, grade, status, **more):
    return BLANK | dict(id=str(loan_id), grade=grade, loan_status=status) | more


def _write(spark, folder, loans, feed):
    spark.createDataFrame([tuple(r.values()) for r in loans], RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/loan_file.parquet")
    (spark.createDataFrame(feed, "loan_id long, loan_status string, as_of string")
     .selectExpr("loan_id", "DATE(as_of) AS as_of", "loan_status", "1D AS total_pymnt", "0D AS recoveries", "TIMESTAMP(as_of) AS received_at")
     .write.mode("overwrite").parquet(f"{folder}/status_updates.parquet"))


def test_refresh_stores_one_row_a_loan_and_answers_from_it(spark, scratch_dir):
    loans = [_loan(1, "A", "Fully Paid"), _loan(1, "A", "Fully Paid"),  # repeated: stored once
             _loan(2, "A", "Current"), _loan(3, "B", "Current"), _loan(4, None, "Charged Off"),
             _loan(5, "B", "Fully Paid"), _loan(5, "C", "Fully Paid"),  # contradictory: quarantined
             _loan("total", "A", "Fully Paid")]
    feed = [(2, "Charged Off", "2019-01-01"), (3, "Current", "2019-01-01"), (4, "Late", "2019-01-01")]
    _write(spark, scratch_dir, loans, feed)
    root = f"{scratch_dir}/book"

    def rates(dimension):
        report = refresh.refresh_book_report(spark, scratch_dir, root, 3, 4)
        return {r["value"]: (r["n_loans"], r["default_rate_pct"]) for r in report.where(F.col("dimension") == dimension).collect()}

    assert rates("grade") == {"A": (2, 50.0)}
    assert rates("purpose") == {"car": (3, 66.7)} and rates("state") == {}
    assert rates("income_band") == {"2. $40k-$80k": (3, 66.7)} and rates("issue_year") == {"2015": (3, 66.7)}
    stored = committed_book(spark, root)
    assert [r["loan_id"] for r in T.read_table(spark, stored, "quarantine").collect()] == [5, 5]
    assert stored.endswith("0")  # the reruns above have changed nothing

    _write(spark, scratch_dir, loans, [(2, "Fully Paid", "2019-02-01"), (2, "Charged Off", "2019-01-01")])
    assert rates("grade") == {"A": (2, 0.0)} and committed_book(spark, root) != stored


def test_book_from_csv_ignores_column_order(spark, scratch_dir):
    folder, root = f"{scratch_dir}/csv", f"{scratch_dir}/book"
    os.makedirs(folder)
    needed = refresh.NEEDED_RAW_COLUMNS
    files = {"a.csv": (needed, [_loan(1, "A", "Fully Paid", purpose='a "b",\nc'), _loan(2, "A", "Charged Off")]),
             "b.csv": ([*needed[::-1], "desc"], [_loan(2, "A", "Charged Off"), _loan(3, "A", "Fully Paid"), _loan(3, "B", "Fully Paid")])}
    for name, (columns, loans) in files.items():
        with open(f"{folder}/{name}", "w", newline="") as fh:
            csv.writer(fh).writerows([columns, *[[r[c] for c in columns] for r in loans]])
    book = refresh.load_book_from_csv(spark, folder, root)
    assert sorted((r["loan_id"], r["purpose"], r["status"], r["sub_grade"], r["fico"]) for r in book.collect()) == [
        (1, 'a "b",\nc', "paid", "", 702.0), (2, "car", "default", "", 702.0)]


def test_stored_model_scores_each_row_alone(spark, scratch_dir):
    rows = spark.range(600).selectExpr(
        "id AS loan_id", "1000D AS amount", "IF(id % 2 = 0, 'A', 'B') AS grade", "'A1' AS sub_grade", "10D AS int_rate", "'car' AS purpose",
        "36 AS term", "IF(id % 2 = 0 AND id % 10 > 0, 'paid', 'default') AS status", "IF(id % 7 = 0, NULL, 50000D) AS annual_income",
        "3 AS emp_length", "'RENT' AS home_ownership", "id % 5 + 0D AS dti", "700D AS fico")
    prep = MD.prepare(rows)
    path = scoring.store_model(prep, MD.fit_boosting(prep, rounds=3), f"{scratch_dir}/model")
    asked = rows.where("loan_id < 4").withColumn("status", F.lit(None).cast("string")).withColumn(
        "grade", F.when(F.col("loan_id") == 3, "Z").otherwise(F.col("grade")))
    scored = scoring.score_loans(spark, path, asked.union(asked)).collect()
    scores = {r["loan_id"]: r["score"] for r in scored}
    assert len(scored) == 8 and all(r["score"] == scores[r["loan_id"]] for r in scored)
    assert scores[1] > 0.5 > scores[2] and scores[3] < 0.5  # an unseen grade counts as the base level, A
    assert all(r["flagged"] == (r["score"] >= 0.5) for r in scored)


def test_another_session_scores_without_a_fit(spark, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    monkeypatch.setattr(train, "BOOSTING_ROUNDS", 3)
    first = sorted(map(tuple, scoring.score_open_loans(spark, folder).collect()))
    monkeypatch.setattr(train, "_CACHE", {})  # what a new session starts with
    monkeypatch.setattr(train, "fitted", None)
    assert sorted(map(tuple, scoring.score_open_loans(spark, folder).collect())) == first
