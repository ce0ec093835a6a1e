"""Whole jobs: the guarded load, the extract export and the reports."""

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from loanbook.plans import evaluate, explore, feed, jobs, risk
from loanbook.schema import RAW_COLUMNS, RAW_SCHEMA
from loanbook.session import dataset_dir
from loanbook.sources import tables as T
from loanbook.sources.book_store import committed_book
from loanbook.sources.csv import read_raw_csv
from oracle import assert_matches, duck


def test_load_refuses_dirty_book_and_keeps_tables(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    root = f"{scratch_dir}/book"
    report = {r["constraint_name"]: r["n_violations"] for r in jobs.load_loan_book(spark, data_dir, root).collect()}
    assert len(report) == 8
    assert report["loans_pk_unique"] > 0  # repeated raw loans are never merged
    assert committed_book(spark, root) is None
    again = {r["constraint_name"]: r["n_violations"] for r in jobs.load_loan_book(spark, data_dir, root).collect()}
    assert again == report


def _raw_file(spark, folder, rows):
    """A raw file made up for the test, with (id, grade, status) given."""
    blank = dict.fromkeys(RAW_COLUMNS)
    filled = [blank | dict(id=str(i), loan_amnt="1000", term=" 36 months", int_rate="10.5%", grade=grade, sub_grade=f"{grade}1",
                           annual_inc="50000", issue_d="Jan-2015", loan_status=status, fico_range_low="700",
                           fico_range_high="704", source_file="q.csv") for i, grade, status in rows]
    spark.createDataFrame([tuple(r.values()) for r in filled], RAW_SCHEMA).write.parquet(f"{folder}/loan_file.parquet")


def _feed(spark, folder, rows):
    (spark.createDataFrame(rows, "loan_id long, loan_status string, as_of string")
     .selectExpr("loan_id", "DATE(as_of) AS as_of", "loan_status", "1D AS total_pymnt", "0D AS recoveries", "TIMESTAMP(as_of) AS received_at")
     .write.mode("append").parquet(f"{folder}/status_updates.parquet"))


def test_one_stored_book_from_load_to_analysis(spark, scratch_dir):
    folder, root = f"{scratch_dir}/raw", f"{scratch_dir}/book"
    _raw_file(spark, folder, [(11, "A", "Fully Paid"), (12, "A", "Charged Off"), (13, "B", "Current"), (13, "B", "Current"), (14, "B", "Current")])
    report = jobs.load_loan_book(spark, folder, root).collect()
    assert sum(r["n_violations"] for r in report) == 0
    rates = lambda: {r["grade"]: (r["n_loans"], r["default_rate_pct"]) for r in risk.rate_by_grade(spark, committed_book(spark, root)).collect()}
    assert rates() == {"A": (2, 50.0)}

    _feed(spark, folder, [(13, "Fully Paid", "2019-02-01"), (14, "Current", "2019-02-01")])
    assert feed.incremental_book_load(spark, folder, root).count() == 2
    assert rates() == {"A": (2, 50.0), "B": (1, 0.0)}
    assert risk.loan_book(spark, committed_book(spark, root)).count() == 3

    _feed(spark, folder, [(13, "Charged Off", "2019-03-01")])  # the outcome is corrected
    feed.incremental_book_load(spark, folder, root)
    assert rates() == {"A": (2, 50.0), "B": (1, 100.0)}
    before = committed_book(spark, root)
    feed.incremental_book_load(spark, folder, root)
    assert committed_book(spark, root) == before


def test_raw_files_are_read_by_header_name(spark, scratch_dir):
    folder = f"{scratch_dir}/csv"
    os.makedirs(folder)
    files = {"a.csv": ["id", "term", "desc"], "b.csv": ["desc", "extra", "id", "term"]}
    text = {"id": "1", "term": " 36 months", "desc": 'a "b",\nc', "extra": "x"}
    for name, columns in files.items():
        with open(f"{folder}/{name}", "w", newline="") as fh:
            csv.writer(fh).writerows([columns, [text[c] for c in columns]])
    found = read_raw_csv(spark, folder, ["id", "desc", "term", "source_file"]).collect()
    assert sorted(map(tuple, found)) == [("1", text["desc"], " 36 months", n) for n in files]
    with pytest.raises(ValueError, match="lacks grade"):
        read_raw_csv(spark, folder, ["id", "grade"])


def test_metric_exports_of_different_jobs_stay_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    evaluate.model_metrics_export(spark, folder)
    jobs.export_dashboard_extracts(spark, folder)
    for job, name in (("score_exports", "model_metrics"), ("dashboard", "default_rate_by_grade")):
        assert spark.read.option("header", True).csv(dataset_dir(spark, folder, job, name)).count()


def test_export_writes_six_headed_files(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    out = f"{scratch_dir}/dash"
    for _ in range(2):  # a rerun replaces the files
        counts = {r["extract_name"]: r["n_rows"] for r in jobs.export_dashboard_extracts(spark, data_dir, out).collect()}
    assert set(counts) == {name for name, _ in jobs.EXTRACTS}
    parts = glob.glob(os.path.join(out, "default_rate_by_grade", "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="") as fh:
        lines = list(csv.reader(fh))
    want = risk.extract_grade(spark, data_dir).toPandas()
    assert lines[0] == list(want.columns)
    assert len(lines) - 1 == counts["default_rate_by_grade"] == len(want)
    # A NULL grade is written as an empty field.
    assert [r[0] for r in lines[1:]] == [g if g is not None else "" for g in want["grade"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_risk_report_gives_the_answers_of_each_question(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {}
    for table, row in jobs.risk_analysis_report(spark, data_dir).collect():
        got.setdefault(table, []).append(json.loads(row))
    for name in [*jobs.RISK_QUESTIONS, "lti_ntile_deciles"]:
        alone = getattr(risk, name, None) or getattr(explore, name)
        assert got.get(name, []) == [json.loads(r[0]) for r in alone(spark, data_dir).select(F.to_json(F.struct("*"))).collect()], name


def test_exploration_report_covers_every_table(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["table"]: r["count"] for r in jobs.eda_report(spark, data_dir).groupBy("table").count().collect()}
    want = {name: fn(spark, data_dir).count() for name, fn in jobs.EDA_TABLES}
    assert {k: v for k, v in want.items() if v} == got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_report_matches_sql(spark, data_root, scratch_dir, scale):
    data_dir = f"{data_root}/{scale}"
    got = jobs.load_loan_book(spark, data_dir, f"{scratch_dir}/book").toPandas()
    assert_matches(got, duck(data_dir, jobs.LOAD_LOAN_BOOK_SQL), ordered=False)


def test_export_counts_match_sql(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.export_dashboard_extracts(spark, data_dir, f"{scratch_dir}/dash").toPandas()
    assert_matches(got, duck(data_dir, jobs.EXPORT_DASHBOARD_EXTRACTS_SQL), ordered=False)
