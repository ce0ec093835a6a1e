"""Whole jobs: load the book, answer the risk questions, export the dashboard
extracts, and gather the exploration and model-evaluation tables.

Reports gather several answers into one long table, one row per answer row:
``(table, row)`` where ``row`` is the answer row as JSON. Every answer is an
aggregate, so a report stays small whatever the size of the book.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import clean as C
from loanbook.operators import metrics as M
from loanbook.operators import models as MD
from loanbook.operators import quality as Q
from loanbook.operators import segments as S
from loanbook.plans import explore, risk, train
from loanbook.session import dataset_dir
from loanbook.sources import tables as T
from loanbook.sources.book_store import discard, publish, stage_book
from loanbook.sources.sinks import write_csv_extract
from loanbook.sources.store import intermediate

log = logging.getLogger(__name__)

def load_loan_book(spark: SparkSession, data_dir: str, book_root: str | None = None) -> DataFrame:
    """Cleans the raw file into borrower and loan tables, checks all eight
    constraints and publishes the tables only when every count is zero.

    The cleaned tables are written to a new version folder and checked from
    there; each write scans only the raw columns it needs. The version becomes visible
    only when a commit marker is written after a clean check; otherwise the
    folder this run wrote is removed and the stored tables stay as they were.
    """
    book_root = book_root or dataset_dir(spark, data_dir, "book")
    raw = T.loan_file(spark, data_dir)
    path = stage_book({"loans": C.clean_loans(raw), "borrowers": C.clean_borrowers(raw)}, book_root)
    loans, borrowers = T.loans(spark, path), T.borrowers(spark, path)
    report = intermediate(Q.check_constraints(loans, borrowers), "constraints")
    violations = report.agg(F.sum("n_violations")).first()[0]
    if violations == 0:
        publish(spark, path, Q.load_summary(loans, borrowers))
        summary = spark.read.parquet(f"{path}/summary.parquet").first()
        log.warning("loaded %s borrowers and %s loans, default rate %s%%",
                    summary["n_borrowers"], summary["n_loans"], summary["default_rate_pct"])
    else:
        discard(spark, path)
        log.warning("load refused: %s constraint violations; stored tables unchanged", violations)
    return report


#: Grouped questions by what they ask: all loans, or those of the book, which have a borrower.
OF_LOANS = {
    "rate_by_grade": S.rate_by_grade,
    "rate_by_purpose": S.rate_by_purpose,
    "cohort_cumulative_rate": S.cohort_cumulative_rate,
    "pricing_vs_risk": S.pricing_vs_risk,
    "term_risk_pivot": S.term_risk_pivot,
    "extract_grade": S.extract_grade,
    "extract_cohort": S.extract_cohort,
}
OF_BOOK = {
    "rate_by_income_band": S.rate_by_income_band,
    "top_risk_segments": S.top_risk_segments,
    "rate_by_emp_length": S.rate_by_emp_length,
    "top_risk_states": S.top_risk_states,
    "extract_state": S.extract_state,
    "extract_segment": S.extract_segment,
}


def grouped_answers(spark: SparkSession, data_dir: str, questions: list[str]) -> list[DataFrame]:
    """Answers to several grouped questions from one scan of the loans and one join."""
    cells = intermediate(S.book_cells(T.loans(spark, data_dir), T.borrowers(spark, data_dir)), "cells")
    return [OF_LOANS[q](cells) if q in OF_LOANS else OF_BOOK[q](cells.where("in_book")) for q in questions]


#: File name and question of each extract.
EXTRACTS = [
    ("default_rate_by_grade", "extract_grade"),
    ("default_rate_by_purpose", "rate_by_purpose"),
    ("default_rate_by_income_band", "rate_by_income_band"),
    ("default_rate_by_state", "extract_state"),
    ("segment_grade_home_ownership", "extract_segment"),
    ("default_rate_by_cohort", "extract_cohort"),
]


def export_dashboard_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the six risk extracts as headed CSV, replacing earlier files,
    and returns the data rows written per extract."""
    out_dir = (out_dir or dataset_dir(spark, data_dir, "dashboard")).rstrip("/")
    answers = grouped_answers(spark, data_dir, [question for _, question in EXTRACTS])
    written = [(name, write_csv_extract(answer, f"{out_dir}/{name}")) for (name, _), answer in zip(EXTRACTS, answers)]
    return spark.createDataFrame(written, "extract_name string, n_rows bigint")


def long_form(answers: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per answer row: the answer's name and the row as JSON."""
    parts = [df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in answers]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


RISK_QUESTIONS = ["rate_by_grade", "rate_by_purpose", "rate_by_income_band", "cohort_cumulative_rate", "pricing_vs_risk",
                  "top_risk_segments", "rate_by_emp_length", "top_risk_states", "term_risk_pivot"]


def risk_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten risk questions over the stored tables, in one run. Loan-to-income tiles
    need every loan's own ratio; the others share one table of counts."""
    grouped = zip(RISK_QUESTIONS, grouped_answers(spark, data_dir, RISK_QUESTIONS))
    return long_form([*grouped, ("lti_ntile_deciles", explore.lti_ntile_deciles(spark, data_dir))])


EDA_TABLES = [
    ("portfolio_summary", risk.portfolio_summary),
    ("book_preview", risk.book_preview),
    ("segment_profile", risk.segment_profile),
    ("rate_density_histogram", explore.rate_density_histogram),
    ("lti_quantile_deciles", explore.lti_quantile_deciles),
    ("rate_by_fico_band", explore.rate_by_fico_band),
]


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table behind the exploration charts, in one run."""
    return long_form([(name, fn(spark, data_dir)) for name, fn in EDA_TABLES])


def model_evaluation_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Curves, metrics, threshold tables and drivers of the four fitted models
    and the lender's sub-grade, all on the same held-out loans."""
    scored = (train.score_probability(spark, data_dir)
              .unionByName(MD.benchmark_scores(train.prepared(spark, data_dir))).persist())
    return long_form([
        ("model_comparison", M.evaluate_scores(scored, threshold, unthresholded=(MD.BENCHMARK,),
                                               order=train.COMPARISON_ORDER)),
        ("roc_curve", M.roc_curve(scored)),
        ("pr_curve", M.pr_curve(scored.filter(F.col("model") != MD.BENCHMARK))),
        ("ks_threshold", M.ks_threshold(scored)),
        ("confusion_matrix", M.confusion_matrix(scored.filter(F.col("model") != MD.BENCHMARK), threshold)),
        ("threshold_rates", M.threshold_rates(scored.filter(F.col("model") != MD.BENCHMARK), threshold)),
        ("top_drivers", train.top_drivers(spark, data_dir, 8)),
    ])


LOAD_LOAN_BOOK_SQL = f"""
WITH borrowers AS ({C.CLEAN_BORROWERS_SQL}),
loans AS ({C.CLEAN_LOANS_SQL})
SELECT * FROM ({Q.CHECK_CONSTRAINTS_SQL})
"""

EXPORT_DASHBOARD_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract_name, (SELECT CAST(count(*) AS BIGINT) FROM ({sql})) AS n_rows"
    for name, sql in [
        ("default_rate_by_grade", S.EXTRACT_GRADE_SQL),
        ("default_rate_by_purpose", S.RATE_BY_PURPOSE_SQL),
        ("default_rate_by_income_band", S.RATE_BY_INCOME_BAND_SQL),
        ("default_rate_by_state", S.EXTRACT_STATE_SQL),
        ("segment_grade_home_ownership", S.EXTRACT_SEGMENT_SQL),
        ("default_rate_by_cohort", S.EXTRACT_COHORT_SQL),
    ])
